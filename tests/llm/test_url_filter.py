"""URL verdicts against a plain loop over all rules and listed pages."""

import pytest
from pyspark.sql import functions as F

from dumpling.llm.url_filter import blocked_bloom_filter, canonical_url, judge_urls, may_be_listed

RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("w.a.com", "/x/y", "allow"), ("net", "", "block"), ("A.net", "", "allow"), ("twice.org", "/", "allow"), ("twice.org", "/", "block"), (None, "/", "block")]
URLS = [
    None, "", "a.com/x", "http://", "http://com", "http://COM/", "https://a.com/xyz?q#f", "http://b.a.com/x", "http://ba.com/x", "http://w.a.com/x/y", "http://w.a.com/x/Y",
    "ftp://v.w.a.com/x/y/z", "http://net", "http://a.net#x", "http://x.org/a", "http://www.x.org/a/?ref=1&utm_source=b", "http://x.org/a?b=2&a=1", "http://x.org/a?a=1&b=2#c",
    "http://x.org/A", "http://twice.org/", "http://é.com/é", "http://a.com/line\nbreak", "http://a..com/", "x://y://net/", "http://x.org/" + "long/" * 20_000, "http://x.org/a", "http://x.org/a",
]


def verdict(url, listed):
    if url is None or "://" not in url:
        return None, "allow"
    rest = url.split("://", 1)[1]
    host = min((rest.split(c)[0] for c in "/?#"), key=len)
    path = min((rest[len(host):].split(c)[0] for c in "?#"), key=len)
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in ((h.lower(), p, v) for h, p, v in RULES if h) if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fit)[2:] if fit else (None, "block" if url in listed else "allow")


def test_verdicts_equal_a_loop_over_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id long, url string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    listed = spark.createDataFrame([("x.org/a",), ("x.org/a?a=1&b=2",), (None,), ("a.com/x",)], "url string")
    same_pages = {"http://x.org/a", "http://www.x.org/a/?ref=1&utm_source=b", "http://x.org/a?b=2&a=1", "http://x.org/a?a=1&b=2#c"}
    found = judge_urls(pages, rules, listed).orderBy("page_id").collect()
    assert [(r.judged.rule, r.judged.verdict) for r in found] == [verdict(u, same_pages) for u in URLS]
    assert {r.key for r in found} == {"kept"}
    assert {r.judged.verdict for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}
    assert judge_urls(pages.where("false"), rules, listed).collect() == []


@pytest.mark.parametrize(("most_blocks", "most_passed"), [(1 << 17, 60), (4, 20_000)])
def test_the_bloom_filter_loses_no_key(spark, most_blocks, most_passed):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    bloom, blocks = blocked_bloom_filter(keys, most_blocks)
    assert bloom.count() <= blocks <= most_blocks
    assert may_be_listed(keys, bloom, blocks).count() == 5000
    others = spark.range(5000, 25_000).select(F.col("id").cast("string").alias("key"))
    assert may_be_listed(others, bloom, blocks).count() <= most_passed


def test_canonical_urls(spark):
    forms = {"http://www.A.com:80/p/": "a.com/p", "https://a.com/p?utm_x=1#f": "a.com/p", "http://m.a.com/p?b=1&a=2": "a.com/p?a=2&b=1", "no host": None}
    rows = spark.createDataFrame([(u,) for u in forms], "url string").select("url", canonical_url(F.col("url"))).collect()
    assert {r[0]: r[1] for r in rows} == forms
