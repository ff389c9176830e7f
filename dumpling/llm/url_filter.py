"""Judging URLs by large lists, through a blocked Bloom filter and an exact join.

A list holds canonical URLs, which block one page each, and rules, which allow or block a
host with all its subdomains, or the part of it whose paths begin alike. Every URL is
looked up under its canonical form and under each host and path a rule could have. Most of
these keys are on no list: a blocked Bloom filter, whose bits for a key all lie in one
block, drops nearly all of them without a shuffle. Those it lets pass meet the list
in an exact join, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.llm.storage import stored

WORDS = 8  # 64-bit words of a block; a key sets one bit in each
KEYS_PER_BLOCK = 32
MOST_BLOCKS = 1 << 17  # 8 MB of bits; a longer list lets more keys pass to the exact join, but loses none
TRACKING = r"(?i)^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"  # parameters that don't change the page


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A to Z lower-cased; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the URLs of a page: without scheme, ``www.`` or ``m.``, fragment, closing slash and tracking parameters.

    Other parameters stay, in alphabetical order. Null if there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.|:(80|443)$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    page = F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", page)


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat_ws("\n", F.lit("rule"), F.length(host), host, path)


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    bits = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def blocked_bloom_filter(keys: DataFrame, most_blocks: int = MOST_BLOCKS) -> tuple[DataFrame, int]:
    """The filter's blocks that are not empty, for the column ``key``, and the number of all blocks.

    It has at most ``most_blocks`` rows, whatever the number of keys, so it may be broadcast.
    """
    blocks = min(most_blocks, keys.count() // KEYS_PER_BLOCK + 1)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    return keys.groupBy(block).agg(*[F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(_bits(F.col("key")))]), blocks


def may_be_listed(candidates: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Those rows whose ``key`` the filter lets pass: all that are listed, and a few others."""
    bits = _bits(F.col("key"))
    rows = candidates.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).join(F.broadcast(bloom), "block")
    for i, bit in enumerate(bits):
        rows = rows.where(F.col(f"word{i}").bitwiseAND(bit) != 0)
    return rows.select(candidates.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL of ``pages`` (column url).

    ``rules`` has host, path and verdict ('allow' or 'block'). A rule fits the URLs of its host and all
    subdomains whose path starts with the rule's; the longest rule counts, of equally long ones
    that with the longer host. URLs that no rule fits are blocked if ``blocked`` lists their canonical form
    (column url, canonical already), and allowed otherwise.

    Returns all rows and columns of ``pages`` and a struct ``judged`` with host, path, rule (host and
    path in one, null if none fits) and verdict. A null URL, or one without a host, is allowed. Null
    hosts or paths of a rule count as empty, an empty host fits nothing, and of rules with equal
    host and path one that blocks counts.
    """
    empty = lambda name: F.coalesce(name, F.lit(""))
    rules = rules.select(_lower(empty("host")).alias("rule_host"), empty("path").alias("rule_path"), "verdict").where("rule_host <> ''")
    listed = rules.groupBy(_rule_key(F.col("rule_host"), F.col("rule_path")).alias("key")).agg(F.max("verdict").alias("verdict"))
    if blocked is not None:
        listed = listed.union(blocked.where("url is not null").select(F.concat_ws("\n", F.lit("page"), "url"), F.lit("block")).distinct())
    listed = stored(listed, "url-list")
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())  # no more than the longest path has characters

    # Equal URLs are judged once, so one that fills a third of the table weighs no more than others.
    urls = pages.select("url").where(host_of(F.col("url")) != "").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda n: F.struct(
        _rule_key(host, F.substring("path", F.lit(1), n)).alias("key"), (F.length(host) + n).alias("length"), F.length(host).alias("host_length"), F.concat(host, F.substring("path", F.lit(1), n)).alias("rule")))))
    page = F.struct(F.concat_ws("\n", F.lit("page"), canonical_url(F.col("url"))).alias("key"), F.lit(-1).alias("length"), F.lit(0).alias("host_length"), F.lit(None).cast("string").alias("rule"))
    candidates = urls.select("url", F.explode(F.concat(keys, F.array(page))).alias("k")).select("url", "k.*")

    found = may_be_listed(candidates, *blocked_bloom_filter(listed)).join(listed, "key")
    found = found.groupBy("url").agg(F.max(F.struct("length", "host_length", "rule", "verdict")).alias("found"))
    judged = F.struct(host_of(F.col("p.url")).alias("host"), path_of(F.col("p.url")).alias("path"), F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    return pages.alias("p").join(found.alias("f"), F.col("p.url") == F.col("f.url"), "left").select("p.*", judged.alias("judged"))
