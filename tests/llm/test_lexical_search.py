"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from dumpling.llm import lexical_search
from dumpling.llm.lexical_search import ranked_matches

from .rows import ODD, documents, prose


def terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    texts, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 10 + 90 * c.total() * texts // max(length, 1)
            gains = (math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in set(terms(text)) if t in c)
            scores.append((-sum(gains), i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("part", [1 << 14, 16])  # all documents in one part, and in many
def test_ranks_equal_plain_scores_with_ties_and_odd_texts(spark, monkeypatch, part):
    monkeypatch.setattr(lexical_search, "PART", part)
    texts = [(100 + i, prose(i % 60, 5 + i)) for i in range(150)] + [(400 + i, "tied text here") for i in range(12)] + ODD
    items = [(i, " ".join(random.Random(i).choices(prose(i, 40).split(), k=12))) for i in range(20)] + [(50, "tied HERE here É"), (51, None), (52, "..."), (53, "unheard"), (54, "word 漢字かな交じり文 x same")]
    docs = documents(spark, texts).withColumnRenamed("lang", "term").withColumnRenamed("source", "row")
    found = ranked_matches(docs, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 5)


def test_no_documents_and_no_items(spark):
    docs = documents(spark, {1: "a b"})
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_matches(docs.where("false"), items).collect() == []
    assert ranked_matches(docs, items.where("false")).collect() == []
