"""The corpus queries on small tables, column by column against plain versions."""

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpling.llm import queries

from .rows import ODD, SCHEMA, prose
from .test_mix_and_pack import PLAIN, plain_search


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with odd texts, several sources, labels and vectors."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 20 + i % 70, "de" if i % 3 == 0 else "en") + (" mail a.b@c.de, +49 (30) 1234567-8 or 4111 1111 1111 1111 at 10.0.0.255" if i % 10 == 0 else "") for i in range(240)}
    odd = {1000 + i: text for i, (_, text) in enumerate(ODD)}
    rows = [(i, t, "de" if i % 3 == 0 else "en", [None, "b", "a", "a", "é"][i % 5], len(t or "")) for i, t in (texts | odd).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 240, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    random = np.random.default_rng(1)
    vectors = [(i, random.normal(size=4).astype(np.float32).tolist()) for i in range(120)]
    vectors += [(150, None), (151, [1.0, None, 0.0, 0.0]), (152, [float("nan"), 0.0, 0.0, 0.0]), (153, [float("inf"), 0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_nearest_vectors(spark, folder):
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 120").collect()}
    wanted = []
    for q in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect())) == wanted


def test_source_mix(spark, folder, texts):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in texts.items()}
    sources = defaultdict(int)
    for i, r in texts.items():
        sources[r.source] += sizes[i]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    left, target, free = 1.5 * sum(sources.values()), {}, set(order)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= 2 * sources[s]} or free
        target |= {s: min(2 * sources[s], unit * weights[s]) for s in full}
        left, free = left - sum(target[s] for s in full), free - full
    taken = defaultdict(int)
    for i, r in found.items():
        assert (r.size, r.source_size) == (sizes[i], sources[texts[i].source])
        assert r.target == pytest.approx(target[texts[i].source])
        assert r.taken % max(1, r.size) == 0 and r.taken <= 2 * r.size
        taken[texts[i].source] += r.taken
    longest = defaultdict(int)
    for i, r in texts.items():
        longest[r.source] = max(longest[r.source], sizes[i])
    assert found.keys() == texts.keys()
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in sources)
    assert sorted(map(repr, found.values())) == sorted(map(repr, queries.source_mix(spark, folder).collect()))


def test_personal_data(spark, folder, texts):
    order = {kind: i for i, kind in enumerate(PLAIN)}
    for r in queries.personal_data(spark, folder).collect():
        spans = sorted(plain_search(texts[r.doc_id].text or ""), key=lambda s: (s[0], order[s[1]]))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        listed = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_packed_documents(spark, folder, texts):
    from dumpling.llm.packing import ByteTokenizer, default_ranks

    with open(default_ranks(), "rb") as file:
        tokenizer = ByteTokenizer(file.read())
    pieces = defaultdict(int)
    for r in queries.packed_documents(spark, folder).collect():
        ids = tokenizer.encode(texts[r.doc_id].text or "")
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        pieces[r.doc_id] += r.length
    assert pieces == {i: len(tokenizer.encode(r.text or "")) for i, r in texts.items()}


@pytest.mark.parametrize(("query", "folds", "held"), [(queries.document_languages, 3, 1), (queries.document_quality, 4, 2), (queries.document_toxicity, 3, 1)])
def test_scores_of_every_document_and_which_were_held_out(spark, folder, texts, query, folds, held):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (fold(r.doc_id, folds) == held) and 0 <= r.score <= 1
        if "predicted" in r:
            assert r.predicted == int(r.score >= 0.7)
        elif not any(c.isalpha() for c in texts[r.doc_id].text or ""):
            assert r.lang_pred == "und"


def test_held_out_labels_teach_nothing(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "labels":  # what is held out is turned around
            rows = rows.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, 1 - F.col("quality")).otherwise(F.col("quality")))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    scores = lambda path: sorted(map(tuple, queries.document_quality(spark, path).collect()))
    assert scores(folder) == scores(str(tmp_path))
