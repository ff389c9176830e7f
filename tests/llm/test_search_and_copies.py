"""Exact search, near copies, repeated passages and fingerprints against brute force on small rows."""

import itertools
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dumpling.llm import near_copies
from dumpling.llm.exact_search import top_matches
from dumpling.llm.fingerprints import add_fingerprint, likeness, phrases, signatures
from dumpling.llm.near_copies import aligned_similarity, near_copy_classes
from dumpling.llm.repeats import chunk_ends, drop_repeated_passages, repeated_passages
from dumpling.llm.textblocks import text_bytes, word_hashes

from .rows import documents, prose


def test_top_matches_equal_brute_force_with_ties(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-3, 4, (300, 6))  # small numbers, so most scores are tied
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1] * 6), (900, None), (901, []), (902, [9, 9]), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = sorted(map(tuple, top_matches(table, table.where("vec_id % 50 = 0"), k=5).collect()))
    wanted = []
    for q in range(0, 300, 50):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert found == wanted


def test_all_candidates_are_returned_when_there_are_few(spark):
    table = spark.createDataFrame([(1, [1, 0]), (2, [2, 0]), (3, [-5, 0])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_matches(table, table.where("vec_id = 1")).collect())) == [(1, 1, 2, 2), (1, 2, 3, -5)]


def shingles(text):
    words = text.split()
    return [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def shuffled_texts():
    """The same six parts in 60 orders, so that all share most shingles; each order has one copy with a word in 60 changed."""
    words, texts = prose(4, 600).split(), {}
    for i, order in enumerate(list(itertools.permutations(range(0, 600, 100)))[::12]):
        ordered = [w for start in order for w in words[start : start + 100]]
        texts[i] = " ".join(ordered)
        texts[100 + i] = " ".join("changed" if n % 60 == 30 else w for n, w in enumerate(ordered))
    return texts


def test_near_copies_are_found_and_others_left_alone(spark):
    texts = {i: prose(i, 120) for i in range(40)}
    for i in range(10):  # one word changed, one inserted, the end cut off
        words = texts[i].split()
        texts[100 + i] = " ".join([*words[:50], "changed", *words[51:]])
        texts[200 + i] = " ".join([*words[:30], "inserted", *words[30:]])
        texts[300 + i] = " ".join(words[:110])
    texts[500] = texts[20]
    texts[600] = " ".join(texts[21].split()[::-1])  # the same words in another order are no copy
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, texts)).collect()}
    assert found == {i: 20 if i == 500 else i % 100 if 100 <= i < 400 else i for i in texts}


def test_a_word_hashes_alike_beside_very_long_words_and_gaps():
    text = prose(1, 50)
    alone, _ = word_hashes(*text_bytes(pa.array([text])))
    for other in ("x" * 5000, "漢字" * 1000, "a" + " " * 5000 + "b"):
        together, ranges = word_hashes(*text_bytes(pa.array([text, other])))
        assert (together[: ranges[1]] == alone).all()
        assert (signatures(pa.array([text, other]))[0] == signatures(pa.array([text]))[0]).all()
    long, _ = word_hashes(*text_bytes(pa.array(["x" * 5000 + "y" + "x" * 5000, "x" * 904 + "y" + "x" * 9096])))
    assert long[0] != long[1]


def test_aligned_similarity_counts_shared_shingles_in_order():
    ids = lambda text: np.array([hash(s) for s in shingles(text)])
    words = prose(1, 100).split()
    one, other = " ".join(words), " ".join([*words[:40], "new", *words[40:]])
    shared = len(set(shingles(one)) & set(shingles(other)))
    assert aligned_similarity(ids(one), ids(other)) == shared / (96 + 97 - shared)
    assert aligned_similarity(ids(one), ids(" ".join(words[::-1]))) == 0


def test_a_pair_at_the_least_similarity_is_a_near_copy(spark):
    words = prose(3, 29).split()
    one, other = " ".join(words[:24]), " ".join(words)  # 20 and 25 shingles, 20 shared
    for n in range(1, 200):
        assert aligned_similarity(np.arange(4 * n), np.arange(5 * n)) == 0.8
        assert aligned_similarity(np.arange(4 * n - 1), np.arange(5 * n)) == 0
    assert {r.class_id for r in near_copy_classes(documents(spark, {1: one, 2: other})).collect()} == {1}


@pytest.mark.parametrize("block", [near_copies.BLOCK, 8])
def test_every_copy_is_found_among_texts_that_look_as_similar(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, shuffled_texts())).collect()}
    assert found == {i: i % 100 for i in shuffled_texts()}


def test_repeated_passage_is_found_wherever_it_stands(spark):
    passage = prose(999, 60)
    texts = {i: prose(i, 80) for i in range(6)}
    texts[1] += " " + passage
    texts[4] = "Some words in front. " + passage + " " + texts[4]
    docs = documents(spark, texts)
    found = {r.doc_id: texts[r.doc_id][r.start : r.end] for r in repeated_passages(docs).collect()}
    assert set(found) == {1, 4}
    assert all(text in passage and len(text) > 0.7 * len(passage) for text in found.values())
    cut = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert cut == {**texts, 4: texts[4].replace(found[4], "")}


def test_passages_are_cut_alike_in_other_texts_from_near_their_beginning():
    ends = lambda texts: set(chunk_ends(*text_bytes(pa.array(texts))).tolist())
    late = 0
    for i in range(300):
        front, passage = prose(1000 + i, 10 + i % 7) + " ", prose(i, 60)
        alone = ends([passage])
        assert {n - len(front) for n in ends([front, passage, "", "漢字" * 50]) if len(front) < n <= len(front + passage)} == alone
        late += min(alone & {n - len(front) for n in ends([front + passage])}) > 0.3 * len(passage)
    assert late <= 3


def test_phrases_from_different_documents_make_no_passage(spark):
    words = prose(700, 60).split()
    phrases = [" ".join(words[i : i + 15]) for i in range(0, 46, 5)]  # each too short for a passage; together they hold all words
    texts = {i: f"{prose(i, 30)} {phrase} {prose(50 + i, 30)}" for i, phrase in enumerate(phrases)}
    assert repeated_passages(documents(spark, {**texts, 100: " ".join(words)}), 150).count() == 0
    twice = documents(spark, {**texts, 100: " ".join(words), 101: " ".join(words), 102: None})
    assert {(r.doc_id, r.first_doc_id) for r in repeated_passages(twice.union(twice), 150).collect()} == {(100, 100), (101, 100)}


def test_fingerprints_tell_edited_texts_from_others(spark):
    rows = [(prose(i, 200), prose(i, 150) + " " + prose(1000 + i, 50), prose(2000 + i, 200)) for i in range(20)] + [("", "", ""), (None, "", "a"), ("short", "short", "b")]
    df = spark.createDataFrame(rows, "one string, edited string, other string")
    for name in ("one", "edited", "other"):
        df = add_fingerprint(df, name, f"{name}_print")
    near = df.select(F.col("one_print") == F.col("edited_print"), likeness("one_print", "edited_print"), likeness("one_print", "other_print")).collect()
    assert all(0.4 < edited < 0.9 and other < 0.2 for _, edited, other in near[:20])
    assert [tuple(r) for r in near[20:]] == [(True, 1.0, 1.0), (True, 1.0, 0.0), (True, 1.0, 0.0)]


def test_phrases_grow_by_one_symbol():
    assert [len(phrases([7] * n)) for n in (0, 1, 3, 6, 10)] == [0, 1, 2, 3, 4]


def test_near_enough_agrees_with_the_full_alignment():
    random = np.random.default_rng(8)
    for _ in range(300):
        a = random.integers(0, random.integers(5, 400), random.integers(1, 80)).astype(np.uint64)  # few values, so many repeat
        b = np.delete(a, random.integers(0, len(a), random.integers(0, len(a) // 5 + 1)))
        if random.random() < 0.3 and len(b) > 4:
            b = np.concatenate([b[len(b) // 2 :], b[: len(b) // 2]])
        apart = lambda x: near_copies.labelled(x, np.array([0, len(x)]))
        assert near_copies.near_enough(a, apart(a), b, apart(b)) == (aligned_similarity(a, b) > 0)


def test_very_long_copies_are_compared_quickly():
    a = near_copies.mix(np.arange(400_000, dtype=np.uint64))
    b = np.where(np.arange(400_000) % 50 == 0, np.uint64(7), a)
    apart = near_copies.labelled(b, np.array([0, len(b)]))
    start = time.process_time()
    assert near_copies.near_enough(a, a, b, apart)
    assert time.process_time() - start < 5


def test_passages_do_not_depend_on_the_texts_before(spark):
    texts = {i: prose(i % 23, 20 + i % 5 * 30)[: 119 + i * 40 % 300] for i in range(46)}  # every text but the longest cuts is held twice or more
    docs = documents(spark, [(i + 100 * n, t) for i, t in texts.items() for n in (0, 1)])
    runs = [sorted(map(str, repeated_passages(d).collect())) for d in (docs.coalesce(1), docs.repartition(7), docs.orderBy(F.rand(3)).coalesce(2))]
    assert runs[0] == runs[1] == runs[2]
    found = {r.doc_id for r in repeated_passages(docs).collect()}
    assert found == {i + 100 * n for i, t in texts.items() for n in (0, 1) if len(t) >= 100}
