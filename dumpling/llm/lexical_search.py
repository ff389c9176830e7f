"""Ranked lexical search by pipelined term partitioning.

Every term of the searched items has one owner stage, rare terms the first and common
ones the last. Bundles of items pass through the stages one after another and carry
their sparse accumulators, one score so far for each document that may still win. In
each stage a bundle meets the postings of the stage's terms and adds their whole-number
contributions. The last stage leaves each item its best documents.

Documents are dealt into parts of bounded size, and a bundle visits every part by
itself, so neither a common term nor a large corpus gathers in one task. An accumulator
is dropped only when the terms still to come can't lift it to the part's k-th best
score, so the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.storage import stored
from dumpling.session import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII letters and digits, and everything beyond ASCII
STAGES = 4
BUNDLE = 256  # items
PART = 1 << 14  # documents
NO_ID = (1 << 63) - 1  # sorts a document without an id last
CARRIED = "bundle long, part long, item_id long, terms array<long>, owners array<int>, best array<long>, rows array<long>, ids array<long>, scores array<long>"


def terms_of(text: Column) -> Column:
    """The terms of a text in order, with only A to Z lower-cased; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))


def _postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each document holds each term of the vocabulary: row, doc_id, n (all its terms), term, tf.

    The empty term stands for the document itself, once, so that documents without any
    searched term count in the statistics too.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", terms_of(F.col("text")).alias("words"))
    rows = rows.select("row", "doc_id", F.size("words").cast("long").alias("n"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    return rows.join(vocabulary, "word").groupBy("row", "doc_id", "n", "term").agg(F.count("*").alias("tf"))


def _best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, equal ones by id."""
    there = np.flatnonzero(scores > 0)
    if len(there) > k:
        there = there[scores[there] >= np.partition(scores[there], -k)[-k]]
    return there[np.lexsort((ids[there], -scores[there]))][:k]


def _add_stage(stage: int, last: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One stage's work on a bundle in one part of the documents."""

    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        order = np.argsort(postings.column("term").to_numpy(), kind="stable")
        terms, rows, ids, gains = (postings.column(c).to_numpy()[order] for c in ("term", "row", "id", "gain"))
        columns = {c: carried.column(c).to_pylist() for c in ("terms", "owners", "best")}
        before = {c: [np.asarray(x.values, np.int64) if x.is_valid else np.zeros(0, np.int64) for x in carried.column(c)] for c in ("rows", "ids", "scores")}
        every, first = np.unique(np.concatenate([rows, *before["rows"]]), return_index=True)
        names = np.concatenate([ids, *before["ids"]])[first]
        places = np.searchsorted(every, rows)
        out: dict[str, list[np.ndarray]] = {"rows": [], "ids": [], "scores": []}
        for i in range(carried.num_rows):
            total = np.zeros(len(every), np.int64)
            total[np.searchsorted(every, before["rows"][i])] = before["scores"][i]
            to_come = 0
            for term, owner, best in zip(columns["terms"][i], columns["owners"][i], columns["best"][i], strict=True):
                if owner == stage:
                    start, end = np.searchsorted(terms, [term, term + 1])
                    total[places[start:end]] += gains[start:end]  # a term has one posting a document
                elif owner > stage:
                    to_come += best
            if last:
                kept = _best_rows(total, names, k)
            else:
                kept = np.flatnonzero(total)
                if len(kept) > k:
                    kept = kept[total[kept] + to_come >= np.partition(total[kept], -k)[-k]]
            for name, values in (("rows", every), ("ids", names), ("scores", total)):
                out[name].append(values[kept])
        ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in out["rows"]])]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out[c]))) for c in ("rows", "ids", "scores")]
        return pa.table([*carried.select(["bundle", "part", "item_id", "terms", "owners", "best"]).columns, *lists], names=carried.column_names)

    return add


def ranked_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text, ids being whole numbers.
    With N documents that have terms, L terms in them all, n terms in a document, df
    documents holding a term and tf its occurrences in the document, the score sums
    w * (10^9 * tf div (1000 * tf + 8 * m)) over the item's different terms, where
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 10 + (90 * n * N div L).

    Whole texts count. Only scores above 0 are returned, equal ones by ascending doc_id,
    documents without an id last. Every row of ``docs`` is a document of its own, also if
    rows repeat. Rows that share an item_id form one item. Items without terms, and
    all items if there are no documents, have no rows in the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = items.select("item_id", F.explode(F.array_distinct(terms_of(F.col("text")))).alias("word")).distinct()
    vocabulary = asked.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term"))
    vocabulary = stored(vocabulary.union(spark.createDataFrame([("", -1)], "word string, term long")), "search-terms")
    postings = stored(_postings(docs.select("doc_id", "text"), vocabulary), "postings")
    rows, texts, length = postings.where("term = -1").agg(F.count("*"), F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    parts = -(-rows // PART)

    # What a term adds to a document, but for the term's weight.
    size = F.expr(f"10 + (90 * n * {texts}L) div {max(length or 0, 1)}L")
    postings = postings.where("term >= 0").withColumn("m", size).withColumn("share", F.expr("(1000000000L * tf) div (1000 * tf + 8 * m)"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * texts + 2) / (2 * F.col("df") + 1)))
    rarest = 1000 * np.log((2.0 * texts + 2) / 3)
    owner = F.least(F.lit(STAGES - 1), F.greatest(F.lit(0), F.floor(STAGES * (1 - F.col("w") / float(max(rarest, 1.0)))))).cast("int")
    terms = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("share").alias("most")).withColumn("w", weight)
    terms = stored(terms.select("term", "w", owner.alias("owner"), (F.col("w") * F.col("most")).alias("best")), "term-owners")

    asked = asked.join(vocabulary, "word").join(terms, "term")
    bundles = F.pmod(F.xxhash64("item_id"), F.lit(-(-items.select("item_id").distinct().count() // BUNDLE) or 1)).alias("bundle")
    asked = stored(asked.select(bundles, "item_id", "term", "owner", "best"), "searched-items")
    lists = F.collect_list(F.struct("term", "owner", "best")).alias("t")
    empty = F.array().cast("array<long>")
    carried = asked.groupBy("bundle", "item_id").agg(lists).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(parts, 1) - 1).cast("long"))))
    carried = carried.select("bundle", "part", "item_id", F.col("t.term").alias("terms"), F.col("t.owner").alias("owners"), F.col("t.best").alias("best"), empty.alias("rows"), empty.alias("ids"), empty.alias("scores"))

    part = F.pmod(F.xxhash64("row"), F.lit(max(parts, 1))).alias("part")
    last_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("id")
    for stage in range(STAGES):
        owned = asked.where(F.col("owner") == stage).select("bundle", "term").distinct().join(terms.select("term", "w"), "term")
        met = postings.join(owned, "term").select(F.col("bundle").alias("bundle"), part, "term", "row", last_id, (F.col("w") * F.col("share")).alias("gain"))
        carried = carried.groupBy("bundle", "part").cogroup(met.groupBy("bundle", "part")).applyInArrow(_add_stage(stage, stage == STAGES - 1, k), CARRIED)
    best = carried.select("item_id", F.explode(F.arrays_zip("rows", "ids", "scores")).alias("x")).select("item_id", "x.*")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "ids", "rows"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.nullif("ids", F.lit(NO_ID)).alias("doc_id"), F.col("scores").alias("score"))
