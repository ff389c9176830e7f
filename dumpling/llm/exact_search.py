"""Exact top-k search over integer vectors by distributed histogram selection.

Queries and candidates are cut into blocks, and each pair of blocks is scored by one
matrix product. Scores are never stored. The first pass counts them in a coarse
histogram per query; every further pass looks only into the bin that holds the query's
k-th highest score and divides it anew, until that score is known exactly. A last pass
returns what reaches it, and ties at it go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.storage import stored
from dumpling.session import ship_package

BLOCK = 2048  # rows of a matrix product
NUMBERS = 1 << 20  # components in a block of vectors
LEAST_BLOCKS = 64  # blocks are smaller than that where fewer would be too few tasks
BINS = 4096


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Ids and vectors of one block, and all its fields."""
    rows = pa.RecordBatch.from_struct_array(column.flatten())
    vectors = rows.column("vector")
    return rows.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1), rows


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point does the work wherever it can't round."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64) if largest < 2**53 else queries @ vectors.T


def _scored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Scores of every pair of blocks, which of them count (not a query with itself), and the ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            query_ids, queries, fields = _matrix(batch.column("queries").slice(i, 1))
            ids, vectors, _ = _matrix(batch.column("candidates").slice(i, 1))
            for a in range(0, len(queries), BLOCK):
                some = slice(a, a + BLOCK)
                for b in range(0, len(vectors), BLOCK):
                    others = slice(b, b + BLOCK)
                    scores = _scores(queries[some], vectors[others])
                    yield scores, query_ids[some, None] != ids[None, others], query_ids[some], ids[others], fields.slice(a, BLOCK)


def _count_bins(k: int):
    """Histograms, in steps of width, of the scores in each query's range [low, low + span).

    Only a block's k highest scores can be among the k highest of all, so each query's
    histogram has at most k bins a block; what lies lower can't change the result.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores, counted, query_ids, _, fields in _scored(batches):
            low, span, width = (fields.column(c).to_numpy()[:, None] for c in ("low", "span", "width"))
            counted &= scores >= low
            counted &= scores < low + span
            bins = np.where(counted, (scores - low) // width, -1)
            top = np.sort(np.partition(bins, -k, axis=1)[:, -k:], axis=1) if bins.shape[1] > k else np.sort(bins, axis=1)
            rows = np.repeat(query_ids, top.shape[1])
            yield pa.record_batch({"query_id": rows, "bin": top.ravel()}).filter(pa.array(top.ravel() >= 0))

    return count


def _highest(k: int):
    """Each block's k best candidates per query from the k-th score on, ties by id."""

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores, counted, query_ids, ids, fields in _scored(batches):
            order = np.argsort(ids)
            scores, counted, ids = scores[:, order], counted[:, order], ids[order]
            least = fields.column("low").to_numpy()[:, None]
            above, at = counted & (scores > least), counted & (scores == least)
            at &= np.cumsum(at, axis=1) <= k
            query, candidate = np.nonzero(above | at)
            yield pa.record_batch({"query_id": query_ids[query], "vec_id": ids[candidate], "score": scores[query, candidate]})

    return pick


def _blocks(vectors: DataFrame, blocks: int, name: str, *fields: str) -> DataFrame:
    """Rows gathered by a hash of their id into ``blocks`` arrays; vectors of different length stay apart."""
    of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return vectors.groupBy(F.size("vector").alias("dimension"), of.alias(f"{name}_block")).agg(F.collect_list(F.struct("vec_id", "vector", *fields)).alias(name))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both take vec_id (long) and vector (array<long>). Returns query_id, rank (from 1), vec_id
    and score; equal scores are ranked by vec_id. A query with fewer than ``k`` candidates gets
    them all. Null ids and null or empty vectors take no part. If rows repeat an id, the
    smallest of its vectors counts, once. Only vectors of equal length are compared.
    """
    ship_package(vectors.sparkSession)
    one_each = lambda df: df.where("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = stored(one_each(vectors), "search-vectors")
    queries = stored(one_each(queries), "search-queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double")))
    rows, longest, components = candidates.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    asked, longest_query = queries.agg(F.count("*"), F.max(norm)).first()
    # Each block of one side is sent to every block of the other, so the blocks are as large as memory allows.
    most = max(BLOCK, NUMBERS // (components or 1))
    across, along = (max(1, -(-n // most), min(-(-n // BLOCK), LEAST_BLOCKS)) for n in (rows, asked))
    packed = _blocks(candidates, across, "candidates").withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(along - 1))))

    def over_all(ranges: DataFrame, work, schema: str) -> DataFrame:
        """Run ``work`` on every query block with every candidate block."""
        asked = _blocks(queries.join(ranges, "vec_id"), along, "queries", "low", "span", "width")
        asked = asked.withColumn("candidates_block", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        return packed.join(asked, ["dimension", "queries_block", "candidates_block"]).select("queries", "candidates").mapInArrow(work, schema)

    # No score is beyond the product of the two longest vectors.
    bound = int((longest or 0) * (longest_query or 0)) + 2
    span = 2 * bound
    width = -(-span // BINS)
    whole = lambda value, name: F.lit(value).cast("long").alias(name)
    ranges = queries.select("vec_id", whole(-bound, "low"), whole(span, "span"), whole(width, "width"), whole(k, "wanted"))
    while True:
        counts = over_all(ranges, _count_bins(k), "query_id long, bin long").groupBy("query_id", "bin").count()
        above = F.sum("count").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        found = counts.withColumn("above", above).join(ranges.withColumnRenamed("vec_id", "query_id"), "query_id")
        # The bin where the count reaches what is still wanted; with too few candidates, everything is taken.
        holds = found.where("above >= wanted and above - count < wanted").select(F.col("query_id").alias("vec_id"), (F.col("low") + F.col("bin") * F.col("width")).alias("at"), (F.col("wanted") - F.col("above") + F.col("count")).alias("left"))
        span, finer = width, -(-width // BINS)
        ranges = stored(ranges.join(holds, "vec_id", "left").select("vec_id", F.coalesce("at", "low").alias("low"), whole(span, "span"), whole(finer, "width"), F.coalesce("left", "wanted").alias("wanted")), "search-ranges")
        if width == 1:
            break
        width = finer
    best = over_all(ranges, _highest(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
