"""Mixing sources to target weights by systematic sampling, with DataFrame operations only.

Every document of a source is expected the same number of times in the mix. The
running sum of these expectations, started at one random offset, crosses a whole
number once for every copy the mix takes. Documents are summed in order of size, so
the copies are spread evenly over short and long documents and a source's total
stays close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 64
PART_ROWS = 100_000  # of a class that holds all documents; further documents make more parts


def word_count(text) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Share out ``share`` times all words among sources (source, source_size), adding ``target``.

    ``weights`` repeat over the sources in code point order, null last. No source gets more
    than ``most`` times its size; what it can't take goes to the others by weight. One row
    per source is ranked here, so this table is small whatever the number of documents.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    out = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most)).withColumn("fill", F.col("cap") / F.col("weight"))
    # If all sources that fill up sooner are full, each unit of weight gets this much of what is left.
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    out = out.withColumn("level", level)
    final = F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(everything)
    return out.select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * final), "cap").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """Decide how many times the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source`` and keeps all columns of ``docs`` in the struct
    ``row``. Adds size (words), source_size, target (words the mix should take from the source)
    and copies (0 up to ``most``, rounded up). Reruns agree. A null text has size 0; documents
    without a source form one source; repeated rows count one by one; a source without words
    has target 0 and no copies.
    """
    size = word_count("text")
    parts = max(PARTS, -(-docs.count() // PART_ROWS))
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size"))
    # Sizes within a fifth of each other share a class. Its parts split a class that many copies fall into.
    size_class = F.coalesce(F.when(F.col("size") > 0, F.floor(F.log2("size") * 4)), F.lit(-1))
    docs = docs.withColumn("size_class", size_class).withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)))
    groups = stored(docs.groupBy("source", "size_class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-groups")
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    groups = _join(groups, targets, ["source"], [F.col("a.size_class"), F.col("a.part"), F.col("a.before"), F.col("b.source_size"), F.col("b.target")])
    placed = _join(docs, groups, ["source", "size_class", "part"], [F.col("a.row"), F.col("a.doc_id"), F.col("a.size"), F.col("a.size_class"), F.col("a.part"), F.col("b.before"), F.col("b.source_size"), F.col("b.target")])
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "size_class", "part").orderBy("size", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(rank * expected + offset) - F.floor((rank - 1) * expected + offset)
    return placed.select("row", "doc_id", "source", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).alias("copies"))


def _join(a: DataFrame, b: DataFrame, keys: list[str], others: list[Column]) -> DataFrame:
    """Join on keys of which ``source`` may be null."""
    on = F.col("a.source").eqNullSafe(F.col("b.source"))
    for key in keys[1:]:
        on &= F.col(f"a.{key}") == F.col(f"b.{key}")
    return a.alias("a").join(b.alias("b"), on).select(F.col("a.source"), *others)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as :func:`mix_sources` takes it."""
    return mix_sources(docs, **options).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
