"""Reproducible samples that do not depend on partitioning.

Every candidate key gets the rank key ``md5('<seed>:<id>')``. An exact sample
of size k is the k smallest keys, ties broken by the id. Instead of one task
merging a top-k from every partition, candidates are spread over 2**20 hash
buckets: a small count per bucket gives each bucket's starting rank, only the
buckets that start below k are kept, and ranks are assigned within buckets.
This holds for any k, up to the whole table, and no step gathers candidates
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.columns import sample_key
from dumpling.session import positive_int

# 5 hex digits of the MD5 key: 2**20 buckets, so the bucket table stays small.
BUCKET_HEX_DIGITS = 5


def ranked_sample(candidates: DataFrame, k, seed, key: str = "Id", strata: list[str] | None = None) -> DataFrame:
    """The first ``min(k, n)`` distinct keys by ``(md5('<seed>:<key>'), key)`` with ``Rank`` from 1.

    With ``strata``, the ranking restarts within each stratum and up to k keys are
    kept per stratum. Returns ``strata + [key, 'Rank']``.
    """
    k = positive_int(k)
    strata = list(strata or [])
    cand = candidates.select(*strata, key).where(F.col(key).isNotNull()).distinct()
    cand = cand.withColumn("_h", sample_key(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    counts = cand.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_off") < k)
    starts = starts.select(*strata, "_b", "_off")
    if not strata:
        # Without strata at most 2**20 buckets start below k: a fixed bound, so broadcast.
        starts = F.broadcast(starts)
    picked = cand.join(starts, [*strata, "_b"])
    within = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    ranked = picked.withColumn("Rank", F.col("_off") + F.row_number().over(within))
    return ranked.where(F.col("Rank") <= k).select(*strata, key, "Rank")


def bernoulli_keys(candidates: DataFrame, fraction: float, seed, key: str = "Id") -> DataFrame:
    """Keep each distinct key with probability ``fraction``, decided by the key and seed only."""
    if not (0.0 <= float(fraction) <= 1.0):
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    h = sample_key(key, seed)
    # The first 13 hex digits give a uniform 52-bit integer.
    u = F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))
    return candidates.where(F.col(key).isNotNull()).where(u < F.lit(float(fraction)))


def first_rows(df: DataFrame, n, order: list[str]) -> DataFrame:
    """The first ``min(n, rows)`` rows in ``order`` with ``Pos`` from 1 (a top-n, n is the feature)."""
    n = positive_int(n, "N")
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("Pos", F.row_number().over(w).cast("long"))
