"""Approximate aggregates for very large, skewed tables.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): fixed-size,
  mergeable, exact-by-construction for small sets, and combined map-side.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary).
* Heavy hitters use ``approx_top_k``: a bounded summary per task, merged at the
  end, so a post holding a third of all rows costs one counter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# lgConfigK 12: 4096 buckets, about 1.6% relative standard error.
DEFAULT_LG_K = 12


def approx_distinct(c, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values; 0 for none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def distinct_sketch(c, lg_k: int = DEFAULT_LG_K) -> Column:
    return F.hll_sketch_agg(c, lg_k)


def merged_estimate(sketch, lg_k: int = DEFAULT_LG_K) -> Column:
    """Merge per-group sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).cast("double")


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """``Quantile, Value`` rows; rank error at most 1/accuracy of the row count."""
    qs = F.percentile_approx(F.col(value), F.array(*[F.lit(float(q)) for q in quantiles]), accuracy)
    row = df.agg(qs.alias("v"))
    arr = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("x"))
    out = row.select(F.explode(arr).alias("e"))
    return out.select(F.col("e.q").alias("Quantile"), F.col("e.x").cast("double").alias("Value"))


def heavy_hitters(df: DataFrame, key: str, k: int, tracked: int = 100_000) -> DataFrame:
    """The k most frequent values of ``key`` with estimated counts: ``key, Estimate``.

    Each task tracks at most ``tracked`` values, so a count is wrong by a few
    hundred-thousandths of all rows at most, and exact while all values fit.
    """
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(tracked)})").alias("top")).select(F.explode("top").alias("e"))
    return top.where("e.item is not null").select(F.col("e.item").alias(key), F.col("e.count").cast("double").alias("Estimate"))
