"""Key-following operators: semi-join reduction, nesting, child counts, lookups.

Children are always reduced to one row per parent key before they meet the
parent, so a parent never multiplies by comments x votes. Joins are plain
equi-joins; adaptive execution broadcasts a side only when its measured
size is under the threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_FIELDS = ("Id", "PostId", "Score", "Text", "CreationDate", "UserId", "UserDisplayName")


def keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one column."""
    out = df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull())
    return out.distinct()


def restrict(df: DataFrame, key_set: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` is in the one-column ``key_set`` (a semi-join)."""
    ks = key_set.select(F.col(key_set.columns[0]).alias(on))
    return df.join(ks, on, "left_semi")


def nest_comments(comments: DataFrame, name: str = "Comments") -> DataFrame:
    """Per PostId, every comment row as a struct, in ascending comment Id, repeats adjacent."""
    rec = F.struct(*[F.col(c) for c in COMMENT_FIELDS])
    return comments.groupBy("PostId").agg(F.sort_array(F.collect_list(rec)).alias(name))


def count_children(child: DataFrame, on: str, name: str) -> DataFrame:
    """Rows per key value, repeats included; map-side partial counts absorb hot keys."""
    return child.groupBy(on).agg(F.count(F.lit(1)).alias(name))


def attach_comments(parents: DataFrame, comments: DataFrame) -> DataFrame:
    """Parents with ``CommentCount_Comment`` and ``Comments`` ([] when none)."""
    nested = nest_comments(comments).withColumnRenamed("PostId", "_pid")
    out = parents.join(nested, parents["Id"] == nested["_pid"], "left").drop("_pid")
    empty = F.array().cast(nested.schema["Comments"].dataType)
    out = out.withColumn("Comments", F.coalesce(F.col("Comments"), empty))
    return out.withColumn("CommentCount_Comment", F.size("Comments").cast("long"))


def attach_vote_counts(parents: DataFrame, votes: DataFrame) -> DataFrame:
    """Parents with ``VoteCount``: votes per post, every type counting one, 0 when none."""
    vc = count_children(votes.select("PostId"), "PostId", "VoteCount").withColumnRenamed("PostId", "_vpid")
    out = parents.join(vc, parents["Id"] == vc["_vpid"], "left").drop("_vpid")
    return out.withColumn("VoteCount", F.coalesce(F.col("VoteCount"), F.lit(0)).cast("long"))


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, suffix: str = "_User") -> DataFrame:
    """Left join to a dimension; clashing right-hand names get ``suffix``, the right key is dropped."""
    clash = {c: f"{c}{suffix}" for c in dim.columns if c in df.columns and c != right_on}
    rkey = f"_{right_on}_r"
    right = dim.withColumnsRenamed({**clash, right_on: rkey})
    return df.join(right, df[left_on] == right[rkey], "left").drop(rkey)
