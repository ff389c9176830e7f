"""Approximate reports: distinct commenters, vote quantiles, top posts, active members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.functions.columns import tag_set, utc_year
from dumpling.operators.sketches import approx_distinct, approx_quantiles, distinct_sketch, heavy_hitters, merged_estimate


def approx_distinct_commenters(comments: DataFrame) -> DataFrame:
    return comments.groupBy("PostId").agg(approx_distinct(F.col("UserId")).alias("Commenters"))


def approx_vote_quantiles(votes: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    per_post = votes.select("Id", "PostId").dropDuplicates(["Id"]).groupBy("PostId").agg(F.count(F.lit(1)).alias("Votes"))
    return approx_quantiles(per_post, "Votes", list(quantiles))


def approx_top_posts(votes: DataFrame, n: int = 20) -> DataFrame:
    top = heavy_hitters(votes, "PostId", n)
    return top.select("PostId", F.col("Estimate").alias("Votes"))


def approx_tag_commenters(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One sketch per question, merged per tag: comments are never multiplied by tags."""
    q = posts.where(F.col("PostTypeId") == 1).select("Id", "Tags").dropDuplicates(["Id"])
    qt = q.select("Id", F.explode(tag_set("Tags")).alias("Tag"))
    sk = comments.groupBy(F.col("PostId").alias("Id")).agg(distinct_sketch(F.col("UserId")).alias("s"))
    j = qt.join(sk, "Id", "left")
    return j.groupBy("Tag").agg(F.coalesce(merged_estimate("s"), F.lit(0.0)).alias("Commenters"))


def approx_active_members(posts: DataFrame, comments: DataFrame, lg_k: int = 14) -> DataFrame:
    acts = posts.select(utc_year("CreationDate").alias("Year"), F.col("OwnerUserId").alias("m")).unionByName(
        comments.select(utc_year("CreationDate").alias("Year"), F.col("UserId").alias("m"))
    ).where(F.col("m").isNotNull())
    return acts.groupBy(F.col("Year").cast("int").alias("Year")).agg(approx_distinct(F.col("m"), lg_k).alias("Members"))
