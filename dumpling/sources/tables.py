"""Readers for the forum tables stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FORUM_TABLES = ("forum_posts", "forum_comments", "forum_votes", "forum_users", "profile_changes", "dump_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Forum:
    """The four forum tables of one dump, as lazily read DataFrames."""

    posts: DataFrame
    comments: DataFrame
    votes: DataFrame
    users: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forum":
        return cls(
            posts=read_table(spark, folder, "forum_posts"),
            comments=read_table(spark, folder, "forum_comments"),
            votes=read_table(spark, folder, "forum_votes"),
            users=read_table(spark, folder, "forum_users"),
        )
