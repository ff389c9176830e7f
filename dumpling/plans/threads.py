"""Whole question threads as JSON cells."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.functions.text import utc_text
from dumpling.operators.relations import COMMENT_FIELDS

log = logging.getLogger(__name__)

CELL_CHARS = 32_767  # what a spreadsheet cell holds
ANSWER_FIELDS = ("Id", "CreationDate", "Score", "Body", "OwnerUserId", "OwnerDisplayName")


def _record(fields: tuple[str, ...], *more: str) -> Column:
    return F.struct(*[utc_text(f).alias(f) if f == "CreationDate" else F.col(f) for f in fields], *more)


def answer_threads_json(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Id and ThreadJson: each question's comments, and its answers with theirs, as one JSON text.

    Every list is in ascending Id and holds each Id once. Comments are brought together per post
    first, then answers per question, so nothing is multiplied.
    """
    record = _record(COMMENT_FIELDS)
    nested = comments.dropDuplicates(["Id"]).groupBy("PostId").agg(F.sort_array(F.collect_list(record)).alias("Comments"))
    with_comments = lambda df: df.join(nested, df["Id"] == nested["PostId"], "left").withColumn("Comments", F.coalesce("Comments", F.array()))
    answers = with_comments(posts.where("PostTypeId = 2 and ParentId is not null").select("ParentId", *ANSWER_FIELDS).dropDuplicates(["Id"]))
    answers = answers.groupBy("ParentId").agg(F.sort_array(F.collect_list(_record(ANSWER_FIELDS, "Comments"))).alias("Answers"))
    questions = with_comments(posts.where("PostTypeId = 1").select("Id").distinct()).select("Id", "Comments")
    threads = questions.join(answers, questions["Id"] == answers["ParentId"], "left").withColumn("Answers", F.coalesce("Answers", F.array()))
    return threads.select("Id", F.to_json(F.struct("Comments", "Answers"), {"ignoreNullFields": "false"}).alias("ThreadJson"))


def write_threads(threads: DataFrame, path: str) -> DataFrame:
    """Write the threads as a table, and beside it those questions whose cell no spreadsheet can hold.

    The second table has the suffix ``_too_long`` and columns Id and Characters; it is returned.
    """
    threads.write.parquet(path)
    spark, listed = threads.sparkSession, f"{path.rstrip('/')}_too_long"
    spark.read.parquet(path).select("Id", F.length("ThreadJson").alias("Characters")).where(F.col("Characters") > CELL_CHARS).write.parquet(listed)
    too_long = spark.read.parquet(listed)
    if n := too_long.count():
        log.warning("%d threads are longer than a spreadsheet cell, listed in %s", n, listed)
    return too_long
