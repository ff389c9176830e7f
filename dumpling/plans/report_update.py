"""Keeping the full question report current as newer dumps arrive, and checking samples of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpling.operators.relations import count_children
from dumpling.plans.report import REPORT_COLUMNS, _report, full_question_report, questions, sampled_question_ids
from dumpling.session import materialize
from dumpling.sources.tables import Forum

FIGURES = ("Score", "ViewCount", "AnswerCount", "CommentCount", "CommentCount_Comment", "VoteCount")


def before(forum: Forum, since: dt.datetime) -> Forum:
    """The forum as a dump taken at ``since`` holds it; members are as they are now."""
    early = lambda df, when: df.where(F.col(when) < F.lit(since))
    return Forum(early(forum.posts, "CreationDate"), early(forum.comments, "CreationDate"), early(forum.votes, "ArrivedAt"), forum.users)


def changed_questions(forum: Forum, since: dt.datetime) -> DataFrame:
    """Id, Change, NewComments and NewVotes of questions that are new since then, or have new comments or votes."""
    asked = questions(forum.posts).select("Id", "CreationDate").dropDuplicates(["Id"])
    comments = count_children(forum.comments.where(F.col("CreationDate") >= F.lit(since)), "PostId", "NewComments")
    votes = count_children(forum.votes.where(F.col("ArrivedAt") >= F.lit(since)), "PostId", "NewVotes")
    found = asked.join(comments.withColumnRenamed("PostId", "Id"), "Id", "left").join(votes.withColumnRenamed("PostId", "Id"), "Id", "left")
    change = F.when(F.col("CreationDate") >= F.lit(since), "new").when(F.coalesce("NewComments", "NewVotes").isNotNull(), "changed")
    found = found.select("Id", change.alias("Change"), "NewComments", "NewVotes")
    return found.where("Change is not null").fillna(0, ["NewComments", "NewVotes"])


def write_report_before(forum: Forum, path: str, since: dt.datetime) -> None:
    """Write the full report as it stood at ``since``, as a table that :func:`update_report` can bring up to date."""
    full_question_report(before(forum, since)).write.parquet(f"{path}/update=0")


def read_updated_report(spark: SparkSession, path: str) -> DataFrame:
    """The report as it is now: each question's rows from the latest update that holds it."""
    table = spark.read.parquet(path)
    latest = table.where("update > 0").groupBy("Id").agg(F.max("update").alias("latest"))  # only of questions that ever changed
    return table.join(latest, "Id", "left").where(F.col("update") == F.coalesce("latest", F.lit(0))).select(*REPORT_COLUMNS)


def update_report(forum: Forum, path: str, since: dt.datetime) -> DataFrame:
    """Bring the report in ``path``, written from a dump taken at ``since``, up to date with ``forum``.

    Only new and changed questions are reported anew, and written beside what is there, which stays as it is.
    Repeating the update changes nothing. Returns the changes: Id, Change, NewComments, NewVotes
    and the question's counts as they are now.
    """
    spark = forum.posts.sparkSession
    changed = materialize(changed_questions(forum, since))
    ids = changed.select("Id")
    last = spark.read.parquet(path).agg(F.max("update")).first()[0]
    target = f"{path}/update={last + 1}"
    _report(questions(forum.posts).join(ids, "Id", "left_semi"), forum.comments, forum.votes, forum.users, ids).write.parquet(target)
    anew = spark.read.parquet(target)
    counts = anew.select("Id", "CommentCount_Comment", "VoteCount").distinct()
    return changed.join(counts, "Id").select("Id", "Change", "NewComments", "NewVotes", "CommentCount_Comment", "VoteCount")


def sample_representativeness(forum: Forum, k: int = 200, seed: int = 42) -> DataFrame:
    """How far the sampled report's figures are from those of all questions, one row for each figure.

    MaxGap is the largest difference between the shares of all questions and of the sample that lie at
    or below any value. Equal values are counted first, so only different ones are put in order.
    """
    asked = questions(forum.posts).select("Id", *FIGURES[:4]).dropDuplicates(["Id"])
    for children, name in ((forum.comments, FIGURES[4]), (forum.votes, FIGURES[5])):
        asked = asked.join(count_children(children, "PostId", name).withColumnRenamed("PostId", "Id"), "Id", "left").fillna(0, [name])
    sample = sampled_question_ids(forum.posts, k, seed).select("Id", F.lit(1).alias("sampled"))
    figures = asked.join(sample, "Id", "left").select(F.coalesce("sampled", F.lit(0)).alias("sampled"), F.explode(F.array(*[F.struct(F.lit(n).alias("Measure"), F.col(n).cast("long").alias("x")) for n in FIGURES])).alias("f"))
    values = figures.select("f.*", "sampled").where("x is not null").groupBy("Measure", "x").agg(F.count("*").alias("n"), F.sum("sampled").alias("s"))
    measure = Window.partitionBy("Measure")
    share = lambda c: F.try_divide(F.sum(c).over(measure.orderBy("x")), F.sum(c).over(measure))
    gaps = values.withColumn("gap", F.abs(share("n") - share("s"))).groupBy("Measure").agg(
        F.sum("n").alias("Questions"), F.sum("s").alias("Sampled"), F.try_divide(F.sum(F.col("x") * F.col("n")), F.sum("n")).alias("MeanAll"),
        F.try_divide(F.sum(F.col("x") * F.col("s")), F.sum("s")).alias("MeanSample"), F.max("gap").alias("MaxGap"),
    )
    names = forum.posts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in FIGURES])).alias("Measure"))
    return names.join(gaps, "Measure", "left").fillna(0, ["Questions", "Sampled"])
