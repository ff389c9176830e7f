"""Consistency audits: declared counts against found rows, dangling references, duplicates.

Each audit reduces the child table to one row per parent key, then compares
with an equi-join; dangling references are anti-joins. Nothing is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).dropDuplicates([cols[0]])


def join_audit(posts: DataFrame, comments: DataFrame) -> DataFrame:
    found = _distinct(comments, "Id", "PostId").groupBy("PostId").agg(F.count(F.lit(1)).alias("Found"))
    p = _distinct(posts, "Id", "CommentCount")
    mismatch = (
        p.join(found, p["Id"] == found["PostId"], "left")
        .select("Id", F.col("CommentCount").alias("Declared"), F.coalesce("Found", F.lit(0)).alias("Found"))
        .where(~F.col("Declared").eqNullSafe(F.col("Found")))
        .select("Id", F.lit("count_mismatch").alias("Issue"), F.col("Declared").cast("int"), F.col("Found").cast("long"))
    )
    orphans = found.join(posts.select(F.col("Id").alias("PostId")), "PostId", "left_anti").select(
        F.col("PostId").alias("Id"), F.lit("orphan").alias("Issue"), F.lit(None).cast("int").alias("Declared"), F.col("Found").cast("long")
    )
    return mismatch.unionByName(orphans)


def orphan_votes(votes: DataFrame, posts: DataFrame) -> DataFrame:
    v = _distinct(votes, "Id", "PostId", "CreationDate")
    per = v.groupBy("PostId").agg(F.count(F.lit(1)).alias("Votes"), F.min("CreationDate").alias("FirstDay"), F.max("CreationDate").alias("LastDay"))
    return per.join(posts.select(F.col("Id").alias("PostId")), "PostId", "left_anti")


def answer_count_audit(posts: DataFrame) -> DataFrame:
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()).select("Id", "ParentId").dropDuplicates(["Id"])
    found = answers.groupBy(F.col("ParentId").alias("Id")).agg(F.count(F.lit(1)).alias("Found"))
    q = posts.where(F.col("PostTypeId") == 1).select("Id", "AnswerCount").dropDuplicates(["Id"])
    out = q.join(found, "Id", "left").select("Id", F.col("AnswerCount").alias("Declared"), F.coalesce("Found", F.lit(0)).cast("long").alias("Found"))
    return out.where(F.coalesce("Declared", F.lit(0)) != F.col("Found"))


def answer_parent_audit(posts: DataFrame) -> DataFrame:
    answers = posts.where(F.col("PostTypeId") == 2).select("Id", "ParentId").dropDuplicates(["Id"])
    kinds = posts.select(F.col("Id").alias("ParentId"), F.col("PostTypeId").alias("_pt")).distinct()
    # A post id's type is the same in every copy; any non-question type flags the answer.
    parent = kinds.groupBy("ParentId").agg(F.max(F.when(F.col("_pt") == 1, 1).otherwise(0)).alias("_q"), F.count(F.lit(1)).alias("_n"))
    j = answers.join(parent, "ParentId", "left")
    issue = F.when(F.col("ParentId").isNull() | F.col("_n").isNull(), F.lit("missing")).when(F.col("_q") == 0, F.lit("not_question"))
    return j.select("Id", "ParentId", issue.alias("Issue")).where(F.col("Issue").isNotNull())


def accepted_answer_audit(posts: DataFrame) -> DataFrame:
    q = posts.where((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull()).select("Id", "AcceptedAnswerId").dropDuplicates(["Id"])
    target = posts.select(F.col("Id").alias("AcceptedAnswerId"), F.col("PostTypeId").alias("_pt"), F.col("ParentId").alias("_parent")).dropDuplicates(["AcceptedAnswerId"])
    j = q.join(target, "AcceptedAnswerId", "left")
    issue = (
        F.when(F.col("_pt").isNull(), F.lit("missing"))
        .when(F.col("_pt") != 2, F.lit("not_answer"))
        .when(~F.col("_parent").eqNullSafe(F.col("Id")), F.lit("other_question"))
    )
    return j.select("Id", "AcceptedAnswerId", issue.alias("Issue")).where(F.col("Issue").isNotNull())


def owner_audit(posts: DataFrame, users: DataFrame) -> DataFrame:
    p = posts.where(F.col("PostTypeId").isin(1, 2)).select("Id", "OwnerUserId", "OwnerDisplayName").dropDuplicates(["Id"])
    known = users.select(F.col("Id").alias("OwnerUserId")).distinct().withColumn("_k", F.lit(True))
    j = p.join(known, "OwnerUserId", "left")
    issue = F.when(F.col("OwnerUserId").isNull(), F.lit("no_owner")).when(F.col("_k").isNull(), F.lit("unknown_owner"))
    return j.select("Id", "OwnerUserId", "OwnerDisplayName", issue.alias("Issue")).where(F.col("Issue").isNotNull())


def duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, ids on more than one row with the number of distinct full rows among them.

    Repeated ids are found first with a per-id count (combined map-side); only
    the rows of those ids, a small share of each table, are then compared in
    full, so wide text columns are never shuffled for the whole table.
    """
    out = None
    for name, df in tables.items():
        key = "ChangeId" if "ChangeId" in df.columns else "Id"
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        rows = df.join(repeated.select(key), key, "left_semi")
        # Distinct full rows compare nulls as equal, as DISTINCT does.
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per = versions.groupBy(key).agg(F.sum("_c").alias("Rows"), F.count(F.lit(1)).alias("Versions"))
        part = per.select(F.lit(name).alias("TableName"), F.col(key).cast("long").alias("Id"), F.col("Rows").cast("long"), F.col("Versions").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def score_audit(posts: DataFrame, votes: DataFrame) -> DataFrame:
    v = votes.where(F.col("VoteTypeId").isin(2, 3)).select("Id", "PostId", "VoteTypeId").dropDuplicates(["Id"])
    found = v.groupBy(F.col("PostId").alias("Id")).agg(F.sum(F.when(F.col("VoteTypeId") == 2, 1).otherwise(-1)).alias("Found"))
    p = posts.select("Id", "Score").dropDuplicates(["Id"])
    j = p.join(found, "Id", "left").select("Id", F.col("Score").alias("Declared"), F.coalesce("Found", F.lit(0)).cast("long").alias("Found"))
    return j.where(~F.col("Declared").eqNullSafe(F.col("Found")))
