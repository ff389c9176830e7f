"""How many members stay active in the months after they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.functions.columns import utc_month


def activity_bitmaps(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """JoinMonth, MonthsLater, Bucket and Members: who was active when, as bitmaps of member ids.

    A bitmap holds the members of one bucket of ids, however often each was active, so
    bitmaps of several months merge into exact counts (``bitmap_or_agg``). Ids grow with the joining date, so a month's
    members fill few buckets.
    """
    joined = users.groupBy(F.col("Id").alias("UserId")).agg(F.min("CreationDate").alias("Joined"))
    joined = joined.select("UserId", utc_month("Joined").alias("JoinMonth"))
    active = posts.select(F.col("OwnerUserId").alias("UserId"), utc_month("CreationDate").alias("Month"))
    active = active.union(comments.select("UserId", utc_month("CreationDate"))).where("UserId is not null").distinct()
    later = (12 * (F.year("Month") - F.year("JoinMonth")) + F.month("Month") - F.month("JoinMonth")).cast("int")
    met = active.join(joined, "UserId").withColumn("MonthsLater", later).where("MonthsLater >= 0")
    return met.groupBy("JoinMonth", "MonthsLater", F.bitmap_bucket_number("UserId").alias("Bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("UserId")).alias("Members")
    )


def member_retention(users: DataFrame, posts: DataFrame, comments: DataFrame, months: int = 1) -> DataFrame:
    """JoinMonth, MonthsLater, Members (all who joined then) and Active (how many of them were active).

    With ``months`` over 1, periods of so many months are counted, a member once in each, and
    MonthsLater is a period's first month.
    """
    step = (F.floor(F.col("MonthsLater") / months) * months).cast("int").alias("MonthsLater")
    active = activity_bitmaps(users, posts, comments).groupBy("JoinMonth", step, "Bucket").agg(F.bitmap_count(F.bitmap_or_agg("Members")).alias("n"))
    active = active.groupBy("JoinMonth", "MonthsLater").agg(F.sum("n").alias("Active"))
    joined = users.groupBy("Id").agg(F.min("CreationDate").alias("Joined")).groupBy(utc_month("Joined").alias("JoinMonth")).agg(F.count("*").alias("Members"))
    return active.join(joined, "JoinMonth").select("JoinMonth", "MonthsLater", "Members", "Active")
