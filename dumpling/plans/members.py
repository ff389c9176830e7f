"""Member profiles: latest version per member, change merges, activity and authorship."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ("Id", "Reputation", "CreationDate", "DisplayName", "LastAccessDate", "WebsiteUrl", "Location", "AboutMe", "Views", "UpVotes", "DownVotes", "AccountId")
PROFILE_FIELDS = ("Reputation", "DisplayName", "Location", "LastAccessDate")


def users_latest(users: DataFrame) -> DataFrame:
    """One row per member Id: the latest LastAccessDate, then the highest Reputation.

    A max over a struct keyed by the ordering columns is a partial aggregate, so a
    member with many versions never needs its rows sorted together.
    """
    rec = F.struct(F.col("LastAccessDate").alias("_a"), F.col("Reputation").alias("_r"), F.struct(*USER_COLUMNS).alias("u"))
    best = users.groupBy("Id").agg(F.max(rec).alias("m"))
    return best.select(*[F.col(f"m.u.{c}").alias(c) for c in USER_COLUMNS])


def active_user_ids(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    owners = posts.where(F.col("OwnerUserId").isNotNull()).select(F.col("OwnerUserId").alias("UserId"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    authors = comments.where(F.col("UserId").isNotNull()).select("UserId", F.lit(0).alias("o"), F.lit(1).alias("c"))
    roles = owners.unionByName(authors).groupBy("UserId").agg((F.max("o") == 1).alias("IsOwner"), (F.max("c") == 1).alias("IsCommenter"))
    known = users.select(F.col("Id").alias("UserId")).distinct().withColumn("HasProfile", F.lit(True))
    out = roles.join(known, "UserId", "left")
    return out.select("UserId", "IsOwner", "IsCommenter", F.coalesce("HasProfile", F.lit(False)).alias("HasProfile"))


def inactive_members(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    acted = (
        posts.select(F.col("OwnerUserId").alias("Id"))
        .union(comments.select(F.col("UserId").alias("Id")))
        .union(votes.select(F.col("UserId").alias("Id")))
        .where(F.col("Id").isNotNull())
        .distinct()
    )
    u = users.groupBy("Id").agg(F.min("CreationDate").alias("CreationDate"))
    return u.join(acted, "Id", "left_anti")


def comments_with_authors(comments: DataFrame, users: DataFrame) -> DataFrame:
    c = comments.select("Id", "PostId", "UserId", "UserDisplayName").dropDuplicates(["Id"])
    # Whole rows are compared: two versions of a member may differ only in columns not shown here.
    u = users.distinct().select(F.col("Id").alias("_uid"), "DisplayName", "Reputation")
    j = c.join(u, c["UserId"] == u["_uid"], "left")
    name = F.when(F.col("UserId").isNull(), F.col("UserDisplayName")).otherwise(F.col("DisplayName"))
    return j.select("Id", "PostId", "UserId", name.alias("AuthorName"), "Reputation")


def apply_profile_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge creates, updates and deletes into one row per member, in change order.

    Only the last change per member decides presence and the four profile
    fields (nulls included). Any delete in a member's history wipes the other
    columns, so a member inserted again after a delete has them null. Repeated
    change ids apply once. The merge is one aggregate per member plus a full
    outer join, so it runs distributed and gives the same table on every rerun.
    """
    ch = changes.dropDuplicates(["ChangeId"])
    order = F.struct(F.col("ChangedAt"), F.col("ChangeId"), F.struct("Action", *PROFILE_FIELDS).alias("v"))
    last = ch.groupBy(F.col("UserId").alias("Id")).agg(
        F.max(order).alias("_last"), F.max((F.col("Action") == "delete").cast("int")).alias("_del")
    )
    last = last.select("Id", "_del", F.col("_last.v.Action").alias("_act"), *[F.col(f"_last.v.{c}").alias(f"_n_{c}") for c in PROFILE_FIELDS])
    j = base.join(last, "Id", "full")
    changed = F.col("_act").isNotNull()
    kept = j.where(~changed | (F.col("_act") != "delete"))
    cols = [F.col("Id")]
    for c in base.columns:
        if c == "Id":
            continue
        if c in PROFILE_FIELDS:
            cols.append(F.when(changed, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_del") == 1, F.lit(None).cast(base.schema[c].dataType)).otherwise(F.col(c)).alias(c))
    return kept.select(*cols)


def write_profile_merge(users: DataFrame, changes: DataFrame, path: str) -> str:
    """Write the merged member table to a new folder."""
    profile_merge(users, changes).write.parquet(path)
    return path


def profile_merge(users: DataFrame, changes: DataFrame) -> DataFrame:
    merged = apply_profile_changes(users_latest(users), changes)
    return merged.select("Id", "Reputation", "DisplayName", "Location", "LastAccessDate", "CreationDate", "AccountId")
