"""The question report and the key-following subsets around it.

Plan of the sampled report::

    posts    -> questions -> exact sample ids (bucketed top-k) --------------+
    comments -> semi-join on sampled ids -> ordered array per post --- left join
    votes    -> semi-join on sampled ids -> count per post ------------ left join
    users    -> semi-join on owner ids ------------------------------- left join -> 25 columns

Semi-joins run before the aggregates, so only the sample's children are
grouped. The full report skips the semi-joins and joins pre-aggregated
children to every question.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.functions.columns import tag_set
from dumpling.operators.relations import attach_comments, attach_vote_counts, keys, restrict
from dumpling.operators.sampling import ranked_sample
from dumpling.session import materialize
from dumpling.sources.tables import Forum

log = logging.getLogger(__name__)

POST_COLUMNS = (
    "Id", "PostTypeId", "CreationDate", "Score", "ViewCount", "Body", "OwnerUserId",
    "LastEditorUserId", "LastEditDate", "LastActivityDate", "Title", "Tags", "AnswerCount",
    "CommentCount", "AcceptedAnswerId", "ClosedDate",
)
OWNER_COLUMNS = ("Reputation", "LastAccessDate", "Views", "UpVotes", "DownVotes", "AccountId")
REPORT_COLUMNS = POST_COLUMNS + ("CommentCount_Comment", "VoteCount") + OWNER_COLUMNS + ("Comments",)


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1)


def sampled_question_ids(posts: DataFrame, k, seed) -> DataFrame:
    """Distinct question Ids ranked by md5('<seed>:<Id>'), first k kept: ``Id, Rank``."""
    return ranked_sample(questions(posts).select("Id"), k, seed)


def _sample_ids(posts: DataFrame, k, seed) -> DataFrame:
    """The sampled ids, computed once and stored, since every branch of a report reads them."""
    return materialize(sampled_question_ids(posts, k, seed).select("Id"))


def _report(parents: DataFrame, comments: DataFrame, votes: DataFrame, users: DataFrame, parent_ids: DataFrame | None) -> DataFrame:
    base = parents.select(*POST_COLUMNS)
    if parent_ids is not None:
        # The sampled rows are few and read by three branches: store them once.
        base = materialize(base)
        comments = restrict(comments, parent_ids, "PostId")
        votes = restrict(votes.select("PostId"), parent_ids, "PostId")
        users = restrict(users, keys(base, "OwnerUserId"), "Id")
    out = attach_comments(base, comments)
    out = attach_vote_counts(out, votes)
    if parent_ids is not None:
        owners = users.select(F.col("Id").alias("_owner"), *OWNER_COLUMNS)
        return out.join(owners, out["OwnerUserId"] == owners["_owner"], "left").select(*REPORT_COLUMNS)
    # Profiles come to the posts: only pairs of ids are dealt by owner, where a few owners have very many posts.
    owned = base.select(F.col("Id").alias("_post"), F.col("OwnerUserId").alias("_owner")).where("OwnerUserId is not null").distinct()
    profiles = owned.join(users.select(F.col("Id").alias("_owner"), *OWNER_COLUMNS), "_owner")
    # The difference keeps the owner out of the join's keys, so the wide rows stay where they are, dealt by post.
    same = (out["Id"] == profiles["_post"]) & (out["OwnerUserId"] - profiles["_owner"] == 0)
    return out.join(profiles, same, "left").select(*REPORT_COLUMNS)


def question_report(forum: Forum, k=200, seed=42) -> DataFrame:
    """One row per sampled question row and matching owner row, with comments, vote count and profile."""
    ids = _sample_ids(forum.posts, k, seed)
    sampled = questions(forum.posts).join(ids, "Id", "left_semi")
    return _report(sampled, forum.comments, forum.votes, forum.users, ids)


def full_question_report(forum: Forum) -> DataFrame:
    """The report for every question row, without sampling."""
    return _report(questions(forum.posts), forum.comments, forum.votes, forum.users, None)


def duplicate_report_ids(report: DataFrame) -> DataFrame:
    """Post Ids on more than one report row: ``Id, Rows``. A warning list; nothing is removed."""
    return report.groupBy("Id").agg(F.count(F.lit(1)).alias("Rows")).where(F.col("Rows") > 1)


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the report as a Parquet table, and the Ids that occur more than once beside it.

    The second table has the suffix ``_repeated_ids``; it is returned, and a warning tells
    how many there are.
    """
    report.write.mode(mode).parquet(path)
    written = report.sparkSession.read.parquet(path)
    listed = f"{path.rstrip('/')}_repeated_ids"
    duplicate_report_ids(written).write.mode(mode).parquet(listed)
    repeated = report.sparkSession.read.parquet(listed)
    if n := repeated.count():
        log.warning("question report: %d post ids occur more than once, listed in %s", n, listed)
    return repeated


def aligned_subset_keys(forum: Forum, k=200, seed=42) -> dict[str, DataFrame]:
    """The key sets of a consistent subset: sampled questions, their comments, votes and members."""
    ids = _sample_ids(forum.posts, k, seed)
    cm = restrict(forum.comments, ids, "PostId")
    vt = restrict(forum.votes, ids, "PostId")
    owners = keys(questions(forum.posts).join(ids, "Id", "left_semi"), "OwnerUserId", "Id")
    authors = keys(cm, "UserId", "Id")
    members = restrict(forum.users.select("Id"), owners.union(authors), "Id")
    return {
        "posts": ids,
        "comments": keys(cm, "Id"),
        "votes": keys(vt, "Id"),
        "users": members.distinct(),
    }


def subset_rows(key_sets: dict[str, DataFrame]) -> DataFrame:
    """Flatten key sets into ``TableName, Id`` rows."""
    parts = [ks.select(F.lit(name).alias("TableName"), F.col("Id").cast("long").alias("Id")) for name, ks in key_sets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aligned_subset(forum: Forum, k=200, seed=42) -> DataFrame:
    return subset_rows(aligned_subset_keys(forum, k, seed))


def write_aligned_subset(forum: Forum, path: str, k=200, seed=42) -> dict[str, str]:
    """Write the four subset tables with their full rows (repeated rows kept) under ``path``."""
    ks = aligned_subset_keys(forum, k, seed)
    tables = {
        "posts": restrict(forum.posts, ks["posts"], "Id"),
        "comments": restrict(forum.comments, ks["comments"], "Id"),
        "votes": restrict(forum.votes, ks["votes"], "Id"),
        "users": restrict(forum.users, ks["users"], "Id"),
    }
    out = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.parquet(target)
        out[name] = target
    return out


def stage_counts(forum: Forum, k=200, seed=42) -> DataFrame:
    """Rows seen and kept per stage of the sampled report, and the report's size."""
    ids = _sample_ids(forum.posts, k, seed)
    sid = ids.withColumn("_s", F.lit(True))
    q = questions(forum.posts).join(sid, "Id", "left")
    posts = q.agg(F.count(F.lit(1)).alias("Seen"), F.count("_s").alias("Kept"))
    c = forum.comments.join(sid.withColumnRenamed("Id", "PostId"), "PostId", "left")
    comments = c.agg(F.count(F.lit(1)).alias("Seen"), F.count("_s").alias("Kept"))
    v = forum.votes.select("PostId").join(sid.withColumnRenamed("Id", "PostId"), "PostId", "left")
    votes = v.agg(F.count(F.lit(1)).alias("Seen"), F.count("_s").alias("Kept"))
    owners = keys(questions(forum.posts).join(ids, "Id", "left_semi"), "OwnerUserId", "Id")
    authors = keys(restrict(forum.comments, ids, "PostId"), "UserId", "Id")
    wanted = owners.union(authors).distinct().withColumn("_s", F.lit(True))
    u = forum.users.select("Id").join(wanted, "Id", "left")
    users = u.agg(F.count(F.lit(1)).alias("Seen"), F.count("_s").alias("Kept"))
    n = _report(questions(forum.posts).join(ids, "Id", "left_semi"), forum.comments, forum.votes, forum.users, ids).agg(F.count(F.lit(1)).alias("Seen")).withColumn("Kept", F.col("Seen"))
    parts = [(name, df) for name, df in [("posts", posts), ("comments", comments), ("votes", votes), ("users", users), ("report", n)]]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("Stage"), F.col("Seen").cast("long"), F.col("Kept").cast("long"))
        out = df if out is None else out.unionByName(df)
    return out


def top_tag(posts: DataFrame) -> DataFrame:
    """The tag carried by the most distinct questions, ties by the smaller name (one row)."""
    qt = questions(posts).select("Id", F.explode(tag_set("Tags")).alias("Tag")).distinct()
    counts = qt.groupBy("Tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "Tag").limit(1).select("Tag")


def report_by_tag(forum: Forum, tag: str | None = None, k=50, seed=42) -> DataFrame:
    """The report for a sample drawn only from questions carrying one tag."""
    q = questions(forum.posts)
    tagged = q.select("Id", F.explode(tag_set("Tags")).alias("Tag"))
    if tag is None:
        chosen = tagged.join(top_tag(forum.posts), "Tag", "left_semi")
    else:
        chosen = tagged.where(F.col("Tag") == F.lit(tag.lower()))
    ids = materialize(ranked_sample(chosen.select("Id"), k, seed).select("Id"))
    rep = _report(q.join(ids, "Id", "left_semi"), forum.comments, forum.votes, forum.users, ids)
    return rep.select("Id", "Title", "Tags", "CommentCount_Comment", "VoteCount", "Reputation")


def user_aligned_subset_keys(forum: Forum, k=50, seed=7) -> dict[str, DataFrame]:
    """Sampled members and the posts they own, the comments they wrote and the votes on those posts."""
    members = materialize(ranked_sample(forum.users.select("Id"), k, seed).select("Id"))
    posts = keys(restrict(forum.posts, members, "OwnerUserId"), "Id")
    comments = keys(restrict(forum.comments, members, "UserId"), "Id")
    votes = keys(restrict(forum.votes, posts, "PostId"), "Id")
    return {"users": members, "posts": posts, "comments": comments, "votes": votes}


def user_aligned_subset(forum: Forum, k=50, seed=7) -> DataFrame:
    return subset_rows(user_aligned_subset_keys(forum, k, seed))


def write_user_aligned_subset(forum: Forum, path: str, k=50, seed=7) -> dict[str, str]:
    ks = user_aligned_subset_keys(forum, k, seed)
    tables = {
        "users": restrict(forum.users, ks["users"], "Id"),
        "posts": restrict(forum.posts, ks["posts"], "Id"),
        "comments": restrict(forum.comments, ks["comments"], "Id"),
        "votes": restrict(forum.votes, ks["votes"], "Id"),
    }
    out = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.parquet(target)
        out[name] = target
    return out
