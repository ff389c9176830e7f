"""Who knows what: ranks of members by their answers, per tag and over the whole forum."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.columns import tag_set
from dumpling.session import materialize

VOTE_POINTS = {1: 15, 2: 10, 3: -2}  # accepted, up, down
DAMPING = 0.85


def _posts(posts: DataFrame, kind: int, *columns: str) -> DataFrame:
    """Posts of one type, each Id once."""
    return posts.where(F.col("PostTypeId") == kind).select("Id", *columns).dropDuplicates(["Id"])


def up_votes_per_post(votes: DataFrame) -> DataFrame:
    """PostId and its number of different up votes."""
    up = votes.where("VoteTypeId = 2").select("Id", "PostId").dropDuplicates(["Id"])
    return up.groupBy("PostId").agg(F.count("*").alias("UpVotes"))


def answers_by_member(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """QuestionId, UserId, UpVotes and Answers: what each member's answers to a question earned."""
    answers = _posts(posts, 2, "ParentId", "OwnerUserId").where("ParentId is not null and OwnerUserId is not null")
    earned = answers.join(up_votes_per_post(votes), answers["Id"] == F.col("PostId"), "left")
    return earned.groupBy(F.col("ParentId").alias("QuestionId"), F.col("OwnerUserId").alias("UserId")).agg(
        F.sum(F.coalesce("UpVotes", F.lit(0))).alias("UpVotes"), F.count("*").alias("Answers")
    )


def question_tags(posts: DataFrame) -> DataFrame:
    """QuestionId and Tag: every tag of every question once, lower-cased."""
    return _posts(posts, 1, "Tags").select(F.col("Id").alias("QuestionId"), F.explode(tag_set("Tags")).alias("Tag"))


def first_rows(df: DataFrame, group: str, order: list[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Spark keeps no more than ``k`` rows of a group in each task before it brings the group
    together, so a very large group is never sorted as a whole.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(name) <= k)


def tag_top_answerers(posts: DataFrame, votes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members whose answers under each tag earned the most up votes, ties by the smaller UserId.

    An answer counts under every tag of its question. Answers counts those without votes too,
    but members without any up vote under a tag aren't ranked.
    """
    earned = answers_by_member(posts, votes).join(question_tags(posts), "QuestionId")
    totals = earned.groupBy("Tag", "UserId").agg(F.sum("UpVotes").alias("UpVotes"), F.sum("Answers").alias("Answers")).where("UpVotes > 0")
    return first_rows(totals, "Tag", [F.desc("UpVotes"), F.asc("UserId")], k, "Position").select("Tag", "Position", "UserId", "UpVotes", "Answers")


def best_per_tag_set(sets: DataFrame, per_tag: DataFrame, k: int, depth: int = 32) -> DataFrame:
    """The ``k`` members with the most points under all tags of each set: TagSet, UserId, Points and Place.

    ``sets`` holds different sets (TagSet), ``per_tag`` what each member earned under each tag (Tag, UserId, Earned).
    Only the first ``depth`` members of every tag are candidates. Anyone else has at most the sum of what
    the last of these earned; where that could still be among the ``k`` best, the set is served again with more candidates.
    """
    best, depth, done = [F.desc("Points"), F.asc("UserId")], max(depth, k), []
    while True:
        heads = first_rows(per_tag, "Tag", [F.desc("Earned"), F.asc("UserId")], depth, "Rank")
        seen = materialize(sets.select("TagSet", F.explode("TagSet").alias("Tag")).join(heads, "Tag"))
        entries = seen.select("TagSet", "UserId").distinct().select("TagSet", "UserId", F.explode("TagSet").alias("Tag"))
        points = entries.join(per_tag, ["Tag", "UserId"]).groupBy("TagSet", "UserId").agg(F.sum("Earned").alias("Points"))
        found = materialize(first_rows(points, "TagSet", best, k, "Place"))
        others = seen.where(F.col("Rank") == depth).groupBy("TagSet").agg(F.sum("Earned").alias("Most"), F.max("UserId").alias("After"))
        last = found.where(F.col("Place") == k).select("TagSet", "Points", "UserId")
        # Someone who equals the last candidates under every tag comes after all of them.
        beaten = (F.col("Points") > F.col("Most")) | (F.col("Points") == F.col("Most")) & (F.col("UserId") <= F.col("After"))
        sets = materialize(others.join(last, "TagSet").where(~beaten).select("TagSet"))
        if sets.isEmpty():
            return reduce(DataFrame.union, [*done, found])
        done.append(found.join(sets, "TagSet", "left_anti"))
        depth *= 8


def question_routing(posts: DataFrame, votes: DataFrame, k: int = 5) -> DataFrame:
    """For each open question without an answer, the ``k`` members whose answers under its tags earned the most.

    A member's Points are the up votes of their answers, each times the number of tags that the
    answered question shares with the open one. They are summed per tag first, and open questions
    with the same tags are served together, each set of tags from the best members of its tags. The asker is never suggested.
    """
    answered = _posts(posts, 2, "ParentId").select(F.col("ParentId").alias("Id"))
    waiting = _posts(posts.where("ClosedDate is null"), 1, "Tags", "OwnerUserId").join(answered, "Id", "left_anti")
    waiting = materialize(waiting.select(F.col("Id").alias("QuestionId"), "OwnerUserId", F.array_sort(tag_set("Tags")).alias("TagSet")))
    per_tag = answers_by_member(posts, votes).where("UpVotes > 0").join(question_tags(posts), "QuestionId")
    per_tag = materialize(per_tag.groupBy("Tag", "UserId").agg(F.sum("UpVotes").alias("Earned")))
    # One more than asked for, since one of them may be the asker.
    members = best_per_tag_set(waiting.select("TagSet").distinct(), per_tag, k + 1)
    suggested = waiting.join(members, "TagSet").where(~F.col("OwnerUserId").eqNullSafe(F.col("UserId")))
    return first_rows(suggested, "QuestionId", [F.desc("Points"), F.asc("UserId")], k, "Position").select(F.col("QuestionId").alias("Id"), "Position", "UserId", "Points")


def member_reputation_audit(users: DataFrame, posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Members whose declared reputation isn't what the votes on their posts add up to: UserId, Declared, Earned.

    Votes are summed per post and posts per owner, each Id once. A member listed with two
    reputations is judged on both.
    """
    points = F.lit(0)
    for kind, worth in VOTE_POINTS.items():
        points = F.when(F.col("VoteTypeId") == kind, worth).otherwise(points)
    cast = votes.where(F.col("VoteTypeId").isin(*VOTE_POINTS)).select("Id", "PostId", points.alias("Points")).dropDuplicates(["Id"])
    per_post = cast.groupBy("PostId").agg(F.sum("Points").alias("Points"))
    owned = posts.where("OwnerUserId is not null").select("Id", "OwnerUserId").dropDuplicates(["Id"])
    per_owner = owned.join(per_post, owned["Id"] == per_post["PostId"]).groupBy(F.col("OwnerUserId").alias("UserId")).agg(F.sum("Points").alias("Points"))
    declared = users.select(F.col("Id").alias("UserId"), F.col("Reputation").alias("Declared")).distinct()
    earned = F.greatest(F.lit(1), 1 + F.coalesce("Points", F.lit(0))).cast("long")
    return declared.join(per_owner, "UserId", "left").select("UserId", "Declared", earned.alias("Earned")).where("Declared <> Earned")


def answer_links(posts: DataFrame) -> DataFrame:
    """Asker, Answerer and Links: how often one member answered another's questions."""
    asked = _posts(posts, 1, "OwnerUserId").select(F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("Asker"))
    answers = _posts(posts, 2, "ParentId", "OwnerUserId").select("ParentId", F.col("OwnerUserId").alias("Answerer"))
    return answers.join(asked, "ParentId").where("Asker <> Answerer").groupBy("Asker", "Answerer").agg(F.count("*").alias("Links"))


def member_answer_rank(posts: DataFrame, within: float = 0.001, steps: int = 6) -> DataFrame:
    """Rank members by who answers whom: an answer to someone who ranks high counts more.

    Each member passes 0.85 of their rank to those who answered them, in proportion to the answers;
    members nobody answered pass it to all alike. Returns UserId, Rank (all sum to 1) and Answers.

    What members without answers pass on reaches everyone equally, so it only scales the solution:
    it is left out of the steps, and the ranks are scaled at the end. Every member begins with 1. Once no
    rank grows by more than ``d`` in a step, each is known to lie within a share ``d`` of its
    solution. The state is stored after every ``steps`` steps, and a lost executor costs no more than those.
    """
    links = materialize(answer_links(posts))
    shares = links.join(links.groupBy("Asker").agg(F.sum("Links").alias("All")), "Asker")
    shares = materialize(shares.select("Asker", "Answerer", (DAMPING * F.col("Links") / F.col("All")).alias("Share")))
    members = links.select(F.col("Asker").alias("UserId"), F.lit(0).cast("long").alias("Links")).union(links.select("Answerer", "Links"))
    members = materialize(members.groupBy("UserId").agg(F.sum("Links").alias("Answers")))
    ranks = members.select("UserId", F.lit(1.0).alias("Rank"), F.lit(1.0).alias("Growth"))
    while True:
        for _ in range(steps):
            # What grew in the last step is passed on in this one.
            passed = ranks.join(shares, ranks["UserId"] == shares["Asker"]).select(F.col("Answerer").alias("UserId"), F.lit(0.0).alias("Rank"), (F.col("Growth") * F.col("Share")).alias("Growth"))
            ranks = ranks.select("UserId", "Rank", F.lit(0.0).alias("Growth")).union(passed)
            ranks = ranks.groupBy("UserId").agg((F.sum("Rank") + F.sum("Growth")).alias("Rank"), F.sum("Growth").alias("Growth"))
        ranks = materialize(ranks)
        total, growth = ranks.agg(F.sum("Rank"), F.max("Growth")).first()
        if total is None or growth <= within / 2:
            break
    return ranks.join(members, "UserId").select("UserId", (F.col("Rank") / F.lit(total)).alias("Rank"), "Answers")
