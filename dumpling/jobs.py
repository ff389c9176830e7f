"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each reads its input tables
from ``folder`` (Parquet, one file or folder per table) and returns a lazy
DataFrame; jobs with side outputs (tables, workbooks) write them under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.plans import analytics as A
from dumpling.plans import audits as U
from dumpling.plans import dump_workbooks as W
from dumpling.plans import estimates as E
from dumpling.plans import expertise as K
from dumpling.plans import export as X
from dumpling.plans import members as M
from dumpling.plans import report as R
from dumpling.plans import report_update as N
from dumpling.plans import retention as T
from dumpling.plans import similar_titles as S
from dumpling.plans import threads as H
from dumpling.operators.relations import attach_comments, attach_vote_counts, count_children, keys, lookup, nest_comments, restrict
from dumpling.session import scratch_path
from dumpling.sources import dumps as D
from dumpling.sources import repair as P
from dumpling.sources.tables import Forum, read_table


def _forum(spark: SparkSession, folder: str) -> Forum:
    return Forum.load(spark, folder)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Question report and subsets -----------------------------------------------------------

def question_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_report(_forum(spark, folder), k=200, seed=42)


def full_question_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.full_question_report(_forum(spark, folder))


def report_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_report_ids(R.question_report(_forum(spark, folder), k=200, seed=42))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.stage_counts(_forum(spark, folder), k=200, seed=42)


def aligned_subset(spark: SparkSession, folder: str) -> DataFrame:
    return R.aligned_subset(_forum(spark, folder), k=200, seed=42)


def user_aligned_subset(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_aligned_subset(_forum(spark, folder), k=50, seed=7)


def report_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_by_tag(_forum(spark, folder), tag=None, k=50, seed=42)


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sampled report as workbook parts and return the rows read back from them."""
    rep = R.question_report(_forum(spark, folder), k=200, seed=42)
    target = scratch_path(spark, "workbooks")
    X.write_workbooks(rep, target)
    return X.read_workbooks(spark, target, list(R.REPORT_COLUMNS))


# Samples -------------------------------------------------------------------------------

def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    ids = R.sampled_question_ids(_t(spark, folder, "forum_posts"), k=1000, seed=42)
    return ids.select("Id", F.col("Rank").cast("int"))


def sample_exact_large(spark: SparkSession, folder: str) -> DataFrame:
    posts = _t(spark, folder, "forum_posts")
    n = R.questions(posts).select("Id").distinct().count()
    k = max(1, math.ceil(n / 10))
    return R.sampled_question_ids(posts, k=k, seed=42).select("Id", F.col("Rank").cast("long"))


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    return A.bernoulli_sample(_t(spark, folder, "forum_posts"), fraction=0.01, seed=42)


def stratified_question_sample(spark: SparkSession, folder: str) -> DataFrame:
    return A.stratified_question_sample(_t(spark, folder, "forum_posts"), k=20, seed=42)


def first_n_posts(spark: SparkSession, folder: str) -> DataFrame:
    return A.first_n_posts(_t(spark, folder, "forum_posts"), n=100)


# Relations -----------------------------------------------------------------------------

def post_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.post_vote_counts(_t(spark, folder, "forum_votes"))


def post_comment_lists(spark: SparkSession, folder: str) -> DataFrame:
    return A.post_comment_lists(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


def comments_json(spark: SparkSession, folder: str) -> DataFrame:
    return A.comments_json(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


def question_threads(spark: SparkSession, folder: str) -> DataFrame:
    return A.question_threads(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


def active_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    f = _forum(spark, folder)
    return M.active_user_ids(f.posts, f.comments, f.users)


def comments_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    return M.comments_with_authors(_t(spark, folder, "forum_comments"), _t(spark, folder, "forum_users"))


def vote_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.vote_type_breakdown(_t(spark, folder, "forum_votes"))


# Analytics -----------------------------------------------------------------------------

def votes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.votes_per_day(_t(spark, folder, "forum_votes"))


def questions_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.questions_per_month(_t(spark, folder, "forum_posts"))


def answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    return A.answer_latency(_t(spark, folder, "forum_posts"))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    return A.unanswered_questions(_t(spark, folder, "forum_posts"))


def top_voted_questions(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_voted_questions(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_votes"), n=10)


def top_commenters(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_commenters(_t(spark, folder, "forum_comments"), n=10)


def tag_question_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.tag_question_counts(_t(spark, folder, "forum_posts"))


def tag_activity(spark: SparkSession, folder: str) -> DataFrame:
    f = _forum(spark, folder)
    return A.tag_activity(f.posts, f.comments, f.votes)


def tag_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    f = _forum(spark, folder)
    return A.tag_daily_activity(f.posts, f.votes)


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return A.tag_cooccurrence(_t(spark, folder, "forum_posts"))


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return A.tag_case_variants(_t(spark, folder, "forum_posts"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = _forum(spark, folder)
    return A.user_activity_summary(f.users, f.posts, f.comments, f.votes)


def late_votes(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_votes(_t(spark, folder, "forum_votes"))


def votes_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return A.votes_dedup(_t(spark, folder, "forum_votes"))


def code_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return A.code_blocks(_t(spark, folder, "forum_posts"))


def body_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    return A.body_plain_text(_t(spark, folder, "forum_posts"))


# Estimates -----------------------------------------------------------------------------

def approx_distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_distinct_commenters(_t(spark, folder, "forum_comments"))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_vote_quantiles(_t(spark, folder, "forum_votes"))


def approx_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_top_posts(_t(spark, folder, "forum_votes"), n=20)


def approx_tag_commenters(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_tag_commenters(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_active_members(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


# Audits --------------------------------------------------------------------------------

def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.join_audit(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_comments"))


def orphan_votes(spark: SparkSession, folder: str) -> DataFrame:
    return U.orphan_votes(_t(spark, folder, "forum_votes"), _t(spark, folder, "forum_posts"))


def answer_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.answer_count_audit(_t(spark, folder, "forum_posts"))


def answer_parent_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.answer_parent_audit(_t(spark, folder, "forum_posts"))


def accepted_answer_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.accepted_answer_audit(_t(spark, folder, "forum_posts"))


def owner_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.owner_audit(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_users"))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    names = ["forum_posts", "forum_comments", "forum_votes", "forum_users", "profile_changes"]
    return U.duplicate_ids({n: _t(spark, folder, n) for n in names})


def score_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.score_audit(_t(spark, folder, "forum_posts"), _t(spark, folder, "forum_votes"))


# Members -------------------------------------------------------------------------------

def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    return M.users_latest(_t(spark, folder, "forum_users"))


def profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    return M.profile_merge(_t(spark, folder, "forum_users"), _t(spark, folder, "profile_changes"))


def inactive_members(spark: SparkSession, folder: str) -> DataFrame:
    f = _forum(spark, folder)
    return M.inactive_members(f.users, f.posts, f.comments, f.votes)


# Raw dumps -----------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "dump_lines")


def xml_row_scan(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_row_scan(_lines(spark, folder))


def xml_tag_scan(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_tag_scan(_lines(spark, folder), tag="record")


def xml_namespace_scan(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_namespace_scan(_lines(spark, folder))


def xml_child_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_child_flatten(_lines(spark, folder))


def schema_union(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_union(_lines(spark, folder))


def xml_malformed_check(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_malformed_check(_lines(spark, folder))


def tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return D.tag_profile(_lines(spark, folder))


def cast_required_int(spark: SparkSession, folder: str) -> DataFrame:
    return D.cast_required_int(_lines(spark, folder))


def cast_optional_int(spark: SparkSession, folder: str) -> DataFrame:
    return D.cast_optional_int(_lines(spark, folder))


def xml_preview(spark: SparkSession, folder: str) -> DataFrame:
    return D.xml_preview(_lines(spark, folder), n=5, tag="row")


def dump_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.dump_file_summary(_lines(spark, folder))


def dump_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dump file as a workbook, and return the rows read back from them."""
    target = scratch_path(spark, "dump-workbooks")
    written, _ = W.write_dump_workbooks(_lines(spark, folder), target)
    return W.read_dump_workbooks(written, target)


def dump_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The records of damaged dump files, intact or lost; the repaired files and the lost records are written, too."""
    repaired = P.repair_dump(_lines(spark, folder))
    P.write_repaired(repaired, scratch_path(spark, "repaired"))
    return repaired.records.select("File", "Pos", "LineNo", "Intact", "Attributes")


def dump_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    return D.ingest_dump(_lines(spark, folder), "posts").table


def dump_ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    return D.ingest_dump(_lines(spark, folder), "comments").table


def dump_ingest_votes(spark: SparkSession, folder: str) -> DataFrame:
    return D.ingest_dump(_lines(spark, folder), "votes").table


def dump_ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    return D.ingest_dump(_lines(spark, folder), "users").table


# Building blocks of the report, each as its own job over the sampled questions ---------

def _sampled(spark: SparkSession, folder: str):
    f = _forum(spark, folder)
    ids = R._sample_ids(f.posts, 200, 42)
    return f, ids


def filter_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Question rows only (PostTypeId 1), every column."""
    return R.questions(_t(spark, folder, "forum_posts"))


def filter_key_present(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows of the Comments and Votes files that carry a PostId, and Users rows that carry an Id."""
    lines = _lines(spark, folder)
    rows = D.xml_row_scan(lines)
    key = F.when(F.col("File").endswith("/Users.xml"), F.col("Attributes")["Id"]).otherwise(F.col("Attributes")["PostId"])
    kept = rows.where(F.col("File").endswith("/Comments.xml") | F.col("File").endswith("/Votes.xml") | F.col("File").endswith("/Users.xml"))
    return kept.where(key.isNotNull()).select("File", "Pos", key.alias("KeyText"))


def semi_join_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments on the sampled questions (comments on their answers excluded)."""
    f, ids = _sampled(spark, folder)
    return restrict(f.comments, ids, "PostId")


def semi_join_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Votes on the sampled questions."""
    f, ids = _sampled(spark, folder)
    return restrict(f.votes, ids, "PostId")


def semi_join_users(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows of owners of sampled questions and of authors of their comments."""
    f, ids = _sampled(spark, folder)
    owners = keys(R.questions(f.posts).join(ids, "Id", "left_semi"), "OwnerUserId", "Id")
    authors = keys(restrict(f.comments, ids, "PostId"), "UserId", "Id")
    return restrict(f.users, owners.union(authors).distinct(), "Id")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null sampled post ids, owner ids and commenter ids, as (KeyKind, Id)."""
    f, ids = _sampled(spark, folder)
    owners = keys(R.questions(f.posts).join(ids, "Id", "left_semi"), "OwnerUserId", "Id")
    authors = keys(restrict(f.comments, ids, "PostId"), "UserId", "Id")
    parts = [ids.select(F.lit("post").alias("KeyKind"), "Id"), owners.select(F.lit("owner").alias("KeyKind"), "Id"),
             authors.select(F.lit("commenter").alias("KeyKind"), "Id")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def union_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of owner and commenter ids of the sampled questions."""
    f, ids = _sampled(spark, folder)
    owners = keys(R.questions(f.posts).join(ids, "Id", "left_semi"), "OwnerUserId", "Id")
    authors = keys(restrict(f.comments, ids, "PostId"), "UserId", "Id")
    return owners.union(authors).distinct()


def collect_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's comments as one ordered array, keyed by PostId (posts missing from the table included)."""
    return nest_comments(_t(spark, folder, "forum_comments"))


def nest_join_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled questions with their ordered comment arrays attached, [] when none."""
    f, ids = _sampled(spark, folder)
    sampled = R.questions(f.posts).join(ids, "Id", "left_semi").select("Id", "Title")
    return attach_comments(sampled, restrict(f.comments, ids, "PostId"))


def count_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote rows per sampled question, every type counting one."""
    f, ids = _sampled(spark, folder)
    return count_children(restrict(f.votes, ids, "PostId").select("PostId"), "PostId", "VoteCount")


def left_join_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled question rows with their vote count, 0 when none."""
    f, ids = _sampled(spark, folder)
    sampled = R.questions(f.posts).join(ids, "Id", "left_semi").select("Id", "Title")
    return attach_vote_counts(sampled, restrict(f.votes, ids, "PostId"))


def left_join_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled question rows with each matching owner row; a shared name gets the suffix _User."""
    f, ids = _sampled(spark, folder)
    sampled = R.questions(f.posts).join(ids, "Id", "left_semi").select("Id", "OwnerUserId", "CreationDate")
    owners = f.users.select("Id", "Reputation", "CreationDate")
    return lookup(sampled, owners, "OwnerUserId", "Id")


def project_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 report columns in order, for every question (the full report's projection)."""
    return R.full_question_report(_forum(spark, folder)).select(*R.REPORT_COLUMNS)


def array_length(spark: SparkSession, folder: str) -> DataFrame:
    """Comments found per post, 0 when none; the lists themselves are not built."""
    counts = count_children(_t(spark, folder, "forum_comments"), "PostId", "n").withColumnRenamed("PostId", "Id")
    posts = _t(spark, folder, "forum_posts").select("Id").distinct()
    return posts.join(counts, "Id", "left").select("Id", F.coalesce("n", F.lit(0)).alias("CommentCount_Comment"))


def nested_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled report's comment lists rendered as JSON text cells."""
    from dumpling.functions.text import comments_to_json

    rep = R.question_report(_forum(spark, folder), k=200, seed=42)
    return rep.select("Id", comments_to_json("Comments").alias("CommentsJson")).distinct()


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Child-element text of export records, outer white space stripped ('' for an empty child)."""
    lines = _lines(spark, folder)
    recs = D.xml_child_flatten(lines)
    return recs.select("File", "Pos", "Title", "Tag", "Body")


def fill_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Those preview cells that are '' because the record lacks the column, not because its value is empty."""
    return D.preview_cells(_lines(spark, folder), n=5, tag="row").where("Value is null").fillna("", "Value")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids that occur on more than one row of the full question report."""
    return R.duplicate_report_ids(R.full_question_report(_forum(spark, folder)))


def first_n(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 post rows in dump order."""
    return A.first_n_posts(_t(spark, folder, "forum_posts"), n=100)


# Members and their answers ---------------------------------------------------------------

def member_answer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Members by who answers whom: answering people who rank high counts more."""
    return K.member_answer_rank(_t(spark, folder, "forum_posts"))


def tag_top_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten members with the most up votes on their answers, for every tag."""
    f = _forum(spark, folder)
    return K.tag_top_answerers(f.posts, f.votes)


def question_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Five members to ask about each open question without an answer."""
    f = _forum(spark, folder)
    return K.question_routing(f.posts, f.votes)


def member_reputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose declared reputation disagrees with the votes on their posts."""
    f = _forum(spark, folder)
    return K.member_reputation_audit(f.users, f.posts, f.votes)


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many members of each joining month were active in it and in the months after."""
    f = _forum(spark, folder)
    return T.member_retention(f.users, f.posts, f.comments)


def answer_threads_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every question's answers and comments as one JSON cell; those too long for a spreadsheet are listed beside the table."""
    f = _forum(spark, folder)
    target = scratch_path(spark, "threads")
    H.write_threads(H.answer_threads_json(f.posts, f.comments), target)
    return spark.read.parquet(target)


# Reports over time ------------------------------------------------------------------------

NEWER_DUMP = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def report_update(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of an earlier dump, bring it up to date, and list the questions that changed."""
    f, path = _forum(spark, folder), scratch_path(spark, "updated-report")
    N.write_report_before(f, path, NEWER_DUMP)
    return N.update_report(f, path, NEWER_DUMP)


def sample_representativeness(spark: SparkSession, folder: str) -> DataFrame:
    """How well the sampled report stands for all questions, figure by figure."""
    return N.sample_representativeness(_forum(spark, folder))


def answered_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Answered questions with much the same title, for every open one without an answer."""
    return S.answered_elsewhere(_t(spark, folder, "forum_posts"))
