"""The question report: a hand-made golden case and a brute-force check at scale."""

import datetime as dt
import hashlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from dumpling.plans import report as R
from dumpling.sources.tables import Forum

UTC = dt.timezone.utc


def table(spark, data_dir, name, rows):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def golden(spark, data_dir):
    t = dt.datetime(2020, 1, 1, tzinfo=UTC)
    posts = [
        dict(Id=1, PostTypeId=1, OwnerUserId=10, CreationDate=t, CommentCount=9, Score=1, Body="", LastActivityDate=t),
        dict(Id=2, PostTypeId=2, ParentId=1, OwnerUserId=12, CreationDate=t, CommentCount=0, Score=0, Body="", LastActivityDate=t),
        dict(Id=3, PostTypeId=1, CreationDate=t, CommentCount=0, Score=0, Body="", LastActivityDate=t),
        dict(Id=5, PostTypeId=1, OwnerUserId=99, CreationDate=t, CommentCount=0, Score=0, Body="", LastActivityDate=t),
        dict(Id=7, PostTypeId=1, OwnerUserId=11, CreationDate=t, CommentCount=0, Score=0, Body="", LastActivityDate=t),
        dict(Id=7, PostTypeId=1, OwnerUserId=11, CreationDate=t, CommentCount=0, Score=0, Body="", LastActivityDate=t),
    ]
    comments = [
        dict(Id=22, PostId=1, UserId=11, Text="second by id", Score=0, CreationDate=t),
        dict(Id=21, PostId=1, Text="first by id", Score=0, CreationDate=t),
        dict(Id=21, PostId=1, Text="first by id", Score=0, CreationDate=t),
        dict(Id=23, PostId=2, UserId=12, Text="on an answer", Score=0, CreationDate=t),
        dict(Id=25, PostId=7, Text="on seven", Score=0, CreationDate=t),
    ]
    votes = [dict(Id=i, PostId=p, VoteTypeId=v, CreationDate=t, ArrivedAt=t) for i, p, v in [(31, 1, 2), (32, 1, 3), (33, 2, 2), (34, 3, 5), (34, 3, 5)]]
    users = [
        dict(Id=10, Reputation=100, AccountId=4, CreationDate=t, DisplayName="a", LastAccessDate=t, Views=1, UpVotes=2, DownVotes=3),
        dict(Id=11, Reputation=110, CreationDate=t, DisplayName="b", LastAccessDate=t, Views=0, UpVotes=0, DownVotes=0),
        dict(Id=11, Reputation=111, CreationDate=t, DisplayName="b", LastAccessDate=t, Views=0, UpVotes=0, DownVotes=0),
    ]
    return Forum(
        posts=table(spark, data_dir, "forum_posts", posts),
        comments=table(spark, data_dir, "forum_comments", comments),
        votes=table(spark, data_dir, "forum_votes", votes),
        users=table(spark, data_dir, "forum_users", users),
    )


def test_golden_report(golden):
    rep = R.question_report(golden, k=10, seed=42)
    assert rep.columns == list(R.REPORT_COLUMNS)
    rows = sorted(((r["Id"], r["OwnerUserId"], r["CommentCount_Comment"], r["VoteCount"], r["Reputation"], [c["Id"] for c in r["Comments"]]) for r in rep.collect()), key=repr)
    assert rows == sorted([
        (1, 10, 3, 2, 100, [21, 21, 22]),
        (3, None, 0, 2, None, []),
        (5, 99, 0, 0, None, []),
        (7, 11, 1, 0, 110, [25]), (7, 11, 1, 0, 111, [25]),
        (7, 11, 1, 0, 110, [25]), (7, 11, 1, 0, 111, [25]),
    ], key=repr)
    dup = {r["Id"]: r["Rows"] for r in R.duplicate_report_ids(rep).collect()}
    assert dup == {7: 4}


def test_golden_aligned_subset(golden):
    got = sorted(tuple(r) for r in R.aligned_subset(golden, k=10, seed=42).collect())
    want = sorted([("posts", 1), ("posts", 3), ("posts", 5), ("posts", 7), ("comments", 21), ("comments", 22), ("comments", 25),
                   ("votes", 31), ("votes", 32), ("votes", 34), ("users", 10), ("users", 11)])
    assert got == want


@pytest.mark.parametrize("k", [0, -1, "x", 1.5, True])
def test_rejects_bad_k(golden, k):
    with pytest.raises(ValueError):
        R.question_report(golden, k=k, seed=42)


def test_report_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    posts = pq.read_table(f"{folder}/forum_posts.parquet").to_pandas()
    comments = pq.read_table(f"{folder}/forum_comments.parquet").to_pandas()
    votes = pq.read_table(f"{folder}/forum_votes.parquet").to_pandas()
    users = pq.read_table(f"{folder}/forum_users.parquet").to_pandas()
    q = posts[posts.PostTypeId == 1]
    ids = sorted(set(q.Id), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[:200]
    want = []
    for _, p in q[q.Id.isin(ids)].iterrows():
        cm = comments[comments.PostId == p.Id].sort_values("Id")
        nv = int((votes.PostId == p.Id).sum())
        owners = users[users.Id == p.OwnerUserId] if pd.notna(p.OwnerUserId) else users.iloc[0:0]
        reps = [int(x) for x in owners.Reputation] or [None]
        for rep in reps:
            want.append((int(p.Id), len(cm), nv, rep, tuple(int(x) for x in cm.Id)))
    got = [(r["Id"], r["CommentCount_Comment"], r["VoteCount"], r["Reputation"], tuple(c["Id"] for c in r["Comments"]))
           for r in R.question_report(Forum.load(spark, folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_full_report_covers_every_question_row(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    f = Forum.load(spark, folder)
    full = R.full_question_report(f)
    posts = pq.read_table(f"{folder}/forum_posts.parquet").to_pandas()
    users = pq.read_table(f"{folder}/forum_users.parquet").to_pandas()
    q = posts[posts.PostTypeId == 1]
    per_owner = users.Id.value_counts()
    expected = sum(int(per_owner.get(o, 1)) if pd.notna(o) else 1 for o in q.OwnerUserId)
    assert full.count() == expected
    top = full.where("Id = 1").select("VoteCount", "CommentCount_Comment").distinct().collect()
    votes = pq.read_table(f"{folder}/forum_votes.parquet").to_pandas()
    comments = pq.read_table(f"{folder}/forum_comments.parquet").to_pandas()
    if top:
        assert (top[0]["VoteCount"], top[0]["CommentCount_Comment"]) == (int((votes.PostId == 1).sum()), int((comments.PostId == 1).sum()))
