"""Approximate queries stay within their stated error against exact answers."""

import pyarrow.parquet as pq

from dumpling.plans import estimates as E


def within(est, exact, rel, small, absolute=1):
    return abs(est - exact) <= (absolute if exact < small else rel * exact)


def test_distinct_commenters(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r["PostId"]: r["Commenters"] for r in E.approx_distinct_commenters(spark.read.parquet(f"{folder}/forum_comments.parquet")).collect()}
    c = pq.read_table(f"{folder}/forum_comments.parquet").to_pandas()
    exact = c.groupby("PostId").UserId.nunique()
    assert set(got) == set(exact.index)
    for pid, n in exact.items():
        assert within(got[pid], n, 0.10, 10), pid


def test_vote_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r["Quantile"]: r["Value"] for r in E.approx_vote_quantiles(spark.read.parquet(f"{folder}/forum_votes.parquet")).collect()}
    v = pq.read_table(f"{folder}/forum_votes.parquet").to_pandas().drop_duplicates("Id")
    counts = sorted(v.groupby("PostId").size().tolist())
    n = len(counts)
    for q, value in got.items():
        ranks = [i for i, x in enumerate(counts, 1) if x == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_top_posts(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r["PostId"]: r["Votes"] for r in E.approx_top_posts(spark.read.parquet(f"{folder}/forum_votes.parquet").repartition(7)).collect()}
    v = pq.read_table(f"{folder}/forum_votes.parquet").to_pandas()
    exact = v.PostId.value_counts()
    margin = 0.001 * len(v)
    assert len(got) == 20
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= margin
    twentieth = exact.iloc[19]
    for pid, n in exact.items():
        if n > twentieth + margin:
            assert pid in got
    assert max(got, key=got.get) == 1


def test_active_members_and_tag_commenters(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    posts = spark.read.parquet(f"{folder}/forum_posts.parquet")
    comments = spark.read.parquet(f"{folder}/forum_comments.parquet")
    got = {r["Year"]: r["Members"] for r in E.approx_active_members(posts, comments).collect()}
    p = pq.read_table(f"{folder}/forum_posts.parquet").to_pandas()
    c = pq.read_table(f"{folder}/forum_comments.parquet").to_pandas()
    acts = {}
    for d, m in list(zip(p.CreationDate, p.OwnerUserId)) + list(zip(c.CreationDate, c.UserId)):
        if m == m and m is not None:
            acts.setdefault(d.year, set()).add(int(m))
    assert set(got) == set(acts)
    for y, s in acts.items():
        assert within(got[y], len(s), 0.05, 20)
    tags = {r["Tag"]: r["Commenters"] for r in E.approx_tag_commenters(posts, comments).collect()}
    import re

    q = p[p.PostTypeId == 1].drop_duplicates("Id")
    by_post = c.dropna(subset=["UserId"]).groupby("PostId").UserId.apply(set).to_dict()
    tag_questions = {}
    for i, t in zip(q.Id, q.Tags):
        for name in {x.lower() for x in re.findall(r"<([^<>]*)>", t or "") if x}:
            tag_questions.setdefault(name, set()).add(i)
    exact = {t: len(set().union(*[by_post.get(i, set()) for i in ids])) for t, ids in tag_questions.items()}
    assert set(tags) == set(exact)
    for t, n in exact.items():
        assert within(tags[t], n, 0.10, 10), t
