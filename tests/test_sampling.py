"""Exact, stratified and Bernoulli samples: brute-force equality and partitioning independence."""

import hashlib
import math

import pyarrow.parquet as pq
import pytest

from dumpling.operators.sampling import bernoulli_keys, ranked_sample


def md5_rank(ids, seed):
    return sorted(set(ids), key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


@pytest.mark.parametrize("k", [1, 7, 1000, 10**9])
def test_ranked_sample_equals_brute_force(spark, k):
    ids = list(range(-50, 3000)) + [5, 5, 17]  # repeated ids count once; negative ids keep their sign
    df = spark.createDataFrame([(i,) for i in ids], "Id long")
    got = [(r["Id"], r["Rank"]) for r in ranked_sample(df, k, 42).orderBy("Rank").collect()]
    want = md5_rank(ids, 42)[:k]
    assert got == [(i, n + 1) for n, i in enumerate(want)]


def test_ranked_sample_ignores_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "Id")
    a = ranked_sample(df.repartition(1), 5000, 3).collect()
    b = ranked_sample(df.repartition(17, "Id"), 5000, 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_stratified_sample(spark):
    rows = [(i, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "Id long, Year int")
    got = {(r["Year"], r["Id"], r["Rank"]) for r in ranked_sample(df, 4, 42, strata=["Year"]).collect()}
    want = set()
    for y in range(3):
        for n, i in enumerate(md5_rank([i for i, yy in rows if yy == y], 42)[:4]):
            want.add((y, i, n + 1))
    assert got == want


def test_bernoulli_is_deterministic_and_near_fraction(spark):
    df = spark.range(0, 200000).withColumnRenamed("id", "Id")
    a = bernoulli_keys(df.repartition(3), 0.01, 42).select("Id").collect()
    b = bernoulli_keys(df.repartition(11), 0.01, 42).select("Id").collect()
    assert sorted(a) == sorted(b)
    n, p = 200000, 0.01
    assert abs(len(a) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_sample_exact_large_equals_sample_exact(spark, data_dir):
    from dumpling.plans.report import sampled_question_ids

    posts = spark.read.parquet(f"{data_dir}/sf0.1/forum_posts.parquet")
    q = pq.read_table(f"{data_dir}/sf0.1/forum_posts.parquet").to_pandas()
    ids = md5_rank(q[q.PostTypeId == 1].Id.tolist(), 42)
    k = math.ceil(len(ids) / 10)
    got = sorted((r["Rank"], r["Id"]) for r in sampled_question_ids(posts, k, 42).collect())
    assert got == [(n + 1, i) for n, i in enumerate(ids[:k])]
