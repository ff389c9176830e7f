"""Ranks, retention and threads against plain versions. All posts and comments are made up for the test."""

import datetime as dt
import json
import random

import numpy as np
from pyspark.sql import functions as F

from dumpling.plans import expertise
from dumpling.plans.expertise import best_per_tag_set, first_rows, member_answer_rank, question_routing
from dumpling.plans.retention import member_retention
from dumpling.plans.threads import CELL_CHARS, answer_threads_json, write_threads

POSTS = "Id long, PostTypeId int, ParentId long, OwnerUserId long"


def exact_ranks(links, n):
    """Solve the rank equations directly."""
    passed = np.zeros((n, n))
    for (a, b), count in links.items():
        passed[b, a] = count
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))


def test_member_ranks_are_close_to_the_exact_solution(spark):
    pick, posts = random.Random(2), []
    for question in range(400):
        asker = int(pick.paretovariate(0.7)) % 40
        posts += [(question, 1, None, asker)] * (1 + question % 3 // 2)
        posts += [(1000 + question * 10 + i, 2, question, 20 + int(pick.paretovariate(0.5)) % 30) for i in range(pick.randint(0, 4))]
    odd = [(9000, 2, 8888, 1), (9001, 2, 9000, 2), (9002, 2, None, 3), (9003, 1, None, None), (9004, 2, 9003, 77), (9005, 1, None, 88), (9006, 2, 9005, None), (9007, 2, 9005, 88)]
    links, owner = {}, {i: o for i, kind, _, o in posts if kind == 1}
    for _, kind, parent, answerer in set(posts):
        if kind == 2 and owner[parent] != answerer:
            links[owner[parent], answerer] = links.get((owner[parent], answerer), 0) + 1
    names = sorted({m for link in links for m in link})
    ranks = exact_ranks({(names.index(a), names.index(b)): n for (a, b), n in links.items()}, len(names))
    found = {r.UserId: r for r in member_answer_rank(spark.createDataFrame(posts + odd, POSTS)).collect()}
    assert sorted(found) == names
    assert any(a not in {x for x, _ in links} for a in names)  # some pass their rank to all
    assert max(abs(found[m].Rank / r - 1) for m, r in zip(names, ranks, strict=True)) < 0.001
    assert {m: r.Answers for m, r in found.items()} == {m: sum(n for (_, b), n in links.items() if b == m) for m in names}


def test_no_links_give_no_ranks(spark):
    assert member_answer_rank(spark.createDataFrame([(1, 1, None, 5), (2, 2, 1, 5)], POSTS)).collect() == []


def test_first_rows_keep_few_rows_of_a_group_before_the_shuffle(spark):
    rows = first_rows(spark.range(10_000).select((F.col("id") % 2).alias("g"), "id"), "g", [F.desc("id")], 3, "n")
    assert sorted(map(tuple, rows.collect())) == [(0, 9994, 3), (0, 9996, 2), (0, 9998, 1), (1, 9995, 3), (1, 9997, 2), (1, 9999, 1)]
    assert "Partial" in rows._jdf.queryExecution().executedPlan().toString()


def test_best_members_of_tag_sets_with_few_candidates_and_many_ties(spark):
    pick = random.Random(5)
    earned = {(tag, user): pick.choice([1, 1, 1, 2, 3, int(pick.paretovariate(0.8))]) for tag in "abcdef" for user in range(300) if pick.random() < 0.4}
    earned |= {("g", user): 1 for user in range(300)}
    sets = [sorted(pick.sample("abcdefgz", size)) for size in (1, 2, 3, 4, 5) for _ in range(8)]
    sets = [list(x) for x in sorted(set(map(tuple, sets)))]
    per_tag = spark.createDataFrame([(*key, n) for key, n in earned.items()], "Tag string, UserId long, Earned long")
    found = best_per_tag_set(spark.createDataFrame([(x,) for x in sets], "TagSet array<string>"), per_tag, 4, depth=4).collect()
    wanted = set()
    for tags in sets:
        points = {user: sum(earned.get((tag, user), 0) for tag in tags) for user in range(300)}
        ranked = sorted((-n, user) for user, n in points.items() if n)[:4]
        wanted |= {(*tags, user, -n, place) for place, (n, user) in enumerate(ranked, 1)}
    assert {(*r.TagSet, r.UserId, r.Points, r.Place) for r in found} == wanted
    assert len(found) == len(wanted)


def test_routing_joins_few_members_to_each_set_of_tags(spark, monkeypatch):
    members, names = 3000, [f"t{i}" for i in range(12)]
    posts = [(i, 1, None, None, f"<{names[i % 12]}><{names[i * 5 % 11]}>", None) for i in range(members)]  # answered
    posts += [(10_000 + i, 2, i, i, None, None) for i in range(members)]
    posts += [(20_000 + i, 1, None, 7, f"<{a}><{b}>", None) for i, (a, b) in enumerate((a, b) for a in names for b in names if a < b)]
    posts = spark.createDataFrame(posts, "Id long, PostTypeId int, ParentId long, OwnerUserId long, Tags string, ClosedDate timestamp")
    votes = spark.createDataFrame([(i * 100 + n, 10_000 + i, 2) for i in range(members) for n in range(1 + i % 40 // 39 * (i % 7))], "Id long, PostId long, VoteTypeId int")
    sizes, store = [], expertise.materialize

    def stored(df):
        sizes.append((kept := store(df)).count())
        return kept

    monkeypatch.setattr(expertise, "materialize", stored)
    assert question_routing(posts, votes).groupBy("Id").count().where("count = 5").count() == 66
    assert 0 < max(sizes) <= 2 * members  # all members of all sets would be 11 times as many rows


def test_retention_by_month_and_by_quarter(spark):
    at = lambda month, day=1: dt.datetime(2020 + (month - 1) // 12, (month - 1) % 12 + 1, day, tzinfo=dt.timezone.utc)
    pick = random.Random(4)
    joined = {m: pick.randint(1, 14) for m in range(-1, 90_000, 1500)}
    users = [(m, at(month, 2)) for m, month in joined.items()] + [(-1, at(15))]
    active = [(pick.choice([*joined, None, 7]), pick.randint(1, 30)) for _ in range(500)] * 2
    rows = lambda data, id_name: spark.createDataFrame([(m, at(month, 28)) for m, month in data], f"{id_name} long, CreationDate timestamp")
    tables = rows([], "Id").union(spark.createDataFrame(users, "Id long, CreationDate timestamp")), rows(active[::2], "OwnerUserId"), rows(active[1::2], "UserId")
    for months in (1, 3):
        wanted = {}
        for m, month in active:
            if m in joined and month >= joined[m]:
                wanted.setdefault((joined[m], (month - joined[m]) // months * months), set()).add(m)
        sizes = {month: sum(j == month for j in joined.values()) for month in joined.values()}
        found = {(r.JoinMonth, r.MonthsLater): (r.Members, r.Active) for r in member_retention(*tables, months=months).collect()}
        assert found == {(at(month).date(), later): (sizes[month], len(members)) for (month, later), members in wanted.items()}


def test_threads_nest_comments_in_answers_in_questions(spark, tmp_folder):
    when = dt.datetime(2020, 1, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    posts = [(1, 1, None, when, 0, "q", 5, None), (2, 2, 1, when, 3, 'a "quoted"\n<b>', None, "gone"), (3, 2, 1, when, None, "", 6, None), (4, 1, None, when, 0, "", 5, None), (5, 2, 99, when, 0, "", 5, None), (6, 2, None, when, 0, "", 5, None)]
    comments = [(13, 2, 0, "é🙂", when, None, "x"), (12, 2, 0, "second", when, 7, None), (11, 1, 1, "c" * CELL_CHARS, when, 7, None), (14, 6, 0, "", when, 7, None)]
    posts = spark.createDataFrame(posts * 2, "Id long, PostTypeId int, ParentId long, CreationDate timestamp, Score int, Body string, OwnerUserId long, OwnerDisplayName string")
    comments = spark.createDataFrame(comments * 2, "Id long, PostId long, Score int, Text string, CreationDate timestamp, UserId long, UserDisplayName string")
    too_long = write_threads(answer_threads_json(posts, comments), f"{tmp_folder}/threads")
    assert [r.Id for r in too_long.collect()] == [1]
    found = {r.Id: json.loads(r.ThreadJson) for r in spark.read.parquet(f"{tmp_folder}/threads").collect()}
    at = "2020-01-02T03:04:05.000006Z"
    note = lambda i, post, score, text, user, name: {"Id": i, "PostId": post, "Score": score, "Text": text, "CreationDate": at, "UserId": user, "UserDisplayName": name}
    first = {"Id": 2, "CreationDate": at, "Score": 3, "Body": 'a "quoted"\n<b>', "OwnerUserId": None, "OwnerDisplayName": "gone", "Comments": [note(12, 2, 0, "second", 7, None), note(13, 2, 0, "é🙂", None, "x")]}
    second = {"Id": 3, "CreationDate": at, "Score": None, "Body": "", "OwnerUserId": 6, "OwnerDisplayName": None, "Comments": []}
    assert found == {1: {"Comments": [note(11, 1, 1, "c" * CELL_CHARS, 7, None)], "Answers": [first, second]}, 4: {"Comments": [], "Answers": []}}
