"""Votes per day, and alerts, from feeds of made-up votes."""

import datetime as dt

import pytest

from dumpling.streaming import alerts
from dumpling.streaming import counters as S


def test_a_vote_dated_in_the_future_costs_no_other(spark, tmp_folder):
    day = lambda n, hour=0: dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n, hours=hour)
    batches = [
        [(1, 7, 2, day(0), day(1, 2)), (2, 7, 3, day(0), day(1, 3)), (2, 7, 3, day(0), day(1, 3))],
        [(3, 7, 2, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), day(2, 1)), (4, 7, 2, day(0), day(2, 2))],
        [(5, 7, 2, day(1), day(2, 5)), (6, 7, 2, day(2), day(3, 1)), (7, 7, 2, day(0), day(3, 2))],  # the last is three days late
        [(8, 7, 2, day(20), day(21, 1))],
    ]
    for rows in batches:
        votes = spark.createDataFrame(rows, "Id long, PostId long, VoteTypeId int, CreationDate timestamp, ArrivedAt timestamp")
        votes.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/landing")
        S.daily_votes_stream(S.read_feed(spark, f"{tmp_folder}/landing", votes.schema), f"{tmp_folder}/table", f"{tmp_folder}/state").awaitTermination()
    found = {r.Day: (r.Votes, r.UpVotes, r.DownVotes) for r in S.daily_votes(spark, f"{tmp_folder}/table").collect()}
    assert found == {day(0).date(): (3, 2, 1), day(1).date(): (1, 1, 0), day(2).date(): (1, 1, 0), day(20).date(): (1, 1, 0), dt.date(2030, 1, 1): (1, 1, 0)}
    assert {r.Day for r in S.final_daily_votes(spark, f"{tmp_folder}/table").collect()} == {day(n).date() for n in (0, 1, 2)}


def test_alerts_count_many_posts_together(spark, tmp_folder):
    calls = spark.sparkContext.accumulator(0)
    count = alerts._nth_vote(3)
    at = lambda n: dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=n)
    posts = spark.createDataFrame([(i, 1, f"q{i}", None, i) for i in range(200)], "Id long, PostTypeId int, Title string, Tags string, OwnerUserId long")

    def counted(*group):
        calls.add(1)
        yield from count(*group)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alerts, "_nth_vote", lambda threshold: counted)
        for step in range(3):  # posts get 0 to 4 votes, two in each batch, and each vote arrives twice
            votes = [(i * 10 + n, i, at(1000 * n + i)) for i in range(200) for n in (2 * step - 1, 2 * step) if 0 <= n < i % 5] * 2
            votes = spark.createDataFrame(votes, "Id long, PostId long, ArrivedAt timestamp")
            votes.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/landing")
            alerts.question_alert_stream(S.read_feed(spark, f"{tmp_folder}/landing", votes.schema), posts, f"{tmp_folder}/alerts", f"{tmp_folder}/state", 3, groups=8).awaitTermination()
    found = {r.Id: r.CrossedAt.timestamp() for r in alerts.question_alerts(spark, f"{tmp_folder}/alerts").collect()}
    assert found == {i: at(2000 + i).timestamp() for i in range(200) if i % 5 > 2}
    assert 0 < calls.value <= 3 * 8
