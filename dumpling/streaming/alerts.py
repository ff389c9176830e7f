"""Alerts on questions whose vote count reaches a threshold while votes stream in."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dumpling.session import ship_package
from dumpling.streaming.counters import VersionedTable, _start, batches

ALERT = "Id bigint, Title string, Tags string, OwnerUserId bigint, CrossedAt timestamp"
EARLIER = -(1 << 63)


def _nth_vote(threshold: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Give a row for each post of a group when its ``threshold``-th vote arrives.

    The state holds the ids of each post's votes so far, so that redelivered ones don't count, but never
    as many as ``threshold``; of a post whose alert is out it only holds that fact.
    """

    def count(_: tuple, rows: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        posts, seen, alerted = state.get if state.exists else ([], [], [])
        # Votes of earlier batches come before all others.
        first = pd.DataFrame({"PostId": posts, "Id": seen, "At": EARLIER}, dtype="int64")
        for votes in rows:
            votes = pd.concat([first, votes.loc[~votes["PostId"].isin(alerted), ["PostId", "Id", "At"]]]).drop_duplicates(["PostId", "Id"])
            first = votes.sort_values(["At", "Id"]).groupby("PostId").head(threshold)
        reached = first[first.groupby("PostId")["Id"].transform("size") >= threshold]
        crossed = reached.groupby("PostId", as_index=False)["At"].max()
        waiting = first[~first["PostId"].isin(crossed["PostId"])]
        state.update((waiting["PostId"].tolist(), waiting["Id"].tolist(), [*alerted, *crossed["PostId"].tolist()]))
        yield crossed

    return count


def question_alert_stream(votes: DataFrame, posts: DataFrame, alerts_path: str, checkpoint: str, threshold: int = 20, available_now: bool = True, groups: int = 2048) -> StreamingQuery:
    """Write one alert for each question in ``posts`` when its ``threshold``-th vote arrives.

    ``votes`` is a stream in ArrivedAt order; votes of every type count, each Id once. Every batch
    writes its alerts at once, and a restarted job goes on from ``checkpoint`` without repeating any.
    Posts are counted in ``groups`` groups, many at a time; their number is fixed once a checkpoint exists.
    """
    ship_package(posts.sparkSession)
    keyed = votes.select("Id", "PostId", F.unix_micros("ArrivedAt").alias("At"), F.pmod(F.xxhash64("PostId"), F.lit(groups)).alias("Group"))
    counted = keyed.groupBy("Group").applyInPandasWithState(
        _nth_vote(threshold), "PostId long, At long", "posts array<long>, seen array<long>, alerted array<long>", "append", GroupStateTimeout.NoTimeout
    )
    questions = posts.where("PostTypeId = 1").select("Id", "Title", "Tags", "OwnerUserId").dropDuplicates(["Id"])
    alerts = counted.join(questions, counted["PostId"] == questions["Id"]).select("Id", "Title", "Tags", "OwnerUserId", F.timestamp_micros("At").alias("CrossedAt"))
    return _start(alerts, VersionedTable(alerts_path, ["Id"]), checkpoint, "append", available_now)


def question_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts written so far."""
    return batches(spark, alerts_path.rstrip("/"), ALERT).drop("batch")
