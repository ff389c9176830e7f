"""Structured Streaming counters over the vote and comment feeds.

Every job follows one pattern:

* the feed is a streaming DataFrame (``readStream`` over a landing folder);
* repeated deliveries are removed by streaming deduplication on the id;
* an aggregate keeps per-key counts in Spark's checkpointed state store;
* each micro-batch writes its changed rows with ``foreachBatch`` under
  ``<table>/batch=<id>``, overwriting that folder, so a batch replayed after a
  restart writes the same files again and nothing counts twice;
* readers take the newest row per key across batch folders.

Progress lives in the checkpoint folder; a job stopped at any point resumes
from the last committed batch. For very large state, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dumpling.functions.columns import MICROS_PER_DAY, utc_date

THREE_DAYS_MICROS = 259_200 * 1_000_000


def read_feed(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` with their ``batch`` number; no rows before the first is written.

    Only a missing table counts as empty: a damaged one raises.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*")
    if not pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.option("basePath", root).parquet(f"{root}/batch=*")


class VersionedTable:
    """A table kept current by micro-batches: batch folders of changed rows, newest row per key wins."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        raw = batches(spark, self.path, schema)
        cols = [c for c in raw.columns if c not in self.keys and c != "batch"]
        newest = raw.groupBy(*self.keys).agg(F.max(F.struct("batch", *cols)).alias("_n"))
        return newest.select(*self.keys, *[F.col(f"_n.{c}").alias(c) for c in cols])


def _start(df: DataFrame, table: VersionedTable, checkpoint: str, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(table.write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Votes per post -------------------------------------------------------------------------

def vote_count_stream(votes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-post distinct vote count and latest ArrivedAt, kept current as votes arrive.

    Deduplication keeps every vote id seen (copies may arrive far apart), so its
    state grows with the number of votes, not with the rate.
    """
    dedup = votes.select("Id", "PostId", "ArrivedAt").dropDuplicates(["Id"])
    counts = dedup.groupBy("PostId").agg(F.count(F.lit(1)).alias("Votes"), F.max("ArrivedAt").alias("LastArrivedAt"))
    return _start(counts, VersionedTable(table_path, ["PostId"]), checkpoint, available_now=available_now)


def vote_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(table_path, ["PostId"]).read(spark, "PostId bigint, Votes bigint, LastArrivedAt timestamp")


# Votes per day, with a lateness bound ----------------------------------------------------

def late_votes_stream(votes: DataFrame, late_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """List every vote that arrived three days or more after its day, straight from the feed.

    It keeps no state and no watermark, which would drop very late votes before they are listed.
    """
    late = votes.where(F.unix_micros("ArrivedAt") >= F.unix_micros("CreationDate") + F.lit(THREE_DAYS_MICROS))
    return _start(late, VersionedTable(late_path, ["Id"]), checkpoint, "append", available_now)


def daily_votes_stream(votes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Votes per UTC day, counting a vote only if it arrived within three days of its day.

    The feed is in ArrivedAt order, and so is its watermark: a vote with a wrong day, however far
    in the future, costs no other vote. Copies of a vote arrive together, so its id is
    remembered for three days only.
    :func:`late_votes_stream` lists the others. Each micro-batch writes, under
    its batch id: its per-day partial counts, its newest ArrivedAt, and the
    rows of days that became final in it: a day is final once the feed has
    passed the day's start plus three days, since votes arrive in ArrivedAt
    order. ``final_daily_votes`` reads the appended final rows.
    """
    v = votes.select("Id", "PostId", "VoteTypeId", "CreationDate", "ArrivedAt").withWatermark("ArrivedAt", "3 days")
    v = v.dropDuplicatesWithinWatermark(["Id"])
    on_time = F.unix_micros("ArrivedAt") < F.unix_micros("CreationDate") + F.lit(THREE_DAYS_MICROS)
    tagged = v.withColumn("_on_time", on_time)
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        tag = f"batch={batch_id:012d}"
        counted = batch.where(F.col("_on_time"))
        per_day = counted.groupBy(utc_date("CreationDate").alias("Day")).agg(
            F.count(F.lit(1)).alias("Votes"),
            F.count_if(F.col("VoteTypeId") == 2).alias("UpVotes"),
            F.count_if(F.col("VoteTypeId") == 3).alias("DownVotes"),
        )
        per_day.write.mode("overwrite").parquet(f"{root}/{tag}")
        batch.agg(F.max("ArrivedAt").alias("Seen")).write.mode("overwrite").parquet(f"{root}/_progress/{tag}")
        batch.unpersist()
        seen = spark.read.option("basePath", f"{root}/_progress").parquet(f"{root}/_progress/batch=*")
        seen = seen.where(F.col("batch") <= batch_id).agg(F.max("Seen").alias("Seen")).first()["Seen"]
        totals = batches(spark, root, "Day date, Votes bigint, UpVotes bigint, DownVotes bigint").where(F.col("batch") <= batch_id).groupBy("Day").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("Votes", "UpVotes", "DownVotes")]
        )
        if seen is None:
            return
        # A day is final once the feed has passed its UTC start plus three days.
        ends = F.unix_date("Day").cast("long") * F.lit(MICROS_PER_DAY) + F.lit(THREE_DAYS_MICROS)
        final = totals.where(F.unix_micros(F.lit(seen).cast("timestamp")) >= ends)
        earlier = batches(spark, f"{root}/_final", "Day date").where(F.col("batch") < batch_id)
        final = final.join(earlier.select("Day"), "Day", "left_anti")
        final.write.mode("overwrite").parquet(f"{root}/_final/{tag}")

    writer = tagged.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_daily_votes(spark: SparkSession, table_path: str) -> DataFrame:
    """Day rows appended once final; each day appears once."""
    root = table_path.rstrip("/")
    return spark.read.option("basePath", f"{root}/_final").parquet(f"{root}/_final/batch=*").drop("batch")


def daily_votes(spark: SparkSession, table_path: str) -> DataFrame:
    """Sum of the per-batch day counts: every batch holds only votes first seen in it."""
    raw = batches(spark, table_path.rstrip("/"), "Day date, Votes bigint, UpVotes bigint, DownVotes bigint")
    return raw.groupBy("Day").agg(*[F.sum(c).cast("long").alias(c) for c in ("Votes", "UpVotes", "DownVotes")])


def dropped_late_votes(spark: SparkSession, late_path: str) -> DataFrame:
    """The listed late votes; a vote delivered twice is listed once."""
    schema = "Id bigint, PostId bigint, VoteTypeId int, UserId bigint, BountyAmount int, CreationDate timestamp, ArrivedAt timestamp"
    return batches(spark, late_path.rstrip("/"), schema).drop("batch").dropDuplicates(["Id"])


# Votes on the sampled report --------------------------------------------------------------

def report_vote_stream(votes: DataFrame, sample_ids: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Vote counts of a fixed set of sampled question ids, from the vote feed.

    ``sample_ids`` is a static one-column table; the stream-static semi-join
    keeps only votes on sampled posts before deduplication and counting.
    """
    ids = sample_ids.select(F.col(sample_ids.columns[0]).alias("PostId"))
    v = votes.select("Id", "PostId").join(ids, "PostId", "left_semi").dropDuplicates(["Id"])
    counts = v.groupBy(F.col("PostId").alias("Id")).agg(F.count(F.lit(1)).alias("VoteCount"))
    return _start(counts, VersionedTable(table_path, ["Id"]), checkpoint, available_now=available_now)


def report_vote_counts(spark: SparkSession, table_path: str, sample_ids: DataFrame) -> DataFrame:
    current = VersionedTable(table_path, ["Id"]).read(spark, "Id bigint, VoteCount bigint")
    ids = sample_ids.select(F.col(sample_ids.columns[0]).alias("Id"))
    return ids.join(current, "Id", "left").select("Id", F.coalesce("VoteCount", F.lit(0)).cast("long").alias("VoteCount"))


# Up-vote bursts ---------------------------------------------------------------------------

def vote_burst_stream(votes: DataFrame, table_path: str, alerts_path: str, checkpoint: str, threshold: int = 20, available_now: bool = True) -> StreamingQuery:
    """Distinct up votes per post and day; a post/day is alerted once when it reaches ``threshold``.

    Late votes still count toward their day, so per-(post, day) state is kept.
    Each batch writes the changed counts, and alerts for pairs that crossed the
    threshold in that batch (previous alerts are anti-joined out).
    """
    up = votes.where(F.col("VoteTypeId") == 2).select("Id", "PostId", "CreationDate").dropDuplicates(["Id"])
    counts = up.groupBy("PostId", utc_date("CreationDate").alias("Day")).agg(F.count(F.lit(1)).alias("UpVotes"))
    table = VersionedTable(table_path, ["PostId", "Day"])
    alerts_root = alerts_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        spark = batch.sparkSession
        hot = batch.where(F.col("UpVotes") >= threshold).select("PostId", "Day", "UpVotes")
        earlier = batches(spark, alerts_root, "PostId bigint, Day date").where(F.col("batch") < batch_id)
        hot = hot.join(earlier.select("PostId", "Day"), ["PostId", "Day"], "left_anti")
        hot.write.mode("overwrite").parquet(f"{alerts_root}/batch={batch_id:012d}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def vote_bursts(spark: SparkSession, table_path: str, threshold: int = 20) -> DataFrame:
    current = VersionedTable(table_path, ["PostId", "Day"]).read(spark, "PostId bigint, Day date, UpVotes bigint")
    return current.where(F.col("UpVotes") >= threshold)


# Comments per post ------------------------------------------------------------------------

def comment_count_stream(comments: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-post distinct comment count and latest CreationDate, kept current as comments arrive."""
    dedup = comments.select("Id", "PostId", "CreationDate").dropDuplicates(["Id"])
    counts = dedup.groupBy("PostId").agg(F.count(F.lit(1)).alias("Comments"), F.max("CreationDate").alias("LastCommentAt"))
    return _start(counts, VersionedTable(table_path, ["PostId"]), checkpoint, available_now=available_now)


def comment_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(table_path, ["PostId"]).read(spark, "PostId bigint, Comments bigint, LastCommentAt timestamp")
