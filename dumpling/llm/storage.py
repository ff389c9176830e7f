"""Intermediate tables that several branches of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.session import scratch_path


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame that reads it.

    The table survives lost executors, later branches scan only the columns they
    need, and ids assigned before the write stay as they are. It is left in the
    checkpoint folder, since lazy results may read it at any later time.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Keep the ``used`` columns and put all others into one struct, ``rest``, where no name can clash."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("rest"))


def put_back(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in order, after :func:`set_aside`; used ones have their new values."""
    rest = df.schema["rest"].dataType.names
    return df.select(*[(F.col("rest")[c] if c in rest else F.col(c)).alias(c) for c in docs.columns])
