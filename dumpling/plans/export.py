"""Export the question report as spreadsheet workbooks, every cell as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpling.functions.text import UTC_SPACE_FORMAT, comments_to_json, utc_text
from dumpling.sinks.workbook import MAX_SHEET_ROWS, register


def as_text_cells(df: DataFrame) -> DataFrame:
    """Every column as text: integers in decimal, UTC timestamps, nested values as JSON, '' for null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            text = utc_text(c, UTC_SPACE_FORMAT)
        elif isinstance(f.dataType, T.ArrayType) and f.name == "Comments":
            text = comments_to_json(c, UTC_SPACE_FORMAT)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            text = F.to_json(c, {"ignoreNullFields": "false"})
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


def write_workbooks(df: DataFrame, path: str, max_rows_per_part: int = MAX_SHEET_ROWS - 1) -> str:
    """Write ``df`` as workbook parts under ``path``, one or more per task, in parallel."""
    register(df.sparkSession)
    as_text_cells(df).write.format("xlsx").mode("append").option("path", path).option("maxRowsPerPart", str(max_rows_per_part)).save()
    return path


def read_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The data rows of every part under ``path``, as string columns."""
    register(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.format("xlsx").schema(schema).option("path", path).load()
