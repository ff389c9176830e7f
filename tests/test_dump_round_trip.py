"""Tables written as dump lines and loaded back through blocks come back unchanged."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dumpling.sources import dumps as D


def xml_escape(c):
    out = F.regexp_replace(c, "&", "&amp;")
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\n", "&#xA;"), ("\r", "&#xD;"), ("\t", "&#x9;")):
        out = F.regexp_replace(out, raw, ent)
    return out


def as_dump_lines(df, file: str, root: str, cols: list[str]):
    """One self-closing row per line, attributes in column order, nulls omitted, inside a root element."""
    attrs = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f' {c}="'), xml_escape(F.col(c).cast("string")), F.lit('"'))) for c in cols]
    body = df.select(F.col("Id").alias("_k"), F.concat(F.lit("  <row"), F.concat_ws("", *attrs), F.lit(" />")).alias("Line"))
    w = F.row_number().over(Window.orderBy("_k", "Line"))
    rows = body.select((w + 2).cast("long").alias("LineNo"), "Line")
    n = rows.count()
    spark = df.sparkSession
    head = spark.createDataFrame([(1, '<?xml version="1.0" encoding="utf-8"?>'), (2, f"<{root}>"), (n + 3, f"</{root}>")], "LineNo long, Line string")
    return rows.unionByName(head).select(F.lit(file).alias("File"), "LineNo", "Line")


def test_comments_round_trip(spark, data_dir):
    comments = spark.read.parquet(f"{data_dir}/sf0.01/forum_comments.parquet").dropDuplicates(["Id"])
    text = comments.withColumn("CreationDate", F.date_format("CreationDate", "yyyy-MM-dd'T'HH:mm:ss.SSS"))
    lines = as_dump_lines(text, "site-1/Comments.xml", "comments", ["Id", "PostId", "Score", "Text", "CreationDate", "UserId"])
    res = D.ingest_dump(lines, "comments", 500)
    assert res.malformed.count() == 0 and res.quarantine.count() == 0
    got = sorted((r["Id"], r["PostId"], r["Text"], r["UserId"]) for r in res.table.collect())
    want = sorted((r["Id"], r["PostId"], r["Text"], r["UserId"]) for r in comments.collect())
    assert got == want


def test_votes_round_trip_and_positions(spark, data_dir):
    votes = spark.read.parquet(f"{data_dir}/sf0.01/forum_votes.parquet").dropDuplicates(["Id"])
    lines = as_dump_lines(votes, "site-1/Votes.xml", "votes", ["Id", "PostId", "VoteTypeId"])
    scan = D.xml_row_scan(lines, 333)
    got = [(r["Pos"], int(r["Attributes"]["Id"])) for r in scan.orderBy("Pos").collect()]
    ids = sorted(r["Id"] for r in votes.select("Id").collect())
    assert got == [(i + 1, v) for i, v in enumerate(ids)]
