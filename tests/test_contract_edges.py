"""Small inputs at the edges of what the jobs promise."""

import datetime as dt

from dumpling.functions.columns import strict_long
from dumpling.plans import report as R
from dumpling.plans.members import comments_with_authors
from dumpling.sources import dumps as D
from dumpling.sources.tables import Forum

from .test_xml_dumps import lines_df


def test_integer_text_may_not_end_in_a_line_feed(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("+7",), ("٣",)], "t string")
    assert [r[0] for r in df.select(strict_long("t")).collect()] == [12, None, 7, None]


def test_preview_columns_keep_first_place_and_last_value(spark):
    lines = lines_df(spark, {"a.xml": "<r><row k='a' b=''><k>c</k></row><row b='2'/></r>", "b.xml": "<r/>"})
    cells = sorted((r.Pos, r.ColumnNo, r.Column, r.Value) for r in D.xml_preview(lines).collect())
    assert cells == [(1, 1, "k", "c"), (1, 2, "b", ""), (2, 1, "k", ""), (2, 2, "b", "2")]
    assert [(r.Pos, r.Column) for r in D.preview_cells(lines).where("Value is null").collect()] == [(2, "k")]
    assert [r.File for r in D.files_without_records(lines).collect()] == ["b.xml"]


def test_namespace_declarations_are_no_fields(spark):
    lines = lines_df(spark, {"s/feed.xml": "<f xmlns:p='urn:p'><p:entry xmlns:id='urn:z' p:kind='k'/></f>"})
    assert [(r.EntryId, r.Kind) for r in D.xml_namespace_scan(lines).collect()] == [(None, "k")]


def test_versions_of_a_member_give_one_row_each(spark):
    seen = [dt.datetime(2024, 1, day) for day in (1, 2, 2)]  # the last two rows are identical
    users = spark.createDataFrame([(5, "Ann", 10, t) for t in seen], "Id long, DisplayName string, Reputation int, LastAccessDate timestamp")
    comments = spark.createDataFrame([(1, 1, 5, None)], "Id long, PostId long, UserId long, UserDisplayName string")
    assert comments_with_authors(comments, users).count() == 2


def test_written_report_lists_all_repeated_ids(spark, data_dir, tmp_folder):
    report = R.question_report(Forum.load(spark, f"{data_dir}/sf0.01"), k=500)
    repeated = R.write_report(report, f"{tmp_folder}/report")
    assert spark.read.parquet(f"{tmp_folder}/report").count() == report.count()
    assert sorted(map(tuple, repeated.collect())) == sorted(map(tuple, R.duplicate_report_ids(report).collect()))


def test_wide_rows_are_not_dealt_by_owner(spark, data_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = R.full_question_report(Forum.load(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(OwnerUserId" not in plan and "hashpartitioning(_owner" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
