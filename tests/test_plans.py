"""Physical plan shapes: pruning, pushdown, semi-join placement, no Python in the report, parallel XML."""

import re

from dumpling.plans import report as R
from dumpling.sources.xmlrecords import find_records
from dumpling.sources.tables import Forum

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, data_dir):
    forum = Forum.load(spark, f"{data_dir}/sf0.01")
    for df in (R.question_report(forum), R.full_question_report(forum)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_report_scans_are_pruned_and_filtered(spark, data_dir):
    forum = Forum.load(spark, f"{data_dir}/sf0.01")
    text = plan_text(R.full_question_report(forum))
    votes_scans = [s for s in re.findall(r"Scan parquet [^\n]*", text) if "forum_votes" in s]
    assert votes_scans and all("ReadSchema: struct<PostId:bigint>" in s for s in votes_scans)
    post_scans = [s for s in re.findall(r"Scan parquet [^\n]*", text) if "forum_posts" in s]
    assert post_scans and all("EqualTo(PostTypeId,1)" in s for s in post_scans)


def test_semi_joins_sit_below_the_child_aggregates(spark, data_dir):
    forum = Forum.load(spark, f"{data_dir}/sf0.01")
    text = plan_text(R.question_report(forum))
    lines = text.split("\n")
    agg_rows = [i for i, line in enumerate(lines) if "HashAggregate(keys=[PostId" in line]
    semi_rows = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    assert agg_rows and semi_rows
    # Printed plans list children below parents: some semi-join is under the first child aggregate.
    assert any(s > min(agg_rows) for s in semi_rows)


def test_one_large_file_is_parsed_by_many_tasks(spark):
    rows = [("big/Votes.xml", 1, "<votes>")] + [("big/Votes.xml", i, f'<row Id="{i}"/>') for i in range(2, 2001)] + [("big/Votes.xml", 2001, "</votes>")]
    lines = spark.createDataFrame(rows, "File string, LineNo long, Line string")
    records = find_records(lines, block_lines=100)
    assert records.blocks.count() == 22  # the beginning, and one for every hundred lines
    assert records.errors.count() == 0
    assert sorted(r.Pos for r in records.read().select("Pos").collect()) == list(range(1, 2000))
