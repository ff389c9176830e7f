"""Every query that has reference SQL returns exactly what DuckDB returns over the same tables."""

import os

import pytest

from dumpling import jobs
from tests.helpers import duck, rows_of, sql_rows

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "dumpling", "plans", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    cols, want = sql_rows(duck(folder), sql)
    got = rows_of(getattr(jobs, name)(spark, folder), cols)
    assert got == want


@pytest.mark.parametrize("name", ["votes_per_day", "join_audit", "duplicate_ids", "users_latest", "tag_activity", "tag_daily_activity", "score_audit", "aligned_subset", "stage_counts", "tag_top_answerers", "question_routing", "member_reputation_audit", "member_retention"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/../odd" if os.path.isdir(f"{data_dir}/../odd") else f"{data_dir}/odd"
    folder = os.path.normpath(folder)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    cols, want = sql_rows(duck(folder), sql)
    got = rows_of(getattr(jobs, name)(spark, folder), cols)
    assert got == want
