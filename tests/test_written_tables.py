"""What the jobs write is what they return."""

import pytest

from dumpling.plans import analytics, members, report
from dumpling.sources import dumps
from dumpling.sources.tables import Forum, read_table
from tests.test_xml_dumps import lines_df


def ids(df):
    return sorted(r[0] for r in df.select("Id").distinct().collect())


@pytest.mark.parametrize(("write", "keys"), [(report.write_aligned_subset, report.aligned_subset_keys), (report.write_user_aligned_subset, report.user_aligned_subset_keys)])
def test_subsets_hold_whole_rows_of_their_keys(spark, data_dir, tmp_folder, write, keys):
    forum = Forum.load(spark, f"{data_dir}/sf0.001")
    written = write(forum, f"{tmp_folder}/subset", k=20)
    for name, wanted in keys(forum, k=20).items():
        rows, table = spark.read.parquet(written[name]), getattr(forum, name)
        assert rows.columns == table.columns
        assert ids(rows) == ids(wanted)
        assert rows.count() == table.join(wanted, "Id", "left_semi").count()  # repeated rows stay


def test_written_members_and_votes(spark, data_dir, tmp_folder):
    folder = f"{data_dir}/sf0.001"
    users, changes, votes = (read_table(spark, folder, name) for name in ("forum_users", "profile_changes", "forum_votes"))
    merged = spark.read.parquet(members.write_profile_merge(users, changes, f"{tmp_folder}/members"))
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, members.profile_merge(users, changes).collect()))
    once = spark.read.parquet(analytics.write_votes_dedup(votes, f"{tmp_folder}/votes"))
    assert once.count() == votes.select("Id").distinct().count() == len(ids(once))
    with pytest.raises(Exception, match="(?i)exists"):  # nothing is ever overwritten
        analytics.write_votes_dedup(votes, f"{tmp_folder}/votes")


def test_ingested_tables_and_the_refusal_of_malformed_files(spark, tmp_folder):
    # Made-up dump files.
    lines = lines_df(spark, {"a/Votes.xml": "<v>\n<row Id='1' PostId='2'/>\n<row Id='x' PostId='2'/>\n</v>", "b/Votes.xml": "<v>\n<row Id='1'"})
    written = {name: spark.read.parquet(path).collect() for name, path in dumps.write_ingested(dumps.ingest_dump(lines, "votes"), f"{tmp_folder}/in").items()}
    assert [(r.Id, r.PostId) for r in written["table"]] == [(1, 2)]
    assert [(r.File, r.LineNo, r.Reason) for r in written["quarantine"]] == [("a/Votes.xml", 3, "bad Id")]
    assert [(r.File, r.FirstBadLine) for r in written["malformed"]] == [("b/Votes.xml", 2)]
    with pytest.raises(ValueError, match=r"b/Votes.xml \(line 2\)"):
        dumps.require_well_formed(lines)
    assert dumps.require_well_formed(lines, accept_partial=True).count() == 1
