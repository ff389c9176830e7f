"""Member profiles: latest version and the change merge against a sequential replay."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from dumpling.plans import members as M

FIELDS = ["Reputation", "DisplayName", "Location", "LastAccessDate"]
OTHER = ["CreationDate", "AccountId"]


def replay(users: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Apply changes one by one in (ChangedAt, ChangeId) order to the latest member versions."""
    latest = users.sort_values(["Id", "LastAccessDate", "Reputation"]).groupby("Id").tail(1)
    state = {int(r.Id): {c: getattr(r, c) for c in FIELDS + OTHER} for r in latest.itertuples()}
    for r in changes.drop_duplicates("ChangeId").sort_values(["ChangedAt", "ChangeId"]).itertuples():
        uid = int(r.UserId)
        if r.Action == "delete":
            state.pop(uid, None)
        else:
            cur = state.setdefault(uid, {c: None for c in FIELDS + OTHER})
            for c in FIELDS:
                cur[c] = getattr(r, c)
    return state


def clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return int(v) if isinstance(v, float) and v.is_integer() else v


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profile_merge_equals_sequential_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    users = pq.read_table(f"{folder}/forum_users.parquet").to_pandas()
    changes = pq.read_table(f"{folder}/profile_changes.parquet").to_pandas()
    want = replay(users, changes)
    got = M.profile_merge(spark.read.parquet(f"{folder}/forum_users.parquet"), spark.read.parquet(f"{folder}/profile_changes.parquet"))
    rows = {r["Id"]: r for r in got.collect()}
    assert set(rows) == set(want)
    for uid, exp in want.items():
        for c in FIELDS + OTHER:
            a, b = clean(rows[uid][c]), clean(exp[c])
            assert a == b, (uid, c, a, b)


def test_users_latest_one_row_per_member(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    out = M.users_latest(spark.read.parquet(f"{folder}/forum_users.parquet"))
    users = pq.read_table(f"{folder}/forum_users.parquet").to_pandas()
    assert out.count() == users.Id.nunique()
    best = users.sort_values(["LastAccessDate", "Reputation"]).groupby("Id").tail(1).set_index("Id")
    for r in out.collect():
        assert r["Reputation"] == best.loc[r["Id"], "Reputation"]
