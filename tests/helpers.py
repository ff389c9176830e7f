"""Shared test helpers: DuckDB over the same tables, and row normalisation."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ["forum_posts", "forum_comments", "forum_votes", "forum_users", "profile_changes", "dump_lines"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((norm(tuple(r[c] for c in cols)) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((norm(tuple(r)) for r in rel.fetchall()), key=repr)
