"""Digests of groups of ids that may be too large to gather."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.session import ship_package

CHUNK = 4096


def _hash_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed the chunks of each group, which come sorted, to one SHA-256 after another."""
    group, digest = None, None
    for batch in batches:
        groups, digests = [], []
        for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == group:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                groups.append(group)
                digests.append(digest.hexdigest())
            group, digest = name, hashlib.sha256(ids.encode())
        yield pa.record_batch({"name": pa.array(groups, pa.string()), "sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.record_batch({"name": pa.array([group], pa.string()), "sha256": pa.array([digest.hexdigest()], pa.string())})


def digest_of_ids(rows: DataFrame, name: Column, number: str) -> DataFrame:
    """SHA-256 (lower-case hex) of each group's numbers, ascending and joined by commas: name, sha256.

    ``name`` is the group's name as text. Numbers are joined in chunks of ``CHUNK`` neighbouring
    values first, so a group of any size passes through its task as a stream. Null
    numbers are left out, and so are groups that have no other; repeats stay.
    """
    ship_package(rows.sparkSession)
    rows = rows.where(F.col(number).isNotNull()).select(name.alias("name"), F.col(number).alias("number"), F.floor(F.col(number) / CHUNK).alias("chunk"))
    chunks = rows.groupBy("name", "chunk").agg(F.array_join(F.sort_array(F.collect_list("number")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition("name").sortWithinPartitions("name", "chunk").select("name", "ids").mapInArrow(_hash_groups, "name string, sha256 string")
