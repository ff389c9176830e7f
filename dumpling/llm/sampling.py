"""Bounded training samples and reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id, folds: int) -> Column:
    """The fold 0 .. ``folds``-1 of a document, from the CRC-32 of its id's decimal text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of ``key``, or all of them if there are fewer."""
    there = df.count()
    if there <= rows:
        return df
    share = int(rows / there * (1 << 30))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share)
