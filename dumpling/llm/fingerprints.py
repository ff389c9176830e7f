"""Fingerprints of texts from the phrases a Lempel-Ziv compressor would put into its dictionary.

A text is parsed from left to right into phrases: each is the longest one known so far and
one symbol more, and becomes known itself. Texts that would compress well together share
many phrases. The smallest phrase hashes of a text form its fingerprint, and the share of
them that two fingerprints have in common estimates that of the phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpling.llm.near_copies import BINS, bin_minima
from dumpling.llm.textblocks import IS_SPACE, mix, slices, text_bytes, word_hashes
from dumpling.session import ship_package

SYMBOL_BYTES = 16
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the symbols of every text, and each text's range of them.

    A symbol is a word; in scripts without spaces it is a character, and in very long
    runs of letters a piece of 16 bytes.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = ~IS_SPACE[data]
    begins[1:] &= IS_SPACE[data[:-1]]
    begins |= data >= 0xE0
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    if len(starts) and np.diff(starts, append=len(data)).max() > SYMBOL_BYTES:
        place = np.arange(len(data)) - starts[np.cumsum(begins) - 1]
        inside = (data & 0xC0) == 0x80
        begins |= (place % SYMBOL_BYTES == 0) & ~IS_SPACE[data] & ~inside
        starts = np.flatnonzero(begins)
    # A space in front of every symbol makes each a word of its own.
    spread = np.full(len(data) + len(starts), 0x20, np.uint8)
    spread[np.arange(len(data)) + np.cumsum(begins)] = data
    return word_hashes(spread, offsets + np.searchsorted(starts, offsets))


def phrases(text: list[int]) -> set[int]:
    """Hashes of the dictionary phrases of a sequence of symbols."""
    known: set[int] = set()
    add, phrase = known.add, 0
    for symbol in text:
        phrase = (phrase * _FACTOR + symbol) & _MASK
        if phrase not in known:
            add(phrase)
            phrase = 0
    return known


def signatures(column: pa.Array) -> np.ndarray:
    """One row of 16-bit minimum-hash codes for every text."""
    found, ranges = symbols(column)
    found = found.tolist()
    known = [phrases(found[a:b]) for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True)]
    sizes = np.array([len(k) for k in known], np.int64)
    hashes = np.fromiter((p for k in known for p in k), np.uint64, int(sizes.sum()))
    return bin_minima(mix(hashes), np.concatenate([[0], np.cumsum(sizes)]))


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` (256 bytes) as column ``name``, replacing one of that name.

    Equal texts have equal fingerprints. A null text counts as empty; texts without a symbol
    share one fingerprint.
    """
    ship_package(df.sparkSession)
    others = [f for f in df.schema if f.name != name]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            codes = pa.array([row.tobytes() for row in signatures(batch.column(text))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in others] + [codes], names=[*(f.name for f in others), name])

    return df.select(*[F.col(f"`{f.name}`") for f in others]).mapInArrow(work, T.StructType([*others, T.StructField(name, T.BinaryType())]))


def likeness(one: str, other: str) -> Column:
    """Estimated share of common phrases of two fingerprint columns, 0 to 1; null if one of them is null.

    Equal fingerprints have 1, those of texts without a symbol included.
    """
    return _likeness(one, other)


@F.pandas_udf(T.DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    out = np.full(len(one), np.nan)
    both = np.flatnonzero((one.notna() & other.notna()).to_numpy())
    a, b = (np.frombuffer(b"".join(x.iloc[both]), np.uint16).reshape(-1, BINS) for x in (one, other))
    shared, used = ((a == b) & (a > 0)).sum(1), ((a > 0) | (b > 0)).sum(1)
    out[both] = np.where(used > 0, shared / np.maximum(used, 1), 1.0)
    return pd.Series(out).astype(object).where(~np.isnan(out), None)
