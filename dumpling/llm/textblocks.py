"""Vectorised work on Arrow text columns, shared by the operators that run inside Spark tasks.

Texts are handled as the UTF-8 bytes Arrow already holds, many documents at a
time, so no Python loop runs per character. Batches are cut into slices of a few
megabytes, which bounds a task's memory whatever Spark's batch size; a single
longer text forms a slice of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish modulo 2^64
_POWERS = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWER_TABLE = np.array([pow(_BASE, i, 1 << 64) for i in range(_POWERS)], np.uint64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column as one array, and where each row's text begins and ends in it.

    A null counts as an empty text.
    """
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    whole = pc.binary_join(pa.array([column.drop_null().cast(pa.binary()).to_pylist()], pa.list_(pa.binary())), b"")[0].as_py() if column.null_count else None
    if whole is not None:
        return np.frombuffer(whole, np.uint8), offsets
    buffer = column.buffers()[2]
    if buffer is None or not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    wide = pa.types.is_large_string(column.type)
    first = int(np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset])
    return np.frombuffer(buffer, np.uint8)[first : first + offsets[-1]], offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of bytes other than white space, and each row's range of words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    parts = BYTE_CODES[data] * _POWER_TABLE[place % _POWERS]
    far = np.flatnonzero(place >= _POWERS)  # only there do the powers repeat, so a word's hash depends on that word alone
    parts[far] = mix(parts[far] + (place[far] // _POWERS).astype(np.uint64))
    parts[~solid] = 0
    return mix(np.add.reduceat(parts, starts)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, and each row's range of them.

    A row with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(ranges)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(shingles)])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(out[-1]) + np.repeat(ranges[:-1] - out[:-1], shingles)
    last = np.repeat(ranges[1:], shingles)
    total = np.zeros(out[-1], np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + np.where(at + i < last, padded[at + i], np.uint64(0))
    return mix(total), out


def complete_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is cut between two tables."""
    kept: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if kept is not None:
            table = pa.concat_tables([kept, table])
        keys = table.column(key)
        if keys[0].as_py() == keys[-1].as_py():
            kept = table
            continue
        cut = len(keys) - 1 - int(pc.index(pc.not_equal(keys.combine_chunks()[::-1], keys[-1]), True).as_py()) + 1
        yield table.slice(0, cut)
        kept = table.slice(cut)
    if kept is not None:
        yield kept
