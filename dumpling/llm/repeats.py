"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of every text and ends a chunk wherever it is lower than at
the bytes near it. Since the hash sees only the last 32 bytes, an insertion moves no chunk border
but the nearest ones, and a passage copied into another text is cut there as it was before. Chunks
are compared by digest. Where neighbouring chunks occur elsewhere, stretches of them as long
as a passage are compared as a whole, so every passage is made of stretches that another
document holds in one piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dumpling.llm.storage import stored
from dumpling.llm.textblocks import BYTE_CODES, mix, slices, text_bytes
from dumpling.session import ship_package

GEARS = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)
_INSIDE = np.arange(256) >> 6 == 2  # bytes inside a character, before which no chunk may end
NEAR_BYTES = 16  # a power of two; a border about every 2 * NEAR_BYTES, so that little of a passage lies before its first
MOST_BYTES = 61  # a prime, so that long runs of one repeated word are cut at each of its letters in turn
PASSAGE_CHARS = 100


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = 2 h + gear(byte)`` (modulo 2^32) after every byte, begun anew with each text.

    Doubling the window five times gives the same values as rolling it byte by byte.
    """
    out = GEARS[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for shift in (1, 2, 4, 8, 16):
        if len(out) > shift:
            out[shift:] = out[shift:] + np.where(place[shift:] >= shift, out[:-shift] << np.uint32(shift), np.uint32(0))
    return out


def _lowest(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each hash is lower than the NEAR_BYTES before and after it; false where its text has fewer."""
    lengths = np.diff(offsets)
    place = np.arange(len(hashes)) + NEAR_BYTES * (1 + np.repeat(np.arange(len(lengths)), lengths))
    low = np.zeros(len(hashes) + NEAR_BYTES * (len(lengths) + 1), np.uint32)  # zeros between texts, so none looks into the next
    low[place] = hashes
    shift = 1
    while shift < NEAR_BYTES:
        low = np.minimum(low[:-shift], low[shift:])
        shift *= 2
    return (hashes < low[place - NEAR_BYTES]) & (hashes < low[place + 1])


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end, in ascending order; every text's end is among them."""
    hashes = np.where(np.append(_INSIDE[data], False)[1:], np.uint32(2**32 - 1), gear_hashes(data, offsets))
    borders = np.flatnonzero(_lowest(hashes, offsets)) + 1
    borders = np.union1d(borders, offsets[1:][np.diff(offsets) > 0])
    before = np.concatenate([[0], borders]).astype(np.int64)[:-1]
    more = (borders - before - 1) // MOST_BYTES
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    further = np.repeat(before, more) + nth * MOST_BYTES
    return np.union1d(borders, further[~_INSIDE[data[further]]])


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        ends = chunk_ends(data, offsets)
        if not len(ends):
            continue
        starts = np.concatenate([[0], ends[:-1]])
        rows = np.searchsorted(offsets, starts, "right") - 1
        place = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, ends - starts).astype(np.uint64)
        characters = np.concatenate([[0], np.cumsum(~_INSIDE[data])])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(rows)),
            "text": batch.column("text_key").take(pa.array(rows)),
            "start": characters[starts] - characters[offsets[rows]],
            "end": characters[ends] - characters[offsets[rows]],
            "digest": mix(np.add.reduceat(BYTE_CODES[data] * mix(place + np.uint64(1)), starts)).view(np.int64),
        })


def repeated_passages(docs: DataFrame, least_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Passages that occur in more than one document, wherever they stand in their texts.

    Takes ``doc_id`` and ``text``. Returns one row per passage and document: doc_id, start and
    end (characters, end exclusive), first_doc_id (the smallest id of a document that shares its
    beginning) and cuts (the parts of it that a document with a smaller id holds already, as
    start and end). A passage has at least ``least_chars`` characters of whole chunks in a row
    that another document holds in the same order; a
    repeat of fifty words has that many, a common line has not. Null and empty texts, and texts
    without an id, have none. Rows with the same id count as one document.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFF)).alias("text_key"))  # tells apart texts of rows that share an id
    chunks = texts.mapInArrow(_chunks, "doc_id long, text long, start long, end long, digest long")
    found = _in_several(chunks).drop("first").dropDuplicates(["doc_id", "text", "start"])
    found = _numbered(found, Window.partitionBy("doc_id", "text").orderBy("start"))
    # The shortest stretches that are long enough: one begins with each chunk, and one ends with it.
    row = Window.partitionBy("doc_id", "text", "passage")
    ahead, behind = row.orderBy("start").rangeBetween(0, least_chars - 1), row.orderBy("end").rangeBetween(1 - least_chars, 0)
    stretch = lambda start, end, over: F.struct(start.alias("start"), end.alias("end"), F.xxhash64(F.collect_list("digest").over(over)).alias("digest"))
    both = F.array(stretch(F.col("start"), F.max("end").over(ahead), ahead), stretch(F.min("start").over(behind), F.col("end"), behind))
    stretches = found.select("doc_id", "text", both.alias("both")).select("doc_id", "text", F.inline("both")).where(F.col("end") - F.col("start") >= least_chars)
    found = _in_several(stored(stretches, "stretches"))
    # Stretches overlap; each cut begins where the one before it ends.
    in_order = Window.partitionBy("doc_id", "text").orderBy("start", "end")
    held = F.col("first") < F.col("doc_id")
    begin = F.greatest("start", F.max(F.when(held, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    found = _numbered(found.withColumn("begin", begin), in_order)
    cuts = F.collect_list(F.when(held & (F.col("begin") < F.col("end")), F.struct(F.col("begin").alias("start"), "end")))
    passages = found.groupBy("doc_id", "text", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first", "start").alias("first_doc_id"), F.sort_array(cuts).alias("cuts"))
    return passages.drop("text", "passage")


def _in_several(pieces: DataFrame) -> DataFrame:
    """The pieces whose digest occurs in more than one document, with the smallest id of these as ``first``."""
    shared = pieces.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return pieces.join(shared.drop("last"), "digest")


def _numbered(pieces: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Number the passages of each text: pieces that touch or overlap belong to one."""
    opens = F.coalesce(F.lag("end").over(in_order) < F.col("start"), F.lit(True)).cast("int")
    return pieces.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def drop_repeated_passages(docs: DataFrame, least_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Cut shared passages out of all texts but the first that holds them; all rows and columns stay."""
    cuts = repeated_passages(docs, least_chars).groupBy("doc_id").agg(F.sort_array(F.flatten(F.collect_list("cuts"))).alias("cuts"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(cuts.where("size(cuts) > 0"), "doc_id", "left")
    # What lies between two cuts, and before the first and after the last.
    ends = F.concat(F.transform("cuts", lambda c: c.start), F.array(F.lit(2**31 - 2).cast("long")))
    kept = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), F.transform("cuts", lambda c: c.end)), ends, lambda a, b: F.substring("row.text", a.cast("int") + 1, (b - a).cast("int")))
    return rows.select(F.when(F.col("cuts").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.array_join(kept, ""))).alias("row")).select("row.*")
