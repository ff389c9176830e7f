"""Near-duplicate documents by order-sensitive MinHash sketches and banded alignment.

A document is the sequence of its overlapping five-word shingles. A sketch keeps,
for one random order of all shingles, the few smallest of the document's and lists
them in text order, so two documents agree on it only if they share those shingles
and hold them in the same order. Documents that agree on any sketch meet in a
bucket, and pairs of a bucket are checked on their whole texts by aligning their
shingle sequences: first those that look most similar, which join most copies into
classes, then all others that look similar enough and still lie in different classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.llm.components import connected_components
from dumpling.llm.storage import stored
from dumpling.llm.textblocks import complete_groups, mix, shingle_hashes, slices, text_bytes, word_hashes
from dumpling.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LEAST_LIKENESS = SIMILARITY - 0.15  # four standard errors of the estimate
SKETCHES = 16  # a pair at similarity 0.8 agrees on none of them once in 100,000 times
KEPT = 3
BINS = 128
BLOCK = 1024
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE = np.uint64((1 << 24) - 1)


def labelled(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Tell the repeats of a shingle within a row apart: its second occurrence gets another hash, and so on."""
    rows = np.repeat(np.arange(len(ranges) - 1, dtype=np.uint64), np.diff(ranges))
    keys = shingles ^ mix(rows + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, bool)
    if new.all():
        return shingles
    at = np.arange(len(ordered))
    times = np.empty(len(ordered), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(times > 0, mix(shingles + times), shingles)


def order_sketches(shingles: np.ndarray, ranges: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """One row of ``sketches`` values per document; documents without shingles get zeros."""
    out = np.zeros((len(ranges) - 1, sketches), np.uint64)
    full = np.flatnonzero(np.diff(ranges))
    if not len(full):
        return out
    starts = ranges[:-1][full]
    place = (np.arange(len(shingles)) - np.repeat(starts, np.diff(ranges)[full])).astype(np.uint64) & _PLACE
    for sketch in range(sketches):
        ranks = (mix(shingles ^ mix(np.array([sketch + 1], np.uint64))) & ~_PLACE) | place
        places = np.full((len(full), kept), len(shingles), np.int64)
        values = np.zeros((len(full), kept), np.uint64)
        for i in range(kept):
            least = np.minimum.reduceat(ranks, starts)
            there = np.flatnonzero(least != _NONE)
            at = starts[there] + (least[there] & _PLACE).astype(np.int64)
            places[there, i], values[there, i] = at, shingles[at]
            ranks[at] = _NONE
        values = np.take_along_axis(values, np.argsort(places, axis=1, kind="stable"), 1)
        total = np.full(len(full), sketch + 1, np.uint64)
        for i in range(kept):
            total = mix(total + values[:, i])
        out[full, sketch] = total
    return out


def bin_minima(shingles: np.ndarray, ranges: np.ndarray, bins: int = BINS) -> np.ndarray:
    """A 16-bit code of the smallest shingle hash in each of ``bins`` bins; 0 marks an empty bin."""
    rows = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    least = np.full((len(ranges) - 1) * bins, _NONE)
    np.minimum.at(least, rows * bins + (shingles % np.uint64(bins)).astype(np.int64), shingles)
    codes = (mix(least) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    codes[least == _NONE] = 0
    return codes.reshape(-1, bins)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingles, ranges = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), SHINGLE_WORDS)
        shingles = labelled(shingles, ranges)
        keys = order_sketches(shingles, ranges)
        counts = np.where(np.diff(ranges) > 0, SKETCHES, 0)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "digest": batch.column("digest"),
            "sketches": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(keys[counts > 0].ravel().view(np.int64))),
            "minima": pa.array([m.tobytes() for m in bin_minima(shingles, ranges)], pa.binary()),
        })


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles from bin minima; compares along the last axis."""
    return ((a == b) & (a > 0)).sum(-1) / np.maximum(((a > 0) | (b > 0)).sum(-1), 1)


def _strongest(minima: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Edges of two disjoint maximum spanning forests over a block's estimated similarities.

    Whatever is connected by pairs above some similarity stays connected by such a
    forest's edges above it; the second forest makes up for errors of the estimate.
    """
    n = len(minima)
    same, either = np.zeros((n, n), np.int16), np.zeros((n, n), np.int16)
    for column in minima.T:
        there = column > 0
        same += (column[:, None] == column[None, :]) & there[:, None]
        either += there[:, None] | there[None, :]
    likeness = (same / np.maximum(either, 1)).astype(np.float32)
    np.fill_diagonal(likeness, -1)
    edges = []
    for _ in range(2):
        best, source = likeness[0].copy(), np.zeros(n, np.int64)
        best[0] = -2
        for _ in range(n - 1):
            new = int(best.argmax())
            if best[new] >= least:
                edges.append((int(source[new]), new))
            best[new] = -2
            closer = (likeness[new] > best) & (best > -2)
            best[closer], source[closer] = likeness[new][closer], new
        for a, b in edges:
            likeness[a, b] = likeness[b, a] = -1
    return edges


def _pair_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in complete_groups(batches, "block"):
        blocks, nodes = table.column("block").to_numpy(), table.column("node").to_numpy()
        minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint16).reshape(-1, BINS)
        starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
        sizes = np.diff(np.append(starts, len(blocks)))
        two = starts[sizes == 2]
        two = two[_likeness(minima[two], minima[two + 1]) >= LEAST_LIKENESS]
        a, b = [nodes[two]], [nodes[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            if edges := _strongest(minima[start : start + size], LEAST_LIKENESS):
                at = np.array(edges) + start
                a.append(nodes[at[:, 0]])
                b.append(nodes[at[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


MEMBER = "block long, node long, component long, sketch int, stray boolean, minima binary, sketches array<long>"


def _stray_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of all pairs of a stray and another text of its block that look similar enough and lie in different classes.

    Comes with how alike they look. A pair that meets in several buckets is only given in that of the first sketch it agrees on.
    """
    blocks, classes, stray, sketch = (table.column(name).to_numpy() for name in ("block", "component", "stray", "sketch"))
    minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint16).reshape(-1, BINS)
    sketches = table.column("sketches").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    borders = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
    for start, end in pairwise(borders):
        strays, others = (start + np.flatnonzero(stray[start:end] == kind) for kind in (True, False))
        before = slice(0, sketch[start])
        for i in range(0, len(strays), 64):  # bounds the memory of a comparison
            some = strays[i : i + 64]
            alike = _likeness(minima[some][:, None], minima[others][None])
            near = (alike >= LEAST_LIKENESS) & (classes[some][:, None] != classes[others][None])
            near &= ~(sketches[some][:, None, before] == sketches[others][None, :, before]).any(-1)
            one, other = np.nonzero(near)
            yield some[one], others[other], alike[one, other]


def _with_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those rows that are part of any pair."""
    for table in complete_groups(batches, "block"):
        used = np.zeros(len(table), bool)
        for one, other, _ in _stray_pairs(table):
            used[one] = used[other] = True
        yield from table.filter(pa.array(used)).to_batches()


def _link_strays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pairs on their whole texts, the most alike first, and give those that join two classes."""
    for table in complete_groups(batches, "block"):
        nodes, classes = table.column("node").to_numpy(), table.column("component").to_numpy()
        shingles, ranges = shingle_hashes(*word_hashes(*text_bytes(table.column("text").combine_chunks())), SHINGLE_WORDS)
        told_apart = labelled(shingles, ranges)
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        links = []
        for one, other, alike in _stray_pairs(table):
            for i in np.argsort(-alike, kind="stable"):
                a, b = one[i], other[i]
                class_a, class_b = root(classes[a]), root(classes[b])
                if class_a != class_b and near_enough(*(x[ranges[r] : ranges[r + 1]] for r in (a, b) for x in (shingles, told_apart))):
                    joined[class_a] = class_b
                    links.append((nodes[a], nodes[b]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def near_enough(a: np.ndarray, labelled_a: np.ndarray, b: np.ndarray, labelled_b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two shingle sequences align to ``least`` or more; each also comes with its repeats told apart.

    The shingles that both hold bound the alignment from above, and a longest rising run of their places
    from below. Only pairs between the two bounds need to be aligned in full.
    """
    _, at_a, at_b = np.intersect1d(labelled_a, labelled_b, assume_unique=True, return_indices=True)
    enough = lambda shared: shared >= least * (len(a) + len(b) - shared) - 1e-6
    if not enough(len(at_a)):
        return False
    rising: list[int] = []
    for place in at_b[np.argsort(at_a)].tolist():
        if not rising or place > rising[-1]:
            rising.append(place)
        else:
            rising[bisect_left(rising, place)] = place
    return enough(len(rising)) or aligned_similarity(a, b, least) > 0


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that ``a`` and ``b`` share in the same order, as a share of all shingles of both.

    Only alignments are tried that could reach ``least``: they shift by no more than
    the shingles left unmatched at that similarity. Below ``least`` the result is 0.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    band = int(total * (1 - least) / (1 + least) + 1e-6)  # a whole number may come out a little too small
    if abs(len(a) - len(b)) > band:
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    n -= head
    differ = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1]) if n else differ[:0]
    tail = int(differ[0]) if len(differ) else n
    a, b = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    row = full = (1 << len(a)) - 1  # a zero bit marks where the common subsequence grows
    for j, x in enumerate(b):
        match = 0
        for i in places.get(x, ()):
            if abs(i - j) <= band:
                match |= 1 << i
        if match:
            common = row & match
            row = ((row + common) | (row - common)) & full
    shared = head + tail + len(a) - row.bit_count()
    similarity = shared / (total - shared)
    return similarity if similarity >= least else 0.0


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text_a"):
        a, of_a = shingle_hashes(*word_hashes(*text_bytes(batch.column("text_a"))), SHINGLE_WORDS)
        b, of_b = shingle_hashes(*word_hashes(*text_bytes(batch.column("text_b"))), SHINGLE_WORDS)
        sides = ((a, of_a), (labelled(a, of_a), of_a), (b, of_b), (labelled(b, of_b), of_b))
        near = [near_enough(*(x[of[i] : of[i + 1]] for x, of in sides)) for i in range(batch.num_rows)]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _digest() -> Column:
    """Names a text; null texts are told apart by ``doc_id``."""
    return F.coalesce(F.md5("text"), F.concat(F.lit("null:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Give every document the smallest ``doc_id`` among its exact and near copies.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, digest (of the text), component (a number for the class) and class_id. Two texts are near copies
    when at least 0.8 of all their five-word shingles align in order; classes are
    the connected groups. Texts shorter than five words have one shingle. Equal
    texts are always one class, empty texts too; a null text is a class with the
    other null texts of its doc_id. Repeated rows get the same class, and a null
    doc_id counts as larger than every other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", _digest().alias("digest"))
    sketched = stored(docs.mapInArrow(_sketch, "doc_id long, digest string, sketches array<long>, minima binary"), "sketches")
    # Equal texts count once from here on, under one node id.
    texts = sketched.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "sketches", "minima")).alias("x"))
    texts = stored(texts.select(F.monotonically_increasing_id().alias("node"), "digest", "x.doc_id", "x.sketches", "x.minima"), "texts")

    buckets = _buckets(texts)
    pairs = stored(_strongest_pairs(texts, buckets), "pairs")
    classes = connected_components(_aligned_pairs(docs, texts, pairs))
    links = classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links_across(docs, texts, buckets, classes))
    labels = texts.select("node", "digest", "doc_id").join(connected_components(links), "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))
    joined = labels.join(labels.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component")
    return sketched.select("doc_id", "digest").join(joined.select("digest", "component", "class_id"), "digest").select("doc_id", "digest", "component", "class_id")


def _buckets(texts: DataFrame) -> DataFrame:
    """Texts that agree on a sketch with others: node, sketch, block (names the bucket) and count (its texts)."""
    met = texts.select("node", F.posexplode("sketches").alias("sketch", "block"))
    shared = met.groupBy("block").count().where("count > 1")
    return stored(met.join(shared, "block"), "buckets")


def _strongest_pairs(texts: DataFrame, met: DataFrame) -> DataFrame:
    """The strongest pairs of every bucket; of a large one, those of its parts."""
    blocks = met.where(F.col("count") <= BLOCK).select("node", "block")
    # A larger bucket is divided by the next two sketches, which close copies share as well,
    # and by chance where even that leaves it too large. Pairs across parts are left to _links_across.
    after = lambda i: F.element_at("sketches", ((F.col("sketch") + i) % SKETCHES + 1).cast("int"))
    large = met.where(F.col("count") > BLOCK).select("node", "sketch", "block").join(texts.select("node", "sketches"), "node")
    large = large.select("node", "sketch", F.xxhash64("block", after(1), after(2)).alias("block"))
    sizes = large.groupBy("block").count().where("count > 1")
    part = F.pmod(F.xxhash64("node", "sketch"), F.ceil(F.col("count") / BLOCK))
    divided = large.join(sizes, "block").select("node", F.xxhash64("block", part).alias("block"))
    members = blocks.union(divided).join(texts.select("node", "minima"), "node")
    return members.repartition("block").sortWithinPartitions("block").mapInArrow(_pair_up, "a long, b long").distinct()


def _links_across(docs: DataFrame, texts: DataFrame, met: DataFrame, classes: DataFrame) -> DataFrame:
    """Near copies in a bucket that still lie in different classes.

    Strays are the texts outside the largest class of their bucket. They are compared with all
    its texts, part by part, so that a bucket of any size is spread over many tasks. Texts come to
    the parts where they look similar to another, and are aligned there, so that no pair
    is ever a row of its own unless it links two classes.
    """
    labels = texts.select("node").join(classes, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    # The only pair of a bucket of two is among the strongest.
    met = met.where("count > 2").select("node", "sketch", "block").join(labels, "node")
    sizes = met.groupBy("block", "component").agg(F.count("*").alias("n")).groupBy("block")
    sizes = sizes.agg(F.sum("n").alias("texts"), F.max("n").alias("most"), F.max(F.struct("n", "component")).alias("largest")).where("texts > most")
    parts = lambda n: F.ceil(n / (BLOCK // 2))
    met = met.join(sizes.select("block", parts(F.col("texts")).alias("parts"), parts(F.col("texts") - F.col("most")).alias("stray_parts"), F.col("largest.component").alias("largest")), "block")

    def dealt(rows: DataFrame, stray: bool) -> DataFrame:
        own, other = ("stray_parts", "parts") if stray else ("parts", "stray_parts")
        rows = rows.withColumn("own", F.pmod(F.xxhash64("node", "block"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return rows.select(F.xxhash64("block", *(("own", "other") if stray else ("other", "own"))).alias("block"), "node", "component", "sketch", F.lit(stray).alias("stray"))

    members = dealt(met.where("component <> largest"), True).union(dealt(met, False)).join(texts.select("node", "minima", "sketches"), "node")
    members = members.select("block", "node", "component", "sketch", "stray", "minima", "sketches")
    members = stored(members.repartition("block").sortWithinPartitions("block").mapInArrow(_with_pairs, MEMBER), "strays")
    members = members.join(_texts_of(docs, texts, members.select("node").distinct()), "node")
    return members.repartition("block").sortWithinPartitions("block").mapInArrow(_link_strays, "a long, b long").distinct()


def _texts_of(docs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of the given nodes."""
    chosen = texts.select("node", "digest", "doc_id").join(nodes, "node")
    return docs.join(chosen, (docs.digest == chosen.digest) & docs.doc_id.eqNullSafe(chosen.doc_id)).select("node", "text").dropDuplicates(["node"])


def _aligned_pairs(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs of nodes whose whole texts align."""
    chosen = _texts_of(docs, texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    one = pairs.join(chosen.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    two = one.join(chosen.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return two.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long").distinct()


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every class of copies, with all its columns.

    Repeated rows are copies too: of several rows with the same id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")).alias("first")
    kept = near_copy_classes(docs).groupBy("component").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _digest().alias("digest"))
    found = rows.join(kept, (rows.digest == kept.kept_digest) & rows.doc_id.eqNullSafe(kept.kept_id), "left_semi")
    return found.dropDuplicates(["digest"]).select("row.*")
