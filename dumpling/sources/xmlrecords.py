"""Records of XML files, read in parallel within a file and equal however it is split.

Text comes as one row per line: File, LineNo (any number that grows through the file) and
Line. Each file is cut into blocks at lines where a record starts, and every block is
checked by itself, as content of the root element. If a block ends inside a record or a
comment, it and the rest of its file are checked again as one stream. By then it is known
where each block stands and where a file's first error lies, so the records can be read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpling.session import materialize, ship_package

BLOCK_LINES = 20_000
RECORD = "File string, Block long, At long, LineNo long, Attrs array<struct<k:string,v:string>>, Children array<struct<k:string,v:string>>"

# What the parser reports when text ends too early, rather than at a wrong character.
CUT_OFF = {expat.errors.codes[m] for m in (expat.errors.XML_ERROR_NO_ELEMENTS, expat.errors.XML_ERROR_UNCLOSED_TOKEN, expat.errors.XML_ERROR_PARTIAL_CHAR, expat.errors.XML_ERROR_UNCLOSED_CDATA_SECTION)}
# A start tag with its name, or the beginning of text that holds no tags.
TAG = re.compile(r"""<!--|<!\[CDATA\[|<\?|<([^\s<>/!?][^\s<>/]*)(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>""")
ENDS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """The lines of text files, which Spark reads in splits. A missing file fails at once.

    LineNo is the byte where the split begins plus the line's place in the split. It grows
    through a file, but is no count of lines.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    return lines.select(F.col("_metadata.file_path").alias("File"), (F.col("_metadata.file_block_start") + place).alias("LineNo"), F.col("value").alias("Line"))


def local(name: str) -> str:
    return name.rpartition(":")[2]


class _Parser:
    """Collects the records of one stream of text, or only counts them, and tells where it stops being well-formed."""

    def __init__(self, tag: str, exact: bool, root: str | None, collect: bool = True):
        self.tag, self.exact, self.count = tag, exact, 0
        self.found: list[tuple] = []
        self.open: list[tuple[tuple | None, list | None]] = []  # for each open element: its record, and its text as a record's child
        self.pieces: list[tuple[int, list[int], list[int]]] = []  # where each began, its line numbers, and where its lines end
        self.parser = expat.ParserCreate("utf-8")
        self.parser.ordered_attributes = self.parser.buffer_text = True
        if collect:
            self.parser.StartElementHandler, self.parser.EndElementHandler = self._start, self._end
            self.parser.CharacterDataHandler = self._text
        else:
            self.parser.StartElementHandler = self._count
        self.size = 0
        self.root = root
        if root:
            self._feed(f"<{root}>".encode())

    def _feed(self, data: bytes) -> None:
        self.size += len(data)
        self.parser.Parse(data, False)

    def add(self, numbers: list[int], lines: list[str]) -> None:
        data = "\n".join([*lines, ""]).encode()
        self.pieces = [*self.pieces[-1:], (self.size, numbers, np.flatnonzero(np.frombuffer(data, np.uint8) == 10).tolist())]
        self._feed(data)

    def line(self, at: int) -> int:
        """The number of the line with a byte of the latest text."""
        for begins, numbers, ends in reversed(self.pieces):
            if at >= begins:
                return numbers[min(bisect_left(ends, at - begins), len(numbers) - 1)]
        return self.pieces[0][1][0] if self.pieces else 0

    def _wanted(self, name: str) -> bool:
        return name == self.tag or not self.exact and local(name) == self.tag

    def _count(self, name: str, attributes: list[str]) -> None:
        self.count += self._wanted(name)

    def _start(self, name: str, attributes: list[str]) -> None:
        record = text = None
        if self.open:
            above, beside = self.open[-1]
            if beside is not None:
                beside.append(None)  # text after a child's first element doesn't count
            if above is not None:
                text = []
                above[3].append((local(name), text))
        if self._wanted(name):
            self.count += 1
            record = (self.count, self.line(self.parser.CurrentByteIndex), attributes, [])
        self.open.append((record, text))

    def _text(self, data: str) -> None:
        text = self.open[-1][1] if self.open else None
        if text is not None and (not text or text[-1] is not None):
            text.append(data)

    def _end(self, name: str) -> None:
        record = self.open.pop()[0]
        if record is not None:
            self.found.append(record)

    def take(self) -> list[tuple]:
        """Records that ended since the last call: place, line, and attributes and children, each as names and texts in turn."""
        found, self.found = self.found, []
        texts = lambda children: [x for name, text in children for x in (name, "".join(t for t in text if t is not None).strip())]
        return [(at, line, attributes, texts(children)) for at, line, attributes, children in found]


def _pairs(rows: Iterable[list[str]]) -> pa.ListArray:
    """Lists of names and texts in turn as arrays of pairs."""
    flat = list(chain.from_iterable(rows))
    ends = np.cumsum([0, *(len(row) // 2 for row in rows)], dtype=np.int32)
    names, texts = pa.array(flat[::2], pa.string()), pa.array(flat[1::2], pa.string())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([names, texts], ["k", "v"]))


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[list[int], list[str]]]]]:
    """Rows sorted by File, Block and LineNo as one stream of lines for each block."""

    def runs() -> Iterator[tuple[tuple, list[int], list[str]]]:
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block = batch["File"], batch["Block"]
            changes = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
            for start, end in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]):
                key = tuple(batch[name][start].as_py() for name in ("File", "Block", "Root", "Last"))
                yield key, batch["LineNo"][start:end].to_pylist(), batch["Line"][start:end].to_pylist()

    for key, pieces in groupby(runs(), lambda run: run[0]):
        yield key, ((numbers, lines) for _, numbers, lines in pieces)


def _check(tag: str, exact: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each block its number of records, its first bad line, and whether it ends inside an element or a comment."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block, root, last), pieces in _streams(batches):
            parser, bad, cut, end = _Parser(tag, exact, root if block else None, collect=False), None, False, None
            try:
                for numbers, lines in pieces:
                    parser.add(numbers, lines)
                end = parser.size
                if not last:
                    parser.parser.Parse(f"</{root}>".encode(), False)
                parser.parser.Parse(b"", True)
            except expat.ExpatError as error:
                early = end is not None and (error.code in CUT_OFF or parser.parser.ErrorByteIndex >= end)
                cut = early and not last
                bad = None if cut else parser.pieces[-1][1][-1] if early else parser.line(parser.parser.ErrorByteIndex)
            yield pa.record_batch({"File": [file], "Block": pa.array([block], pa.int64()), "Records": pa.array([parser.count], pa.int64()), "BadLine": pa.array([bad], pa.int64()), "Cut": [cut]})

    return check


def _read(tag: str, exact: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The records of each block up to its first error."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block, root, _), pieces in _streams(batches):
            parser, sound = _Parser(tag, exact, root if block else None), True
            for numbers, lines in pieces:
                if not sound:
                    continue
                try:
                    parser.add(numbers, lines)
                except expat.ExpatError:
                    sound = False
                if found := parser.take():
                    at, line, attributes, children = zip(*found, strict=True)
                    yield pa.record_batch({"File": [file] * len(at), "Block": pa.array([block] * len(at), pa.int64()), "At": at, "LineNo": line, "Attrs": _pairs(attributes), "Children": _pairs(children)})

    return read


def _count_tags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete start tags by name, errors or not; what follows the last complete one waits for more text."""
    for (file, *_), pieces in _streams(batches):
        counts, rest, ending = Counter(), "", None
        for _, lines in pieces:
            rest, at = "\n".join([rest + lines[0], *lines[1:], ""]), 0
            while True:
                if ending:
                    end = rest.find(ending, at)
                    if end < 0:
                        at = max(at, len(rest) - 2)
                        break
                    at, ending = end + len(ending), None
                found = TAG.search(rest, at)
                if not found:
                    at = max(rest.rfind("<"), at) if rest.rfind("<") >= at else len(rest)
                    break
                at, ending = found.end(), ENDS.get(found[0])
                if found[1]:
                    counts[found[1]] += 1
            rest = rest[at:]
        yield pa.record_batch({"File": [file] * len(counts), "Tag": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def _sorted(lines: DataFrame) -> DataFrame:
    keyed = lines.select("File", "Block", "Root", "Last", "LineNo", "Line")
    return keyed.repartition("File", "Block").sortWithinPartitions("File", "Block", "LineNo")


@dataclass(frozen=True)
class Records:
    """What is known of each file before its records are read.

    ``errors``: File and FirstBadLine of files that are not well-formed. ``blocks``: File, Block, Before
    (records in earlier blocks) and Records of the blocks up to a file's first error.
    """

    lines: DataFrame
    blocks: DataFrame
    errors: DataFrame
    tag: str
    exact: bool

    def read(self, damaged: bool = False, first: int | None = None) -> DataFrame:
        """File, Pos (from 1, in document order), LineNo, Attrs and Children of the records of well-formed files.

        With ``damaged``, also those that end before the first error of other files; with ``first``,
        only that many of each file, and only blocks that hold them are parsed.
        """
        blocks = self.blocks if first is None else self.blocks.where(F.col("Before") < first)
        if not damaged:
            blocks = blocks.join(self.errors.select("File"), "File", "left_anti")
        lines = _sorted(self.lines.join(blocks.select("File", "Block"), ["File", "Block"], "left_semi"))
        found = lines.mapInArrow(_read(self.tag, self.exact), RECORD).join(blocks.select("File", "Block", "Before"), ["File", "Block"])
        found = found.select("File", (F.col("Before") + F.col("At")).alias("Pos"), "LineNo", "Attrs", "Children")
        return found if first is None else found.where(F.col("Pos") <= first)


def _in_blocks(lines: DataFrame, tag: str, size: int) -> DataFrame:
    """Add Block (the line where it starts, 0 for a file's beginning), Root (the root's name) and Last to every line."""
    starts = F.col("Line").rlike(rf"^\s*<([^\s<>/:!?]+:)?{re.escape(tag)}([\s/>]|$)")
    part = F.floor(F.col("LineNo") / size)
    parts = lines.groupBy("File", part.alias("Part")).agg(
        F.min(F.when(starts, F.col("LineNo"))).alias("Start"),
        F.min(F.when(F.col("Line").rlike("<[^ <>/!?]"), F.struct("LineNo", F.regexp_extract("Line", r"<([^\s<>/!?]+)", 1).alias("name")))).alias("Root"),
        F.max(F.col("Line").contains("<!DOCTYPE")).alias("Doctype"),  # what it declares holds for the whole file
    )
    file = Window.partitionBy("File")
    before = file.orderBy("Part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"Root": F.min("Root").over(file)["name"], "Doctype": F.max("Doctype").over(file)})
    parts = parts.withColumn("Start", F.when(~F.col("Doctype"), F.col("Start")))
    parts = parts.withColumns({"Earlier": F.coalesce(F.last("Start", True).over(before), F.lit(0)), "Latest": F.coalesce(F.max("Start").over(file), F.lit(0))})
    block = F.when(F.col("LineNo") >= F.col("Start"), F.col("Start")).otherwise(F.col("Earlier"))
    parts = materialize(parts.select("File", "Part", "Start", "Earlier", "Latest", "Root"))  # else every later step reads the text twice
    dealt = lines.withColumn("Part", part).join(parts, ["File", "Part"]).withColumn("Block", block)
    return dealt.select("File", "LineNo", "Line", "Block", "Root", (F.col("Block") == F.col("Latest")).alias("Last"))


def _joined(lines: DataFrame, cuts: DataFrame) -> DataFrame:
    """Make one block of each file's lines from the block ``Cut`` on."""
    lines = lines.join(cuts.select("File", F.col("Block").alias("Cut")), "File", "left")
    tail = F.col("Block") >= F.col("Cut")
    return lines.withColumns({"Last": F.coalesce(tail, F.lit(False)) | F.col("Last"), "Block": F.when(tail, F.col("Cut")).otherwise(F.col("Block"))}).drop("Cut")


def find_records(lines: DataFrame, tag: str = "row", exact: bool = True, block_lines: int = BLOCK_LINES) -> Records:
    """Check all files and find where their records are.

    Records are elements named ``tag`` at any depth, with ``exact`` only those without a prefix. No result
    depends on ``block_lines``. A file without line breaks, or one that isn't cut
    where ``tag`` starts a line, is read as one stream, whose memory doesn't grow with the file.
    """
    ship_package(lines.sparkSession)
    schema = "File string, Block long, Records long, BadLine long, Cut boolean"
    lines = _in_blocks(lines.select("File", "LineNo", "Line"), tag, block_lines)
    checked = materialize(_sorted(lines).mapInArrow(_check(tag, exact), schema))
    first = checked.where("Cut or BadLine is not null").groupBy("File").agg(F.min(F.struct("Block", "Cut")).alias("first")).select("File", "first.*")
    cuts = materialize(first.where("Cut").select("File", "Block"))
    if not cuts.isEmpty():
        lines = _joined(lines, cuts)
        tails = lines.join(cuts, ["File", "Block"], "left_semi")
        again = _sorted(tails).mapInArrow(_check(tag, exact), schema)
        checked = materialize(checked.join(cuts.withColumnRenamed("Block", "from"), "File", "left").where("from is null or Block < from").drop("from").union(again))
    errors = checked.where("BadLine is not null").groupBy("File").agg(F.min(F.struct("Block", "BadLine")).alias("e")).select("File", F.col("e.Block").alias("BadBlock"), F.col("e.BadLine").alias("FirstBadLine"))
    order = Window.partitionBy("File").orderBy("Block")
    blocks = checked.join(errors, "File", "left").where("BadBlock is null or Block <= BadBlock")
    blocks = blocks.select("File", "Block", "Records", (F.sum("Records").over(order) - F.col("Records")).alias("Before"))
    return Records(lines, blocks, errors.select("File", "FirstBadLine"), tag, exact)


def count_tags(records: Records) -> DataFrame:
    """File, Tag and n: complete start tags by their names as written, after a file's first error too."""
    damaged = records.blocks.join(records.errors, "File").groupBy("File").agg(F.max("Block").alias("Block"))
    lines = _joined(records.lines, damaged)
    return _sorted(lines).mapInArrow(_count_tags, "File string, Tag string, n long").groupBy("File", "Tag").agg(F.sum("n").alias("n"))
