"""Jobs over raw dump files: scans, schema discovery, checks, previews and typed loads.

All of them read ``(File, LineNo, Line)`` rows, from a table or with
:func:`dumpling.sources.xmlrecords.read_lines` from files. Files are filtered by path before
parsing, so a job over Posts files never reads the others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.columns import optional_long, strict_long
from dumpling.session import materialize, positive_int
from dumpling.sources.xmlrecords import BLOCK_LINES, Records, count_tags, find_records

log = logging.getLogger(__name__)

ROW_FILES = ("/Posts.xml", "/Comments.xml", "/Votes.xml", "/Users.xml")


def files_ending(lines: DataFrame, *suffixes: str) -> DataFrame:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("File").endswith(s)
    return lines.where(cond)


def attr(name: str) -> F.Column:
    """The value of the attribute written exactly as ``name``, null when absent."""
    hit = F.filter("Attrs", lambda a: a["k"] == F.lit(name))
    return F.try_element_at(hit, F.lit(-1))["v"]


def attr_local(name: str) -> F.Column:
    """The value of the attribute whose local name (prefix dropped) is ``name``; namespace declarations are none."""
    hit = F.filter("Attrs", lambda a: ~a["k"].startswith("xmlns:") & (F.regexp_replace(a["k"], r"^.*:", "") == F.lit(name)))
    return F.try_element_at(hit, F.lit(-1))["v"]


def child(name: str) -> F.Column:
    """Leading, stripped text of the last direct child with local name ``name``; null when absent."""
    hit = F.filter("Children", lambda c: c["k"] == F.lit(name))
    return F.try_element_at(hit, F.lit(-1))["v"]


def fields(attrs_col="Attrs", children_col="Children") -> F.Column:
    """Attributes plus direct-child texts as one list: a name stands where it came first, with its last value."""
    pair = lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v"))
    merged = F.concat(F.transform(F.col(attrs_col), pair), F.transform(F.col(children_col), pair))
    names = F.array_distinct(F.transform(merged, lambda e: e["k"]))
    last = lambda name: F.element_at(F.filter(merged, lambda e: e["k"] == name), -1)["v"]
    return F.transform(names, lambda name: F.struct(name.alias("k"), last(name).alias("v")))


def xml_row_scan(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every element named exactly ``row`` of well-formed files: ``File, Pos, Attributes``."""
    parsed = find_records(lines, "row", block_lines=block_lines)
    return parsed.read().select("File", "Pos", F.map_from_entries("Attrs").alias("Attributes"))


def xml_tag_scan(lines: DataFrame, tag: str = "record", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Elements whose local name is ``tag``, at any depth, with attributes and child texts merged."""
    parsed = find_records(lines, tag, exact=False, block_lines=block_lines)
    return parsed.read().select("File", "Pos", F.map_from_entries(fields()).alias("Fields"))


def xml_namespace_scan(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Feed entries read by local name, prefixes ignored on elements and attributes."""
    feeds = files_ending(lines, "/feed.xml")
    parsed = find_records(feeds, "entry", exact=False, block_lines=block_lines)
    return parsed.read().select(
        "File", "Pos", attr_local("id").alias("EntryId"), attr_local("kind").alias("Kind"),
        child("title").alias("Title"), child("when").alias("When"),
    )


def xml_child_flatten(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Export records whose fields are child elements, as fixed text columns."""
    exports = files_ending(lines, "/export.xml")
    parsed = find_records(exports, "record", block_lines=block_lines)
    return parsed.read().select(
        "File", "Pos", attr("id").alias("RecordId"), attr("kind").alias("Kind"),
        child("title").alias("Title"), child("tag").alias("Tag"), child("body").alias("Body"),
    )


def schema_union(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Attribute names of each file's ``row`` records in first-seen order, with how many records use each."""
    parsed = find_records(lines, "row", block_lines=block_lines)
    names = parsed.read().select("File", "Pos", F.posexplode("Attrs").alias("i", "a"))
    per = names.groupBy("File", F.col("a.k").alias("Name")).agg(
        F.min(F.struct("Pos", "i")).alias("first"), F.count(F.lit(1)).alias("Rows")
    )
    # One row per file and name: a file has as many rows here as it has columns.
    w = Window.partitionBy("File").orderBy("first")
    return per.select("File", F.row_number().over(w).cast("int").alias("ColumnNo"), "Name", "Rows")


def xml_malformed_check(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Files that are not well-formed XML with the line of their first error."""
    parsed = find_records(lines, "row", block_lines=block_lines)
    return parsed.errors.select("File", "FirstBadLine")


def require_well_formed(lines: DataFrame, accept_partial: bool = False, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Raise when any file is malformed, unless ``accept_partial``; returns the malformed list."""
    bad = xml_malformed_check(lines, block_lines)
    if not accept_partial:
        first = bad.orderBy("File").limit(20).collect()
        if first:
            listed = ", ".join(f"{r['File']} (line {r['FirstBadLine']})" for r in first)
            if more := bad.count() - len(first):
                listed += f" and {more} more"
            raise ValueError(f"malformed dump files: {listed}")
    return bad


def tag_profile(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Start and self-closing tags per file and name as written, counted as far as the text goes."""
    return count_tags(find_records(lines, block_lines=block_lines)).withColumnRenamed("n", "Elements")


def cast_required_int(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Check every ``row`` Id attribute of the row-based files as a signed 64-bit integer."""
    parsed = find_records(files_ending(lines, *ROW_FILES), "row", block_lines=block_lines)
    out = parsed.read().select("File", "Pos", attr("Id").alias("IdText"))
    out = out.withColumn("IdValue", strict_long("IdText"))
    return out.withColumn("Valid", F.col("IdValue").isNotNull())


def cast_optional_int(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Optional member references: OwnerUserId of Posts rows and UserId of Comments rows."""
    parsed = find_records(files_ending(lines, "/Posts.xml", "/Comments.xml"), "row", block_lines=block_lines)
    ref = F.when(F.col("File").endswith("/Posts.xml"), attr("OwnerUserId")).otherwise(attr("UserId"))
    out = parsed.read().select("File", "Pos", ref.alias("RefText"))
    out = out.withColumn("RefValue", optional_long("RefText"))
    invalid = F.col("RefText").isNotNull() & (F.col("RefText") != "") & F.col("RefValue").isNull()
    return out.withColumn("Valid", ~invalid)


def xml_preview(lines: DataFrame, n=5, tag: str = "row", block_lines: int = BLOCK_LINES) -> DataFrame:
    """The cells of :func:`preview_cells`, with '' where a record lacks the field; files without records are logged."""
    n = positive_int(n, "N")
    found = find_records(lines, tag, exact=False, block_lines=block_lines)
    if files := [r["File"] for r in _without_records(found).limit(20).collect()]:
        log.warning("no %s record in %s", tag, ", ".join(sorted(files)))
    return _preview(found, n).withColumn("Value", F.coalesce("Value", F.lit("")))


def preview_cells(lines: DataFrame, n=5, tag: str = "row", block_lines: int = BLOCK_LINES) -> DataFrame:
    """The first ``min(n, records)`` records of each file as ``(File, Pos, ColumnNo, Column, Value)`` cells.

    Value is null where the record lacks the field. A file whose first error comes before its n-th record ends gives no rows;
    :func:`files_without_records` lists the files that have none.
    """
    n = positive_int(n, "N")
    return _preview(find_records(lines, tag, exact=False, block_lines=block_lines), n)


def _preview(found: Records, n: int) -> DataFrame:
    recs = materialize(found.read(damaged=True, first=n).select("File", "Pos", fields().alias("f")))
    too_early = found.errors.select("File").join(recs.where(F.col("Pos") == n).select("File"), "File", "left_anti")
    recs = recs.join(too_early, "File", "left_anti")
    cells = recs.select("File", "Pos", F.posexplode("f").alias("i", "e"))
    cols = cells.groupBy("File", F.col("e.k").alias("Column")).agg(F.min(F.struct("Pos", "i")).alias("first"))
    w = Window.partitionBy("File").orderBy("first")
    cols = cols.select("File", "Column", F.row_number().over(w).cast("int").alias("ColumnNo"))
    grid = recs.select("File", "Pos", F.map_from_entries("f").alias("m")).join(cols, "File")
    return grid.select("File", "Pos", "ColumnNo", "Column", F.try_element_at("m", F.col("Column")).alias("Value"))


def files_without_records(lines: DataFrame, tag: str = "row", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every well-formed ``File`` that holds no element of the tag."""
    return _without_records(find_records(lines, tag, exact=False, block_lines=block_lines))


def _without_records(found: Records) -> DataFrame:
    counts = found.blocks.groupBy("File").agg(F.sum("Records").alias("n")).where("n = 0")
    return counts.select("File").join(found.errors, "File", "left_anti")


def dump_file_summary(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines, characters, ``row`` tags and well-formedness of each file."""
    basic = lines.groupBy("File").agg(
        F.count(F.lit(1)).alias("Lines"),
        (F.sum(F.length("Line")) + F.count(F.lit(1)) - 1).cast("long").alias("Chars"),
    )
    parsed = find_records(lines, block_lines=block_lines)
    rows = count_tags(parsed).where("Tag = 'row'").select("File", F.col("n").alias("RowRecords"))
    bad = parsed.errors.select("File", F.lit(False).alias("_bad"))
    out = basic.join(rows, "File", "left").join(bad, "File", "left")
    return out.select(
        "File", "Lines", "Chars", F.coalesce("RowRecords", F.lit(0)).cast("long").alias("RowRecords"),
        F.col("_bad").isNull().alias("WellFormed"),
    )


# Typed loads ---------------------------------------------------------------------------

INGEST = {
    "posts": {
        "suffix": "/Posts.xml",
        "required": ["Id"],
        "optional": ["ParentId", "OwnerUserId"],
        "skip_without": [],
        "text": ["PostTypeId", "CreationDate", "Score", "Body", "Title", "Tags", "CommentCount"],
        "order": ["File", "Id", "PostTypeId", "ParentId", "CreationDate", "Score", "Body", "OwnerUserId", "Title", "Tags", "CommentCount"],
    },
    "comments": {
        "suffix": "/Comments.xml",
        "required": ["Id", "PostId"],
        "optional": ["UserId"],
        "skip_without": ["PostId"],
        "text": ["Score", "Text", "CreationDate"],
        "order": ["File", "Id", "PostId", "Score", "Text", "CreationDate", "UserId"],
    },
    "votes": {
        "suffix": "/Votes.xml",
        "required": ["Id", "PostId"],
        "absent_null": ["VoteTypeId"],
        "optional": [],
        "skip_without": ["PostId"],
        "text": ["CreationDate"],
        "order": ["File", "Id", "PostId", "VoteTypeId", "CreationDate"],
    },
    "users": {
        "suffix": "/Users.xml",
        "required": ["Id"],
        "optional": [],
        "skip_without": ["Id"],
        "text": ["Reputation", "CreationDate", "DisplayName", "AccountId", "AboutMe"],
        "order": ["File", "Id", "Reputation", "CreationDate", "DisplayName", "AccountId", "AboutMe"],
    },
}


@dataclass
class Ingested:
    table: DataFrame  # typed rows
    quarantine: DataFrame  # File, LineNo, Pos, Reason, Attributes
    malformed: DataFrame  # File, FirstBadLine


def ingest_dump(lines: DataFrame, kind: str, block_lines: int = BLOCK_LINES) -> Ingested:
    """Load one kind of row file into a typed table; bad keys go to quarantine, malformed files load nothing."""
    spec = INGEST[kind]
    files = files_ending(lines, spec["suffix"])
    parsed = find_records(files, "row", block_lines=block_lines)
    rows = parsed.read()
    for name in spec["skip_without"]:
        rows = rows.where(attr(name).isNotNull())
    typed = rows.select("File", "Pos", "LineNo", "Attrs")
    problems = []
    for name in spec["required"]:
        typed = typed.withColumn(name, strict_long(attr(name)))
        problems.append(F.when(F.col(name).isNull(), F.lit(f"bad {name}")))
    for name in spec["optional"]:
        typed = typed.withColumn(name, optional_long(attr(name)))
        raw = attr(name)
        problems.append(F.when(raw.isNotNull() & (raw != "") & F.col(name).isNull(), F.lit(f"bad {name}")))
    for name in spec.get("absent_null", []):
        typed = typed.withColumn(name, strict_long(attr(name)))
        problems.append(F.when(attr(name).isNotNull() & F.col(name).isNull(), F.lit(f"bad {name}")))
    for name in spec["text"]:
        typed = typed.withColumn(name, attr(name))
    typed = typed.withColumn("_reason", F.concat_ws("; ", *problems))
    table = typed.where(F.col("_reason") == "").select(*spec["order"])
    quarantine = typed.where(F.col("_reason") != "").select(
        "File", "LineNo", "Pos", F.col("_reason").alias("Reason"), F.map_from_entries("Attrs").alias("Attributes")
    )
    return Ingested(table=table, quarantine=quarantine, malformed=parsed.errors.select("File", "FirstBadLine"))


def write_ingested(result: Ingested, path: str) -> dict[str, str]:
    """Write the typed table, the quarantined rows and the malformed-file list under ``path``."""
    out = {}
    for name, df in (("table", result.table), ("quarantine", result.quarantine), ("malformed", result.malformed)):
        target = f"{path.rstrip('/')}/{name}"
        df.write.parquet(target)
        out[name] = target
    bad = result.malformed.sparkSession.read.parquet(out["malformed"]).count()
    if bad:
        log.warning("rejected %d malformed files, listed in %s", bad, out["malformed"])
    return out
