"""Built-in column expressions used across the jobs; all stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits: the accepted spelling of an integer key.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A tag list is written as <name><name>...; names sit between '<' and '>'.
TAG_PATTERN = r"<([^<>]*)>"

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_key(c, seed) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<decimal id>'``: the reproducible rank key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(c).cast("string")))


def strict_long(text) -> Column:
    """Parse text as a signed 64-bit integer; null unless it is sign + ASCII digits in range."""
    t = col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def optional_long(text) -> Column:
    """Absent or empty text is null; otherwise as :func:`strict_long`."""
    t = col(text)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("long")).otherwise(strict_long(t))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def floor_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def written_tags(tags) -> Column:
    """Non-empty tag names exactly as written, in order (repeats kept)."""
    names = F.regexp_extract_all(F.coalesce(col(tags), F.lit("")), F.lit(TAG_PATTERN), 1)
    return F.filter(names, lambda n: n != F.lit(""))


def tag_set(tags) -> Column:
    """Lower-cased, distinct, non-empty tag names of a Tags string; [] for null."""
    return F.array_distinct(F.transform(written_tags(tags), lambda n: F.lower(n)))
