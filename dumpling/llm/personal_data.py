"""Personal data found by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; what they
find always counts. Looser patterns propose more spans (written-out addresses, national
phone numbers, and so on). Labelers then vote on every proposed span: its exact shape, a
gazetteer of what such data begins or ends with, the words before it, and what it touches.
Expectation-maximisation over the votes of the whole corpus estimates how reliable each
labeler is, and a logistic span classifier is trained on its posteriors.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpling.llm.textblocks import slices
from dumpling.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE = (
    (EMAIL, re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({] ?at ?[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)),
    (IP, re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    (CARD, re.compile(r"(?<![0-9])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")),
    (PHONE, re.compile(r"(?<![0-9+])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")),
)
# Any text with a span holds one of these.
_HINT = r"[@0-9]|[\[({] ?[Aa][Tt] ?[\])}]"

# How such data usually begins (numbers) or ends (addresses).
_USUAL = {
    EMAIL: re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl)$", re.I),
    IP: re.compile(r"(?!0|127\.|255\.)"),
    CARD: re.compile(r"3[47]|4|5[1-5]|2[2-7]|6"),
    PHONE: re.compile(r"\+[1-9]|\(?[2-9]"),
}
_BEFORE = {
    EMAIL: re.compile(r"e-?mail|contact|write|reach|correo|courriel|kontakt", re.I),
    IP: re.compile(r"\bip\b|address|server|host|login|client|adresse", re.I),
    CARD: re.compile(r"card|visa|master|amex|credit|debit|karte|carte|tarjeta", re.I),
    PHONE: re.compile(r"phone|\btel|call|fax|mobile|cell|contact|telefon|t[eé]l[eé]", re.I),
}
_NOT_BEFORE = re.compile(r"version|release|invoice|order|isbn|issn|doi|ticket|serial|part no|token|password|key\b|\bid\b|#\s*$", re.I)


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive); ``votes`` are 1, 0 or -1 (no opinion), one per labeler."""

    start: int
    kind: int
    end: int
    certain: bool
    votes: tuple[int, ...]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest addresses; each character is looked at once, however long a run of letters is."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 14 <= len(digits) <= 19 and _luhn(digits) if kind == CARD else 10 <= len(digits) <= 15


def _votes(text: str, kind: int, start: int, end: int, exact: bool) -> tuple[int, ...]:
    found, before = text[start:end], text[max(0, start - 40) : start]
    digits = re.sub(r"[^0-9]", "", found)
    checked = {EMAIL: -1, IP: 1 if exact else -1, CARD: int(_luhn(digits)), PHONE: int(10 <= len(digits) <= 15)}[kind]
    touches = start > 0 and (text[start - 1].isalnum() or text[start - 1] in "=_/#") or end < len(text) and (text[end].isalnum() or text[end] in "=_/#")
    usual = _USUAL[kind].search(found) if kind == EMAIL else _USUAL[kind].match(found)
    return (int(exact), checked, int(bool(usual)), 1 if _BEFORE[kind].search(before) else 0 if _NOT_BEFORE.search(before) else -1, int(not touches))


def propose(text: str) -> list[Span]:
    """All spans the patterns find, in order; loose ones only where no strict one lies."""
    spans = [Span(a, EMAIL, b, True, _votes(text, EMAIL, a, b, True)) for a, b in _emails(text)]
    for kind, pattern in _STRICT.items():
        spans += [Span(m.start(), kind, m.end(), True, _votes(text, kind, *m.span(), True)) for m in pattern.finditer(text) if _valid(kind, m[0])]
    starts, ends = [], []  # of the text that strict spans cover, as stretches that don't touch
    for start, end in sorted((s.start, s.end) for s in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, pattern in _LOOSE:
        for m in pattern.finditer(text):
            after = bisect_right(ends, m.start())  # the first stretch that ends behind the match's beginning
            if after == len(starts) or starts[after] >= m.end():
                spans.append(Span(m.start(), kind, m.end(), False, _votes(text, kind, *m.span(), False)))
    return sorted(spans)


def _hinted(texts: pa.Array) -> Iterator[tuple[int, str]]:
    some = pc.fill_null(pc.match_substring_regex(texts, _HINT), False)
    rows = np.flatnonzero(some.to_numpy(zero_copy_only=False))
    yield from zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist(), strict=True)


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [span for _, text in _hinted(batch.column("text")) for span in propose(text)]
        yield pa.record_batch({"kind": pa.array([s.kind for s in found], pa.int32()), "votes": pa.array([list(s.votes) for s in found], pa.list_(pa.int32()))})


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that each pattern marks personal data, and for each labeler
    the chances of its three votes (none, no, yes) on other spans and on personal data.
    """
    said = votes[:, :, None] == np.array([-1, 0, 1])
    belief = ((votes == 1).sum(1) + 1) / ((votes >= 0).sum(1) + 2)
    chances = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        for side, share in enumerate((1 - belief, belief)):
            weight = (share * counts)[:, None, None] * said
            chances[side] = (weight.sum(0) + 0.5) / (weight.sum((0, 2))[:, None] + 1.5)
        rate = ((belief * counts).sum() + 1) / (counts.sum() + 2)
        odds = np.log(rate / (1 - rate)) + (said * np.log(chances[1] / chances[0])).sum((1, 2))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief, chances


def train_span_classifier(docs: DataFrame) -> dict[tuple[int, tuple[int, ...]], float]:
    """The probability of being personal data for every (kind, votes) that occurs in ``docs``.

    The votes of all spans are counted in Spark; only the counts reach the driver, at most
    one for each kind and each of the possible vote patterns.
    """
    ship_package(docs.sparkSession)
    counted = docs.select("text").mapInArrow(_count_votes, "kind int, votes array<int>").groupBy("kind", "votes").count().orderBy("kind", "votes").collect()
    if not counted:
        return {}
    kinds, votes, counts = (np.array([r[i] for r in counted]) for i in range(3))
    belief = np.zeros(len(counted))
    for kind in set(kinds.tolist()):
        belief[kinds == kind] = reliabilities(votes[kinds == kind], counts[kinds == kind])[0]
    inputs = np.concatenate([(votes[:, :, None] == np.array([-1, 0, 1])).reshape(len(votes), -1), kinds[:, None] == np.arange(4)], 1).astype(float)
    weights, share = np.zeros(inputs.shape[1]), np.log1p(counts) / np.log1p(counts).sum()
    for _ in range(2000):
        error = 1 / (1 + np.exp(-inputs @ weights)) - belief
        weights -= 2 * (inputs.T @ (error * share) + 1e-4 * weights)
    scores = 1 / (1 + np.exp(-inputs @ weights))
    return {(int(k), tuple(v)): float(s) for k, v, s in zip(kinds, votes.tolist(), scores, strict=True)}


def find_personal_data(docs: DataFrame, least: float = 0.9, redact: bool = False) -> DataFrame:
    """Add ``spans`` to ``docs``: personal data in order of start, then kind.

    Each span has kind, start and end (code points, end exclusive) and certain, which marks
    what the strict patterns found; other spans are kept if the classifier gives them ``least``.
    With ``redact``, spans are also replaced in ``text`` by their kind in brackets and an
    ``n_chars`` column is brought up to date. A null text has no spans and stays null.
    """
    scores = train_span_classifier(docs)
    others = [f for f in docs.schema if f.name != "spans"]
    schema = T.StructType([*others, T.StructField("spans", T._parse_datatype_string("array<struct<kind:string,start:long,end:long,certain:boolean>>"))])
    kind_of_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {f.name: batch.column(f.name) for f in others}
            found = {i: (t, [s for s in propose(t) if s.certain or scores.get((s.kind, s.votes), 0) >= least]) for i, t in _hinted(batch.column("text"))}
            if redact and any(s for _, s in found.values()):
                texts = columns["text"].to_pylist()
                for i, (text, spans) in found.items():
                    texts[i] = redacted(text, spans)
                columns["text"] = pa.array(texts, columns["text"].type)
                if "n_chars" in columns:
                    columns["n_chars"] = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "certain": s.certain} for s in found[i][1]] if i in found else [] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(spans, kind_of_spans)], names=[*columns, "spans"])

    return docs.select(*[F.col(f"`{f.name}`") for f in others]).mapInArrow(mark, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """Replace spans by ``[KIND]``; where they overlap, one mark named after the first stands for all."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
