"""Toxicity of texts whose authors may have disguised the words.

Disguise is a noisy channel: letters turn into look-alikes, are repeated, or are spaced out.
For every disguised word a lattice holds the letters each character may stand for, and a
Viterbi search finds the likeliest word under a character language model of the corpus. A
lasso logistic regression over restored words then scores each document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpling.llm.logistic import lasso_logistic
from dumpling.llm.sampling import bounded_sample
from dumpling.llm.textblocks import BYTE_CODES, mix, slices, text_bytes
from dumpling.session import ship_package

# The letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SPACERS = " .-_*'"
LONGEST = 64  # characters of a word; longer runs are searched for words
STEM = (4, 8)  # beginnings of so many letters stand for all words that begin so
_PLACES = mix(np.arange(1, LONGEST + 2, dtype=np.uint64)) | np.uint64(1)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_ALIKE = np.isin(np.arange(256), np.frombuffer("".join(LOOKALIKES).encode(), np.uint8))
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_AT_END = np.isin(np.arange(256), np.frombuffer(b"$@+", np.uint8))  # signs that stand for letters at a word's end, too; others end sentences
# The first letter that each character may stand for.
_FOLDED = bytes(ord(LOOKALIKES.get(chr(i), chr(i))[0].replace("l", "i")) if i < 128 else i for i in range(256))
_SPACED = re.compile(r"(?<![^\s.*_-])\S(?:[ .*_-]\S){2,}(?![^\s.*_-])")
_EDGE = re.compile(r"^[^\w@$!|+]+|[^\w@$+]+$|_+$")


def letter_code(c: str) -> int:
    """a to z are 1 to 26, other letters 27; 0 is the border of a word."""
    return ord(c) - 96 if "a" <= c <= "z" else 27


def _count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = np.where(_LETTER, 27, 0)
    code[97:123] = np.arange(1, 27)
    code[128:192] = -1  # inside a character
    total = np.zeros(28**3, np.int64)
    for batch in slices(batches):
        data, _ = text_bytes(pc.binary_join_element_wise(pc.fill_null(pc.utf8_lower(batch.column("text")), ""), "", "\n\n"))
        codes = code[data]
        codes = np.concatenate([[0, 0], codes[codes >= 0]])
        total += np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=28**3)
    there = np.flatnonzero(total)
    yield pa.record_batch({"letters": there, "n": total[there]})


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, from all texts; at most 28^3 counts reach the driver."""
    ship_package(docs.sparkSession)
    counted = docs.select("text").mapInArrow(_count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(28**3)
    for letters, n in counted:
        counts[letters] = n
    counts = counts.reshape(28, 28, 28)
    pairs = counts.sum(0) + 0.1
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * pairs) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, letters: np.ndarray) -> str:
    """The likeliest plain word behind ``word`` (lower case)."""
    # Costs of the channel: a look-alike, a character that stands for nothing, another number of repeats than shown.
    alike, nothing, repeats = -1.0, -10.0, -3.0
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.S):
        c = run[1]
        if c in SPACERS:
            continue
        shown = len(run[0])
        times = [(1, 0.0)] if shown == 1 else [(1, repeats), (2, 0.0)] if shown == 2 else [(1, 0.0), (2, 0.0)]
        stands_for = [(c, 0.0)] if c.isalpha() else [(x, alike) for x in LOOKALIKES.get(c, "")]
        options = [(x * n, cost + more) for x, cost in stands_for for n, more in times]
        if not c.isalpha():
            options.append(("", nothing))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for emitted, cost in options:
                x, y, total = a, b, score + cost
                for letter in emitted:
                    z = letter_code(letter)
                    total += letters[x, y, z]
                    x, y = y, z
                if (x, y) not in after or after[x, y][0] < total:
                    after[x, y] = (total, text + emitted)
        paths = after
    return max((score + letters[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def folded(word: str) -> bytes:
    """One form for all spellings of a word: look-alikes as letters, and no letter twice in a row."""
    return re.sub(rb"(.)\1+", rb"\1", word.encode().translate(_FOLDED), flags=re.S)


def _apart(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line break before each, and more than three equal characters in a row as three."""
    data, offsets = text_bytes(pc.binary_join_element_wise("\n", column, ""))
    more = np.zeros(len(data), bool)
    more[3:] = (data[3:] == data[2:-1]) & (data[2:-1] == data[1:-2]) & (data[1:-2] == data[:-3]) & (data[3:] < 128)
    return data[~more], np.concatenate([[0], np.cumsum(~more)])[offsets]


def disguised(column: pa.Array, known: Sequence[str] = ()) -> list[tuple[int, str]]:
    """Words of lower-cased texts that may hide another, with their row.

    These hold look-alikes or a letter three times in a row, or are spaced out, or else they
    hold a doubled letter and could be a misspelt ``known`` term. In runs of more than ``LONGEST``
    characters without white space, only places that could be a known term of six letters or more are given.
    """
    data, offsets = _apart(column)
    if len(data) < 4:
        return []
    letter = _LETTER[data]
    marked = np.zeros(len(data), bool)
    marked[:-1] |= _ALIKE[data[:-1]] & letter[1:]
    marked[1:] |= (_DIGIT | _AT_END)[data[1:]] & letter[:-1]
    marked[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 128)
    spaces = np.append(np.flatnonzero(data <= 32), len(data))
    starts, ends = np.append(-1, spaces[:-1]) + 1, spaces  # of all runs without white space; every text begins with a space
    found, raw = [], data.tobytes()

    def add(run: int, word: str) -> None:
        if word:
            found.append((int(np.searchsorted(offsets, starts[run], "right")) - 1, word))

    counts = np.concatenate([[0], np.cumsum(marked)])
    some = counts[ends] > counts[starts]
    short = ends - starts <= LONGEST
    for run in np.flatnonzero(some & short).tolist():
        add(run, _EDGE.sub("", raw[starts[run] : ends[run]].decode(errors="ignore")))
    if known:
        words, stems = ({folded(t.rstrip("*")) for t in known if t.endswith("*") == stem} for stem in (False, True))

        @lru_cache(1 << 16)
        def may_be_known(word: str) -> bool:
            plain = folded(word)
            return plain in words or any(plain[:n] in stems for n in range(2, len(plain) + 1))

        twice = np.concatenate([[0], np.cumsum(np.append(False, letter[1:] & (data[1:] == data[:-1])))])
        for run in np.flatnonzero((twice[ends] > twice[starts]) & ~some & short).tolist():
            word = _EDGE.sub("", raw[starts[run] : ends[run]].decode(errors="ignore"))
            if may_be_known(word):
                add(run, word)
        for run in np.flatnonzero(~short).tolist():
            whole = np.frombuffer(raw[starts[run] : ends[run]].translate(_FOLDED), np.uint8)
            kept = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
            plain, last = whole[kept].tobytes(), np.append(kept, len(whole))
            for word in (w for w in words | stems if len(w) >= 6):
                at = plain.find(word)
                while at >= 0:
                    add(run, raw[starts[run] + kept[at] : starts[run] + last[at + len(word)]].decode(errors="ignore"))
                    at = plain.find(word, at + 1)

    # Three single letters or look-alikes with one sign or space between each.
    single = letter & (data < 128) | _ALIKE[data]
    lone = single.copy()
    lone[1:] &= ~single[:-1]
    lone[:-1] &= ~single[1:]
    alone = lone.copy()
    alone[:-4] &= lone[2:-2] & lone[4:]
    alone[-4:] = False
    places, done = np.flatnonzero(alone), 0
    for place, row in zip(places.tolist(), (np.searchsorted(offsets, places, "right") - 1).tolist(), strict=True):
        if place >= done:
            match = _SPACED.match(raw[place : min(int(offsets[row + 1]), place + 4 * LONGEST)].decode(errors="ignore"))
            word = match[0] if match else ""
            done = place + max(1, len(word.encode()))
            if any(c.isalpha() for c in word):
                found.append((row, word))
    return found


def _restored(column: pa.Array, letters: np.ndarray, known: Sequence[str] = ()) -> list[tuple[int, str]]:
    once = lru_cache(1 << 16)(lambda word: restore(word, letters))
    return [(row, once(word)) for row, word in disguised(column, known)]


def _letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and length of every run of letters in lower-cased texts, and running sums of their byte codes."""
    data, offsets = text_bytes(column)
    letter = np.concatenate([[False], _LETTER[data], [False]])
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | borders))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | borders))
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    codes = BYTE_CODES[data] * _PLACES[np.minimum(place, LONGEST)]
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends - starts, np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])


def _term_code(stem: str) -> int:
    data = np.frombuffer(stem.encode(), np.uint8)
    return int((BYTE_CODES[data] * _PLACES[np.minimum(np.arange(len(data)), LONGEST)]).sum())


def terms_of(word: str) -> list[str]:
    """What the model may know a word by: the word, or a beginning of it, marked by a star."""
    return [word, *(word[:n] + "*" for n in range(STEM[0], min(STEM[1], len(word)) + 1))]


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds of a toxic text are ``intercept`` plus the weights of the distinct terms it holds.

    A term is a word, or with a star at its end the beginning of words.
    """

    terms: dict[str, float]
    intercept: float
    letters: np.ndarray


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, most_terms: int = 500, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    The language model counts the letters of all texts. ``sample_rows`` bounds the labels
    used, and ``most_terms`` the terms that the regression may choose from: those whose
    frequency in toxic texts stands out most. Null labels teach nothing.
    """
    letters = letter_model(docs)
    chosen = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def list_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(pc.utf8_lower(batch.column("text")), "")
            words = [set(re.findall(r"[^\W\d_]{2,}", text)) for text in texts.to_pylist()]
            for row, word in _restored(texts, letters):
                words[row].add(word)
            terms = [sorted({term for word in held for term in terms_of(word)}) for held in words]
            yield pa.record_batch({"toxic": batch.column("toxic"), "terms": pa.array(terms, pa.list_(pa.string()))})

    listed = sample.mapInArrow(list_terms, "toxic int, terms array<string>")
    # Near copies mostly share the smallest hash of their longer words; they teach once, or their words would stand out.
    alike = F.array_min(F.transform(F.filter("terms", lambda t: F.length(t) > STEM[1]), lambda t: F.xxhash64(t)))
    listed = listed.groupBy("toxic", F.coalesce(alike, F.xxhash64("terms")).alias("alike")).agg(F.min("terms").alias("terms")).persist()
    totals = dict(map(tuple, listed.groupBy("toxic").count().collect()))
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = listed.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    # How far a term's count in toxic texts lies above the one its overall frequency predicts.
    stands_out = (F.col("t") - F.col("n") * (toxic / max(1, toxic + clean))) / F.sqrt("n")
    terms = [r.term for r in counts.where("t > 1").orderBy(F.desc(stands_out), F.desc(F.length("term")), "term").limit(most_terms).collect()]
    known = F.lit(terms) if terms else F.array().cast("array<string>")
    rows = listed.select("toxic", F.array_intersect("terms", known).alias("terms")).orderBy("toxic", "terms").collect()
    listed.unpersist()
    place = {term: i for i, term in enumerate(terms)}
    x, y = np.zeros((len(rows), len(terms))), np.array([r.toxic for r in rows], float)
    for i, row in enumerate(rows):
        x[i, [place[t] for t in row.terms]] = 1
    # Of terms that occur in the same texts, the first is enough.
    kept = list({x[:, i].tobytes(): i for i in reversed(range(len(terms)))}.values())
    if not rows:
        return ToxicityModel({}, 0.0, letters)
    weights, intercept = lasso_logistic(x[:, kept], y, penalty)
    chosen_terms = [i for i, w in zip(kept, weights, strict=True) if w]
    if chosen_terms:  # the penalty has chosen the terms; with less of it they get their full weight
        weights, intercept = lasso_logistic(x[:, chosen_terms], y, penalty / 100)
    return ToxicityModel({terms[i]: float(w) for i, w in zip(chosen_terms, weights, strict=False) if w}, intercept, letters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, replacing such a column.

    Null and empty texts get the score of a text without any telling word.
    """
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema if f.name != "toxicity"]
    terms, weights = list(model.terms), np.array(list(model.terms.values()))
    number = {term: i for i, term in enumerate(terms)}
    by_code = {(len(t.rstrip("*").encode()), t.endswith("*"), _term_code(t.rstrip("*"))): i for i, t in enumerate(terms)}
    groups = []  # terms of one length and kind
    for length, stem in sorted({key[:2] for key in by_code}):
        codes = np.array(sorted(key[2] for key in by_code if key[:2] == (length, stem)), np.uint64)
        groups.append((length, stem, codes, np.array([by_code[length, stem, int(c)] for c in codes])))
    known = [t for t, i in number.items() if weights[i] > 0]
    telling = [(t.rstrip("*"), i) for t, i in number.items() if len(t) > 4 and weights[i] > 0]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(pc.utf8_lower(batch.column("text")), "")
            rows, starts, lengths, sums = _letter_runs(texts)
            held: set[tuple[int, int]] = set()
            for length, stem, codes, numbers in groups:
                words = np.flatnonzero(lengths >= length if stem else lengths == length)
                found = sums[starts[words] + length] - sums[starts[words]]
                at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                hits = np.flatnonzero(codes[at] == found)
                held.update(zip(rows[words[hits]].tolist(), numbers[at[hits]].tolist(), strict=True))
            for row, word in _restored(texts, model.letters, known):
                # Spaced-out letters may have run into the words beside them.
                held.update((row, i) for i in [number[t] for t in terms_of(word) if t in number] or [i for t, i in telling if t in word])
            odds = np.full(batch.num_rows, model.intercept)
            for row, i in sorted(held):
                odds[row] += weights[i]
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in others] + [scores], names=[*(f.name for f in others), "toxicity"])

    return docs.select(*[F.col(f"`{f.name}`") for f in others]).mapInArrow(work, T.StructType([*others, T.StructField("toxicity", T.DoubleType())]))
