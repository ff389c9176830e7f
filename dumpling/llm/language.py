"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text's subwords are the three- and four-byte pieces of its lower-cased words,
word ends included. Each is hashed to a row of an embedding table; the average of
the rows goes through one linear layer. The model is trained by stochastic gradient
descent on a bounded sample; for prediction the two layers are multiplied out, so
a text costs one table look-up per subword.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.llm.sampling import bounded_sample
from dumpling.llm.textblocks import slices, text_bytes
from dumpling.session import ship_package

BUCKETS = 1 << 15
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds a score per subword bucket and language. Predictions under ``least`` are rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of a column of texts, and each text's range of them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    # A separator in front of each text and three behind the last keep pieces within one text.
    ends = np.arange(len(offsets)) + offsets
    padded = np.zeros(len(data) + len(offsets) + 3, np.uint32)
    letter = _LETTER[data]
    padded[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = np.where(letter, data, 0)
    n = len(padded) - 3
    a, b, c, d = (padded[i : i + n] for i in range(4))
    three = a << 16 | b << 8 | c
    buckets = np.stack([three * np.uint32(2654435761), (three ^ d << 24) * np.uint32(2246822519) ^ np.uint32(0x5BD1E995)], 1) >> np.uint32(17)
    used = np.stack([b > 0, (b > 0) & (c > 0)], 1)
    counts = np.concatenate([[0], np.cumsum(used.sum(1))])
    return buckets[used].astype(np.int64), counts[ends]


def _subword_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found, ranges = subwords(batch.column("text"))
        pairs = [np.unique(found[ranges[i] : ranges[i + 1]], return_counts=True) for i in range(batch.num_rows)]
        yield pa.record_batch({
            "lang": batch.column("lang"),
            "buckets": pa.array([p[0].astype(np.int32) for p in pairs], pa.list_(pa.int32())),
            "counts": pa.array([p[1].astype(np.int32) for p in pairs], pa.list_(pa.int32())),
        })


def train_language_model(labelled: DataFrame, sample_rows: int = 4000, dimensions: int = 16, epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of ``labelled``; rows without a language or subwords teach nothing.

    ``sample_rows`` bounds what reaches the driver: the subword counts of so many texts.
    A fifth of the sample calibrates the scores and the threshold for rejection, which
    only the least certain thousandth of right predictions falls below.
    """
    ship_package(labelled.sparkSession)
    chosen = bounded_sample(labelled.where("lang is not null and text is not null"), sample_rows).select("text", "lang")
    rows = [r for r in chosen.mapInArrow(_subword_counts, "lang string, buckets array<int>, counts array<int>").toArrow().to_pylist() if r["buckets"]]
    rows.sort(key=lambda r: (r["lang"], r["buckets"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 0.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    truth = np.array([languages.index(r["lang"]) for r in rows])
    check, learn = (order[: len(rows) // 5], order[len(rows) // 5 :]) if len(rows) >= 50 else (order, order)

    def averages(picked: np.ndarray) -> np.ndarray:
        x = np.zeros((len(picked), BUCKETS), np.float32)
        for row, i in zip(x, picked, strict=True):
            counts = np.array(rows[i]["counts"], np.float32)
            row[rows[i]["buckets"]] = counts / counts.sum()
        return x

    table = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer = random.normal(0, 0.5, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs if len(rows) > 500 else 10 * epochs):
        rate = 0.5 / (1 + epoch)
        for at in range(0, len(learn), 32):
            picked = learn[at : at + 32]
            x = averages(picked)
            hidden = x @ table
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(picked)), truth[picked]] -= 1
            table -= rate * 20 * (x.T @ (error @ layer.T)) / len(picked) * 32
            layer -= rate * hidden.T @ error / len(picked) * 4
            bias -= rate * error.mean(0) * 0.1
    logits = np.concatenate([averages(check[i : i + 256]) @ table @ layer + bias for i in range(0, len(check), 256)])
    losses = {t: -np.log(_softmax(logits * t)[np.arange(len(check)), truth[check]] + 1e-9).mean() for t in (0.25, 0.5, 0.75, 1, 1.5, 2, 3)}
    sharpness = min(losses, key=losses.get)
    scores = _softmax(logits * sharpness)
    right = scores.max(1)[scores.argmax(1) == truth[check]]
    least = float(min(np.quantile(right, 0.001) if len(right) else 0, 0.5)) * 0.999
    return LanguageModel(languages, (table @ layer * sharpness).astype(np.float32), (bias * sharpness).astype(np.float32), least)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def language_scores(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The probability of each language for each text; without subwords, that of the languages themselves."""
    found, ranges = subwords(texts)
    counts = np.diff(ranges)
    sums = np.zeros((len(counts), len(model.languages)), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        for i in range(len(model.languages)):
            sums[full, i] = np.add.reduceat(model.weights[:, i][found], ranges[:-1][full])
    return _softmax(sums / np.maximum(counts, 1)[:, None] + model.bias)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_accepted`` to ``docs``, replacing such columns.

    A null text, one without a letter, and every text under a model that knows no language
    are ``und`` with score 0 and not accepted. Other texts get the likeliest language and its
    probability; they are accepted from the model's threshold on.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("language", "language_score", "language_accepted")]
    kept = [F.col(f"`{c}`") for c in others]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                scores = language_scores(texts, model)
                best, score = scores.argmax(1), np.where(known, scores.max(1), 0)
                names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
            else:
                known, score, names = np.zeros(len(texts), bool), np.zeros(len(texts)), np.full(len(texts), UNKNOWN, object)
            new = [pa.array(names, pa.string()), pa.array(score.astype(np.float64)), pa.array(known & (score >= model.least))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + new, names=[*others, "language", "language_score", "language_accepted"])

    schema = docs.select(*kept, F.lit("").alias("language"), F.lit(0.0).alias("language_score"), F.lit(True).alias("language_accepted")).schema
    return docs.select(*kept).mapInArrow(predict, schema)
