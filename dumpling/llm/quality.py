"""Text quality by a sparse ensemble of rules.

Small decision trees over text statistics are grown on random halves of a labelled sample.
Every path from a root is a rule, a conjunction of thresholds. A lasso logistic regression
keeps the few rules that matter, and these become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpling.llm.logistic import lasso_logistic
from dumpling.llm.sampling import bounded_sample
from dumpling.llm.textblocks import IS_SPACE, mix, shingle_hashes, slices, text_bytes, word_hashes
from dumpling.session import ship_package

STATISTICS = ("words", "word_bytes", "symbols", "digits", "capitals", "other_letters", "line_words", "distinct_words", "distinct_phrases")

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = np.isin(_CODES, np.frombuffer(b".,;:?'\"()-", np.uint8))
_SYMBOL = (_CODES < 128) & ~(_UPPER | _LOWER | _DIGIT | _MARK | IS_SPACE)

Rule = tuple[tuple[int, bool, float], ...]  # statistic, whether it must be above, threshold


@dataclass(frozen=True)
class RuleModel:
    """The log-odds of good quality are ``intercept`` plus the weights of all rules that hold."""

    rules: list[tuple[Rule, float]]
    intercept: float


def _distinct(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Share of distinct hashes in each row; 1 for rows without any."""
    counts = np.diff(ranges)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.unique(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    return np.where(counts > 0, np.bincount(rows[first], minlength=len(counts)) / np.maximum(counts, 1), 1.0)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for every text; a null counts as empty."""
    data, offsets = text_bytes(column)
    words, ranges = word_hashes(data, offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    solid, n = count(~IS_SPACE), np.diff(ranges)
    upper, lower = count(_UPPER), count(_LOWER)
    share = lambda a, b: a / np.maximum(b, 1)
    return np.stack([
        np.log1p(n), share(solid, n), share(count(_SYMBOL), solid), share(count(_DIGIT), solid), share(upper, upper + lower),
        share(count(_CODES >= 128), solid), np.log1p(share(n, 1 + count(_CODES == 10))),
        _distinct(words, ranges), _distinct(*shingle_hashes(words, ranges, 3)),
    ], 1)


def add_statistics(df: DataFrame) -> DataFrame:
    """Put the statistics of ``text`` in place of it, as a struct column ``statistics``."""
    ship_package(df.sparkSession)
    others = [f for f in df.schema if f.name not in ("text", "statistics")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = text_statistics(batch.column("text"))
            struct = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(STATISTICS))], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in others] + [struct], names=[*(f.name for f in others), "statistics"])

    struct = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])
    return df.select(*[F.col(f"`{f.name}`") for f in others], "text").mapInArrow(work, T.StructType([*others, T.StructField("statistics", struct)]))


def _grow(x: np.ndarray, y: np.ndarray, depth: int, random: np.random.Generator, path: Rule = ()) -> Iterator[Rule]:
    """The paths to all nodes of a tree that splits where it explains most variance, over random statistics."""
    if path:
        yield path
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return
    best, split = 1e-9, None
    for statistic in random.choice(x.shape[1], x.shape[1] // 2, replace=False):
        values = x[:, statistic]
        for threshold in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 25))):
            above = values > threshold
            n = int(above.sum())
            if 5 <= n <= len(y) - 5:
                gain = (y[above].mean() - y[~above].mean()) ** 2 * n * (len(y) - n)
                if gain > best:
                    best, split = gain, (int(statistic), float(threshold), above)
    if split:
        statistic, threshold, above = split
        for side in (True, False):
            rows = above if side else ~above
            yield from _grow(x[rows], y[rows], depth - 1, random, (*path, (statistic, side, threshold)))


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, [(x[:, s] > t) == above for s, above, t in rule])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 1e-3, seed: int = 3) -> RuleModel:
    """Learn from statistics ``x`` and labels ``y`` (0 or 1). Without examples the odds are even."""
    random = np.random.default_rng(seed)
    rules: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for _ in range(trees if len(y) >= 20 else 0):
        half = random.choice(len(y), len(y) // 2, replace=False)
        for rule in _grow(x[half], y[half], depth, random):
            held = _holds(rule, x)
            rules.setdefault(held.tobytes(), (rule, held))  # of rules that say the same, the first
    kept = list(rules.values())
    design = np.stack([held for _, held in kept], 1).astype(float) if kept else np.zeros((len(y), 0))
    if not len(y):
        return RuleModel([], 0.0)
    weights, intercept = lasso_logistic(design, y.astype(float), penalty)
    return RuleModel([(rule, float(w)) for (rule, _), w in zip(kept, weights, strict=True) if abs(w) > 1e-3], intercept)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> RuleModel:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs``.

    ``sample_rows`` bounds the labels that are used and so what reaches the driver: nine
    numbers for each. Labels that are null or belong to no document teach nothing.
    """
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), sample_rows)
    rows = add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).orderBy("doc_id", "quality", "statistics").toArrow()
    x = np.stack([c.to_numpy() for c in rows.column("statistics").combine_chunks().flatten()], 1) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit_rules(x, rows.column("quality").to_numpy())


def rule_score(model: RuleModel) -> Column:
    """The probability of good quality as an expression over the column ``statistics``."""
    odds = F.lit(model.intercept)
    for rule, weight in model.rules:
        tests = [F.col(f"statistics.{STATISTICS[s]}") > t if above else F.col(f"statistics.{STATISTICS[s]}") <= t for s, above, t in rule]
        odds += F.when(reduce(and_, tests), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Replace ``text`` by ``quality_score`` (0 to 1) and ``statistics``. Null and empty texts are scored as empty."""
    return add_statistics(docs).withColumn("quality_score", rule_score(model))
