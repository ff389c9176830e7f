"""Small invented documents for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing tion and wor ly st ea ou th".split(), "de": "sch ung keit ver ein ge lich ber au zu".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up words in sentences; the same seed gives the same text."""
    pick = random.Random(f"{lang}{seed}")
    out = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], lang: str | None = "en", source: str | None = "a") -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in pairs], SCHEMA)


ODD = [(None, None), (None, "a"), (1, None), (2, ""), (2, ""), (3, " \n\t "), (4, "é"), (5, "x" * 300_000), (6, "word " * 30_000), (7, "\x00﻿ 漢字かな交じり文 🙂"), (8, "same"), (8, "same"), (9, "same")]
