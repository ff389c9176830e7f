"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")        # reads /data/corpus/documents.parquet

Each stage takes all documents the stage before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpling.llm.language import identify_language, train_language_model
from dumpling.llm.mixing import mixed_documents
from dumpling.llm.near_copies import drop_near_copies
from dumpling.llm.packing import default_ranks, pack_documents
from dumpling.llm.personal_data import find_personal_data
from dumpling.llm.storage import put_back, read_documents, set_aside, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letters, or a score below the model's threshold."""
    model = train_language_model(docs)
    return put_back(identify_language(set_aside(docs, "text"), model).where("language_accepted"), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of exact and near copies."""
    return drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    used = [c for c in ("text", "n_chars") if c in docs.columns]
    return put_back(find_personal_data(set_aside(docs, *used), redact=True), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for, up to twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay all documents into sequences of at most 1024 tokens."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_copy),
    ("personal_data", redact_personal_data),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; between two stages the documents are stored as Parquet."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
