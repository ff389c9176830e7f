"""The corpus queries: each reads its tables from a folder and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.llm.exact_search import top_matches
from dumpling.llm.language import identify_language, train_language_model
from dumpling.llm.lexical_search import ranked_matches
from dumpling.llm.mixing import mix_sources
from dumpling.llm.near_copies import near_copy_classes
from dumpling.llm.packing import default_ranks, pack_documents
from dumpling.llm.personal_data import KINDS, find_personal_data
from dumpling.llm.quality import score_quality, train_quality
from dumpling.llm.repeats import repeated_passages
from dumpling.llm.sampling import fold
from dumpling.llm.storage import read_documents
from dumpling.llm.toxicity import score_toxicity, train_toxicity

GOOD = 0.7  # from this score on, a document counts as good, or as toxic


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies of every document."""
    return near_copy_classes(read_documents(spark, folder)).select("doc_id", "class_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents, fold 1, never takes part in learning."""
    docs = read_documents(spark, folder)
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), F.col("language_accepted").alias("accepted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    mix = mix_sources(read_documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the strict patterns find, and all spans."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s.certain)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform(certain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 1024 tokens, its ids as a checksum."""
    pieces = pack_documents(read_documents(spark, folder), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by inner product of whole-number components."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_documents(spark, folder, "embeddings").where(sound)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that several documents share, with each place where it stands."""
    return repeated_passages(read_documents(spark, folder)).drop("cuts")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter of the documents, fold 2, never takes part in learning."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = train_quality(docs, labels.where(fold("doc_id", 4) != 2))
    found = score_quality(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a third of the documents, fold 1, never takes part in learning."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= GOOD).cast("int").alias("predicted"))


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return ranked_matches(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
