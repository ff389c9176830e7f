"""Every operator takes nulls, empty and very long texts, repeated rows, empty tables and clashing column names."""

import pytest
from pyspark.sql import functions as F

from dumpling.llm import fingerprints, language, mixing, near_copies, packing, personal_data, quality, repeats, toxicity

from .rows import ODD, documents


def labels(docs, name):
    return docs.select("doc_id", (F.coalesce("doc_id", F.lit(0)) % 2).cast("int").alias(name))


ROW_BY_ROW = {
    "fingerprints": fingerprints.add_fingerprint,
    "language": lambda docs: language.identify_language(docs, language.train_language_model(docs)),
    "mixing": mixing.mix_sources,
    "near_copies": near_copies.near_copy_classes,
    "personal_data": personal_data.find_personal_data,
    "quality": lambda docs: quality.score_quality(docs, quality.train_quality(docs, labels(docs, "quality"))),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels(docs, "toxic"))),
    "uncut": repeats.drop_repeated_passages,
}


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_one_result_for_every_row(spark, name):
    odd = documents(spark, ODD, lang=None, source=None)
    clashing = odd.withColumns({c: F.lit(1) for c in ("digest", "size", "row", "node", "statistics", "spans", "fingerprint", "toxicity", "language", "copies", "cuts")})
    assert len(ROW_BY_ROW[name](clashing).collect()) == len(ODD)
    assert ROW_BY_ROW[name](odd.where("false")).collect() == []


def test_packing_holds_odd_rows_and_empty_tables(spark):
    odd = documents(spark, ODD)
    pieces = packing.pack_documents(odd, packing.default_ranks()).collect()
    assert sum(p.length for p in pieces if p.start == 0 and p.doc_id is None) == 3  # two closing ids and an "a"
    assert packing.pack_documents(odd.where("false"), packing.default_ranks()).collect() == []


def test_one_copy_of_each_odd_text_stays(spark):
    odd = documents(spark, ODD)
    kept = near_copies.drop_near_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.text for r in kept.where("text is not null").collect()) == sorted({t for _, t in ODD if t is not None} - {" \n\t "} | {" \n\t "})
    assert kept.where("text is null").count() == 2
