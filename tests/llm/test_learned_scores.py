"""Language, quality and toxicity: accuracy on documents that took no part in learning."""

import numpy as np
from pyspark.sql import functions as F

from dumpling.llm.language import identify_language, train_language_model
from dumpling.llm.quality import score_quality, train_quality
from dumpling.llm.toxicity import ToxicityModel, letter_model, restore, score_toxicity, train_toxicity

from .rows import SCHEMA, documents, prose


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(i, 30, lang), lang, "a", 0) for i in range(200) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs.where("doc_id < 100"))
    found = identify_language(docs.where("doc_id >= 100"), model)
    assert found.where("language = lang and language_accepted").count() >= 198
    unknown = identify_language(documents(spark, {1: None, 2: "", 3: "12 + 3"}), model).collect()
    assert {(r.language, r.language_score, r.language_accepted) for r in unknown} == {("und", 0.0, False)}


def test_quality_of_held_out_texts(spark):
    def junk(i):  # invented damage: shouting, signs after every word, or one word again and again
        text = prose(i, 40 + i % 50)
        return [text.upper() + "!!", text.replace(" ", "### "), f"{text.split()[0]} " * 60][i % 3]

    docs = documents(spark, {i: junk(i) if i % 4 == 0 else prose(i, 40 + i % 50) for i in range(400)})
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = train_quality(docs, labels.where("doc_id < 200"))
    assert 0 < len(model.rules) < 60
    scored = score_quality(docs, model).join(labels, "doc_id").where("doc_id >= 200")
    assert scored.where("(quality_score >= 0.7) = (quality = 1)").count() >= 196


def test_disguised_words_are_restored_and_scored(spark):
    # Invented texts; "blorgh" and "snarfle" play the part of insults.
    insults = ("blorgh", "snarfle")
    docs = documents(spark, {i: prose(i, 50) + (f" {insults[i % 2]} {prose(i + 5000, 5)}" if i % 5 < 2 else "") for i in range(400)})
    labels = docs.select("doc_id", (F.col("doc_id") % 5 < 2).cast("int").alias("toxic"))
    model = train_toxicity(docs, labels)
    tests = {1: "You Blorgh!", 2: "what a bl0rgh", 3: "b l o r g h", 4: "snaaaarfle", 5: "$narfl3", 6: "the 3rd of 2020 at 10am", 7: "a b c", 8: ""}
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents(spark, tests), model).collect()}
    assert {i for i, score in scores.items() if score >= 0.7} == {1, 2, 3, 4, 5}


def test_disguises_are_found_whatever_text_lies_before(spark):
    # Invented texts; the model is told which words are insults.
    common = "you are the people who came to see an idiot or an ass with blorgh snarfling in the rain "
    letters = letter_model(documents(spark, {i: common * 5 for i in range(20)}))
    model = ToxicityModel({"idiot": 6.0, "ass": 6.0, "blorgh": 6.0, "snarfl*": 6.0}, -3.0, letters)
    toxic = ["a$$", "you idio+", "1 d 1 0 t", "iidiott", "b l o r g h", "bl" + "o" * 200 + "rgh", "#you" * 20 + "bl0rgh" + "#see" * 20, "such a55", "$narfling", "sn4rfl", "an id1ot."]
    clean = ["455 people came", "as", "see you at 10", "a b c", "1 2 3 4", "class assume", "", None, "$5 + 4", "wow!!", "x" * 500]
    texts = [t for pair in zip(toxic, clean, strict=True) for t in pair]
    for before in (None, "ends in a letter", "b l o", "ends in 4", "a$"):
        rows = [(i * 2 + n, t) for i, text in enumerate(texts) for n, t in enumerate((before, text))]
        scores = {r.doc_id: r.toxicity for r in score_toxicity(documents(spark, rows).coalesce(1), model).collect()}
        assert [t for i, t in enumerate(texts) if scores[2 * i + 1] >= 0.7] == toxic


def test_restore_follows_the_language_model(spark):
    letters = letter_model(documents(spark, {i: "still lilt silly bottle " * 9 for i in range(9)}))
    assert [restore(w, letters) for w in ("st1ll", "$illy", "b0ttle", "siiiilly")] == ["still", "silly", "bottle", "silly"]
    assert np.allclose(np.exp(letters).sum(2), 1)


def test_empty_model_gives_even_odds(spark):
    model = ToxicityModel({}, 0.0, np.zeros((28, 28, 28)))
    assert [r.toxicity for r in score_toxicity(documents(spark, {1: "a text"}), model).collect()] == [0.5]
