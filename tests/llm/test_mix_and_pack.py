"""Mixing, personal data, packing and the pipeline: exact counts, a plain search and a round trip."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dumpling.llm.mixing import mix_sources, mixed_documents
from dumpling.llm.packing import choose_cuts, default_ranks, pack_documents
from dumpling.llm.personal_data import find_personal_data

from .rows import SCHEMA, documents, prose


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 1 + i % 90), "en", ("a", "b", "c", None)[i % 4 if i % 3 else 0], 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert r.size == len(r.row.text.split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    # a, b, c and null weigh 5, 2, 1 and 5; what is full passes the rest on.
    free = {s for s in sizes if targets[s] < 2 * sizes[s] - 1e-6}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert len({round(targets[s] / weights[s], 3) for s in free}) == 1
    assert all(abs(taken[s] - targets[s]) <= 0.03 * targets[s] + 90 for s in sizes)
    assert mixed_documents(docs).count() == sum(r.copies for r in mix)


# The same rules, written plainly.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                yield m.start(), kind, m.end()


def test_strict_spans_equal_a_plain_search(spark):
    pick = random.Random(3)
    pieces = ["a@b.c", "x@y", "@", ".", " ", "-", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0187", "+", "7", "00", "é", "a.b@c-d.e.f", "\n", "012.", "(", ")"]  # invented
    texts = {i: "".join(pick.choices(pieces, k=pick.randint(1, 14))) for i in range(1500)}
    for r in find_personal_data(documents(spark, texts)).collect():
        order = {kind: i for i, kind in enumerate(PLAIN)}
        assert [(s.start, s.kind, s.end) for s in r.spans if s.certain] == sorted(plain_search(r.text), key=lambda s: (s[0], order[s[1]])), r.text


def test_redaction_leaves_other_text_and_columns_alone(spark):
    docs = documents(spark, {1: "Mail jane@example.org or call +1 212 555 0187 now", 2: "nothing here", 3: None})  # invented
    found = find_personal_data(docs, redact=True).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["Mail [EMAIL] or call [PHONE] now", "nothing here", None]
    assert found[0].n_chars == len(found[0].text)


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = {i: prose(i, 5 + 37 * i) for i in range(60)} | {100: None, 101: "", 102: "é漢 \n\n  x", 103: "a <|endoftext|> b"}
    texts |= {104: " " * 1_000_000 + "a", 105: "x" + "\n" * 12_345 + " y " + " \t" * 9000}
    pieces = pack_documents(documents(spark, texts).repartition(3), default_ranks()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, of = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        of[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    for i, text in texts.items():
        ids = [x for _, part, _ in sorted(of[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {n for *_, n in of[i]} == {len(ids)}
    used = padded = 0
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        length = sum(n for _, n in parts)
        assert length <= 1024
        used, padded = used + length, padded + (length if length & (length - 1) == 0 else 1024)
    assert padded < 1.05 * used


def test_sentences_are_cut_only_where_they_must_be(spark):
    texts = {i: prose(i, 900) for i in range(40)} | {100: "word " * 3000}  # the last is one sentence of several sequences
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    inside = Counter()
    for p in pack_documents(documents(spark, texts).coalesce(1), default_ranks()).collect():
        ids = np.frombuffer(p.ids, "<u4")
        if ids[-1] and p.start + p.length < p.doc_tokens and not tokenizer.decode([int(ids[-1])]).rstrip().endswith((".", "!", "?")):
            inside[p.doc_id] += 1
    assert inside.pop(100) >= 2
    assert inside.total() <= 10  # what remains at the end fills sequences of powers of two


def test_cuts_cost_no_more_than_any_other_choice():
    def cheapest(places, costs, length):
        best = {0: 0}
        for place, cost in zip(places, costs, strict=True):
            best[place] = min(v + length - (place - p) + cost for p, v in best.items() if place - length <= p < place)
        return best[places[-1]]

    pick = random.Random(8)
    for _ in range(200):
        places = np.cumsum([pick.randint(1, 6) for _ in range(30)]).tolist()
        costs = [pick.choice([0, 2, 8]) for _ in places[:-1]] + [0]
        cuts = choose_cuts(places, costs, 10)
        price = dict(zip(places, costs, strict=True))
        assert sum(10 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts, strict=False)) == cheapest(places, costs, 10)


def test_pipeline_keeps_columns_with_any_name(spark, tmp_folder):
    import corpus_pipeline

    docs = documents(spark, {i: prose(i, 60) for i in range(60)} | {70: "call +1 212 555 0187 " + prose(5, 90), 71: " " * 400_000 + prose(6, 60)})  # invented
    own = {"language": "own", "spans": "own", "rest": "own", "a.b": "own", "class_id": "own"}
    docs = docs.withColumns({name: F.lit(value) for name, value in own.items()})
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tmp_folder)
        if name != "pack":
            assert docs.columns == before.columns
            assert docs.select(*[F.col(f"`{c}`") for c in own]).distinct().collect() == [tuple(own.values())]
    assert docs.count() > 0


def test_pipeline_keeps_clean_documents(spark, tmp_folder):
    import corpus_pipeline

    texts = {i: prose(i, 60) for i in range(80)}
    texts |= {200: texts[3], 201: texts[4] + " more", 202: "1234", 203: None, 204: "mail me at jane@example.org " + prose(7000, 60)}  # invented
    documents(spark, texts).write.parquet(f"{tmp_folder}/documents.parquet")
    out = corpus_pipeline.run(spark, tmp_folder)
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert kept <= {*range(80), 204} and len(kept) > 40
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, stage(spark, docs, tmp_folder)
        assert docs.columns == before.columns
    assert {r.doc_id for r in docs.collect()} == {*range(80), 204}
    assert docs.where(F.col("text").contains("jane@")).count() == 0
