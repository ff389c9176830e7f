"""The trie and its subtree totals against a trie of Python dictionaries. All conversations are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dumpling.llm.digests import digest_of_ids
from dumpling.llm.prefix_trie import prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, turnless=()):
    talks = defaultdict(list, {c: [] for c in turnless})
    for c, turn, role, text in turns:
        talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, leaves, saved, children = defaultdict(list), Counter(), Counter(), Counter()
    for c, talk in talks.items():
        talk = tuple(t[2:] for t in sorted(talk))
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    for node in members:
        children.update([node[:-1]] if node else [])
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    least = lambda node: min((c for c in members[node] if c is not None), default=None)
    return sorted(((len(n), least(n), least(n[:-1]) if n else None, len(m), children[n], leaves[n], saved[n]) for n, m in members.items()), key=repr)


def found(nodes):
    return sorted(map(tuple, nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()), key=repr)


def test_trie_equals_a_plain_one(spark):
    pick = random.Random(3)
    turns = [(c, t, "user", f"turn {pick.randint(0, 1 + t // 2)}") for c in range(40) for t in range(pick.randint(1, 7))]
    turns += [(50, t, "bot", "deep") for t in range(40)] + [(51, t, "bot", "deep") for t in range(0, 60, 2)]
    turns += [(60, None, None, None), (60, 1, "user", "é" * 9), (60, 1, "user", "é" * 9), (61, 1, "", ""), (61, 2, "user", "é" * 9), (None, 1, "user", "turn 0"), (62, 0, "x" * 100_000, "")]
    clashing = spark.createDataFrame(turns, SCHEMA).withColumns({c: F.lit(1) for c in ("depth", "node", "parent", "chars")})
    nodes, ends = prefix_trie(clashing, spark.createDataFrame([(70,), (71,), (70,), (1,), (None,)], "conv_id long"))
    assert found(nodes) == plain_trie(turns, [70, 71])
    assert ends.count() == len({t[0] for t in turns} | {70, 71})


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []


def test_sums_of_a_long_chain_with_branches_take_few_rounds(spark, monkeypatch):
    from dumpling.llm import prefix_trie as trie

    written = []
    monkeypatch.setattr(trie, "stored", lambda df, purpose, store=trie.stored: (written.append(purpose), store(df, purpose))[1])
    parent = {i: i - 1 if i else None for i in range(200)} | {1000 + i: i for i in range(0, 200, 50)}
    depth = {i: i % 1000 + i // 1000 for i in parent}
    nodes = spark.createDataFrame([(i, p, depth[i], 1) for i, p in parent.items()], "node long, parent long, depth long, size long")
    below = {i: 200 - i + sum(b % 1000 >= i for b in parent if b >= 1000) if i < 1000 else 1 for i in parent}
    assert {r.node: r.size for r in subtree_sums(nodes, ["size"]).collect()} == below
    assert written.count("trie-taken-out") < 20


def test_digests_equal_one_over_all_ids(spark):
    groups = {"a": [*range(5000, 0, -1), 5, -7], "b": [10, 9], "": [4096, 4095]}
    rows = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids] + [("a", None), ("none", None)], "g string, id long")
    digests = {r.name: r.sha256 for r in digest_of_ids(rows, F.col("g"), "id").collect()}
    assert digests == {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in groups.items()}
