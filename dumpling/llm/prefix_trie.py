"""The prefix trie of conversations, with a total for every subtree.

Conversations that begin with the same turns share the nodes of those turns. Subtree
totals come from parallel tree contraction: each round rakes all leaves, which hand
their totals to their parents, and then compresses chains of nodes with a single child
by taking out some that don't touch. The number of rounds therefore grows with the
logarithm of the tree's size, not with its depth. Afterwards the nodes taken out of
chains are put back, last round first, and each gets its total from its child's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.storage import stored



def _root() -> Column:
    """The name of the root, which no turn leads to."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, node (names all turns up to this one), parent, chars, and whether it is the last.

    A node's name combines 128-bit hashes of role, text and place of its turns, so equal
    beginnings have equal names in all conversations.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"))
    rows = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "turns": F.count("*").over(Window.partitionBy("conv_id"))})
    rows = rows.withColumns({"a": F.xxhash64("depth", "role", "text"), "b": F.xxhash64(F.lit("b"), "text", "role", "depth")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"all_a": F.bit_xor("a").over(so_far), "all_b": F.bit_xor("b").over(so_far)})
    node = F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b")).alias("node")
    parent = F.struct(F.col("all_a").bitwiseXOR(F.col("a")).alias("a"), F.col("all_b").bitwiseXOR(F.col("b")).alias("b"))
    return rows.select("conv_id", "depth", node, F.when(F.col("depth") == 1, _root()).otherwise(parent).alias("parent"), F.length("text").cast("long").alias("chars"), (F.col("depth") == F.col("turns")).alias("last"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, the node included.

    ``nodes`` has node, parent (null at a root), depth and the values; every parent is a node too.
    Returns node and the sums under the names of the values.
    """
    later = [f"{v}_later" for v in values]  # what a node owes its parent besides its own total, for nodes taken out between them
    sums = values + later
    plus = lambda name, other: F.col(name) + F.coalesce(F.col(other), F.lit(0))
    bits = int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    live = nodes.select("node", "parent", "depth", *values, *[F.lit(0).cast("long").alias(n) for n in later])
    finished, taken_out = [], []
    while True:
        live = stored(live, "trie")
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child"))
        live = stored(live.join(children, "node", "left"), "trie")
        if live.isEmpty():
            break
        leaves, inner = live.where("children is null"), live.where("children is not null")
        finished.append(leaves.select("node", *values))

        # Of a chain's nodes, those go that show heads while their child shows tails or ends the chain. Every other
        # node of a chain shows heads by its depth; chains that only form later are left to chance.
        step = len(taken_out)
        coin = F.shiftright("depth", step) if step < bits else F.xxhash64("node", F.lit(step))
        heads = (F.col("children") == 1) & F.col("parent").isNotNull() & (coin.bitwiseAND(F.lit(1)) == 1)
        below = inner.where(~heads).select(F.col("node").alias("child"), *[F.col(n).alias(f"{n}_below") for n in later])
        out = inner.where(heads).join(below, "child")
        taken_out.append(stored(out.select("node", "child", "parent", *sums, *[f"{n}_below" for n in later]), "trie-taken-out"))

        nothing = F.lit(None).cast("long")
        raked = leaves.select(F.col("parent").alias("node"), "parent", *[(F.col(v) + F.col(n)).alias(v) for v, n in zip(values, later, strict=True)], *[nothing.alias(n) for n in later], F.lit("raked").alias("what"))
        moved = taken_out[-1].select(F.col("child").alias("node"), "parent", *[nothing.alias(v) for v in values], *[(F.col(v) + F.col(n)).alias(n) for v, n in zip(values, later, strict=True)], F.lit("moved").alias("what"))
        gone = taken_out[-1].select("node", "parent", *[nothing.alias(n) for n in sums], F.lit("gone").alias("what"))
        changes = raked.union(moved).union(gone).groupBy("node").agg(
            *[F.sum(n).alias(f"{n}_more") for n in sums], F.max(F.when(F.col("what") == "moved", F.col("parent"))).alias("new_parent"), F.max(F.col("what") == "gone").alias("gone")
        )
        live = inner.join(changes, "node", "left").where("gone is not true")
        live = live.select("node", F.coalesce("new_parent", "parent").alias("parent"), "depth", *[plus(n, f"{n}_more").alias(n) for n in sums])

    for out in reversed(taken_out):
        below = reduce(DataFrame.union, finished).select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
        if not out.isEmpty():
            finished.append(stored(out.join(below, "child").select("node", *[(F.col(v) + F.col(f"{v}_below") + F.col(f"{v}_later_below")).alias(v) for v in values]), "trie-totals"))
    return reduce(DataFrame.union, finished) if finished else nodes.select("node", *values)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text, and is ordered by turn (null first, equal
    ones by role and text); a null role or text counts as empty, and repeated rows are
    turns of their own. A null conv_id names one conversation, too. ``conversations`` lists
    further conv_ids, for conversations that have no turns.

    Nodes: node, depth (0 at the root, which has no text), parent, conv_id (the smallest of the
    conversations that begin so), parent_conv_id, n_convs, n_children, chars (of the last
    text), n_leaves (childless nodes in the subtree) and saved_tokens (characters that needn't be
    read twice in the subtree: chars for each conversation of a node but the first).
    Ends: conv_id, node. Without conversations both are empty.
    """
    prefixes = stored(conversation_prefixes(turns), "conversation-prefixes")
    ends = prefixes.where("last").select("conv_id", "node")
    every = ends.select("conv_id")
    if conversations is not None:
        turnless = conversations.select("conv_id").distinct().join(every.select(F.col("conv_id").alias("known")), F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
        ends = ends.union(turnless.select("conv_id", _root()))
        every = ends.select("conv_id")
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(_root().alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = prefixes.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    nodes = stored(root.unionByName(nodes), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(subtree_sums(own, ["n_leaves", "saved_tokens"]), "node").join(parents, "parent", "left")
    return found.select("node", "depth", "parent", "conv_id", "parent_conv_id", "n_convs", "n_children", "chars", "n_leaves", "saved_tokens"), ends
