"""Prefix trie of conversations: which openings they share, and what reusing them saves.

The trie is built by halves. A sequence of turns is cut at half its depth; the prefix above the
cut gets a name, and below each name stands a forest of the remaining halves. Upper trie and
lower forests are built in the same way, all at once, and joined by putting the name of the cut
before the names below it. So a sequence of n turns takes log2(n) steps, not n.

Totals then go upwards: every node belongs to the smallest conversation through it, each
conversation sums up its own nodes from its end, and a node receives these sums from all
conversations that pass through it. That counts every node of its subtree exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import stored
from tablewright.operators.ordering import ordered_positions

#: Turns held in one row, a power of two; longer conversations span several rows.
BLOCK = 1024
ROOT = b""


def _digest(*parts: Column) -> Column:
    """Sixteen bytes that stand for the joined parts."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _named_within(turns: Column, block: int) -> Column:
    """Names of all prefixes of an array of turn digests, joined by halves of 1, 2, 4 ... turns."""
    halves = F.filter(F.array(*[F.lit(1 << k) for k in range(block.bit_length() - 1)]), lambda half: half < F.size(turns))

    def join(names: Column, half: Column) -> Column:
        cut = lambda i: F.get(names, i.bitwiseOR(2 * half - 1) - half)
        return F.transform(names, lambda name, i: F.when(i.bitwiseAND(half) != 0, _digest(cut(i), name)).otherwise(name))

    return F.aggregate(halves, turns, join)


def _prefix_blocks(turns: DataFrame, block: int) -> DataFrame:
    """Conversations as rows of up to ``block`` turns: conv, block, n_turns, names, sizes, above.

    ``names`` holds the name of the prefix that ends with each turn, ``above`` that of the prefix before the row.
    """
    rows = (turns.groupBy("conv", F.floor((F.col("position") - 1) / block).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest", "size"))).alias("t"), F.max("n_turns").alias("n_turns")))
    rows = rows.select("conv", "block", "n_turns", _named_within(F.col("t.digest"), block).alias("names"), F.col("t.size").alias("sizes"))
    rows = stored(rows, "prefix-blocks")
    last = rows.agg(F.max("block")).first()[0] or 0
    half = 1
    while half <= last:
        place = F.col("block") % (2 * half)
        cuts = rows.where(place == half - 1).select("conv", F.floor(F.col("block") / (2 * half)).alias("pair"),
                                                    F.element_at("names", -1).alias("cut"))
        below = rows.withColumn("pair", F.floor(F.col("block") / (2 * half))).join(cuts, ["conv", "pair"], "left")
        names = F.when(place >= half, F.transform("names", lambda name: _digest(F.col("cut"), name))).otherwise(F.col("names"))
        rows = stored(below.select("conv", "block", "n_turns", names.alias("names"), "sizes"), "prefix-blocks")
        half *= 2
    if not last:
        return rows.withColumn("above", F.lit(ROOT))
    above = rows.select("conv", (F.col("block") + 1).alias("block"), F.element_at("names", -1).alias("above"))
    return rows.join(above, ["conv", "block"], "left").withColumn("above", F.coalesce("above", F.lit(ROOT)))


def _paths(blocks: DataFrame, conversations: DataFrame, block: int) -> DataFrame:
    """One row per conversation and depth, the root included: conv, depth, name, parent, size, ends."""
    nodes = F.transform("names", lambda name, i: F.struct(
        (F.col("block") * block + i + 1).alias("depth"), name.alias("name"),
        F.when(i == 0, F.col("above")).otherwise(F.get("names", i - 1)).alias("parent"), F.get("sizes", i).alias("size")))
    below = blocks.select("conv", "n_turns", F.inline(nodes)).withColumn("ends", F.col("depth") == F.col("n_turns")).drop("n_turns")
    turnless = conversations.join(blocks.where("block = 0").select("conv", F.lit(False).alias("ends")), "conv", "left")
    top = turnless.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"),
                          F.lit(0).cast("long").alias("size"), F.coalesce("ends", F.lit(True)).alias("ends"))
    return below.select(*top.columns).union(top)


def _with_subtree_totals(paths: DataFrame, block: int) -> DataFrame:
    """Per node: conv_id, n_convs, parent, n_children, n_leaves and saved, by name and depth."""
    node = ["name", "depth"]
    owned = paths.groupBy(*node).agg(F.min("conv").alias("conv"), ((F.count("*") - 1) * F.max("size")).alias("saved"),
                                     F.bool_and("ends").cast("long").alias("leaves"))
    in_block = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / block).alias("block")
    none = F.lit(0).cast("long")
    own = owned.select("conv", in_block, "depth", "saved", "leaves", none.alias("born"))
    births = owned.where("depth > 0").withColumn("depth", F.col("depth") - 1).select(
        "conv", in_block, "depth", none.alias("saved"), none.alias("leaves"), F.lit(1).cast("long").alias("born"))
    # What later blocks of a long conversation own counts for all of its earlier ones.
    full = paths.where(F.col("depth") % block == 0).where("depth > 0").select("conv", in_block, none.alias("saved"), none.alias("leaves"))
    blocks = own.where("block > 0").select("conv", "block", "saved", "leaves").union(full).groupBy("conv", "block").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    later = Window.partitionBy("conv").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv", "block", ((F.col("block") + 1) * block + 1).alias("depth"), F.sum("saved").over(later).alias("saved"),
                            F.sum("leaves").over(later).alias("leaves"), none.alias("born")).where("saved IS NOT NULL")
    marks = own.union(births).union(carried).select("*", F.lit(None).cast("binary").alias("name"), F.lit(None).cast("binary").alias("parent"))
    rows = paths.select("conv", in_block, "depth", none.alias("saved"), none.alias("leaves"), none.alias("born"), "name", "parent").union(marks)
    line = Window.partitionBy("conv", "block").orderBy(F.desc("depth"))
    onwards, here = line.rangeBetween(Window.unboundedPreceding, 0), line.rangeBetween(0, 0)
    summed = rows.select("conv", "depth", "name", "parent", F.sum("saved").over(onwards).alias("saved"),
                         F.sum("leaves").over(onwards).alias("leaves"), F.sum("born").over(here).alias("born"))
    return summed.where("name IS NOT NULL").groupBy(*node).agg(
        F.min("conv").alias("conv_id"), F.max("parent").alias("parent"), F.count("*").alias("n_convs"), F.sum("born").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Trie of all sequences of (role, text) with which conversations begin; returns (nodes, ends).

    A node stands for one distinct sequence of its first ``depth`` turns, the root for none. ``nodes`` holds
    node (16 bytes), depth, conv_id (smallest conversation that begins so), parent_conv_id (that of the
    parent; NULL for the root), n_convs, n_children, n_leaves (childless nodes in the subtree) and
    saved_tokens: bytes of text that need no second reading if each node of the subtree is read once.
    ``ends`` maps every conversation (conv_id) to the node of its last turn.

    Turns are ordered by ``turn_col``, NULL first, ties by content; repeated rows are repeated turns. NULL roles and
    texts are empty. Rows without a conversation id are ignored. ``conversations`` may list ids beyond those in
    ``turns``; those without turns end at the root. Other columns are ignored; empty tables give no nodes.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("size"),
        _digest(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary")).alias("digest"))
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long")))
    placed = ordered_positions(stored(rows, "turns"), ["turn", "digest"], partition_by=["conv"], with_group_size=True)
    blocks = _prefix_blocks(placed.withColumnRenamed("group_size", "n_turns"), block)
    paths = stored(_paths(blocks, ids.distinct(), block), "prefix-paths")
    nodes = stored(_with_subtree_totals(paths, block), "prefix-nodes")
    parents = nodes.select(F.col("name").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["parent", "depth"], "left")
    return (found.select(F.col("name").alias("node"), "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
            paths.where("ends").select(F.col("conv").alias("conv_id"), F.col("name").alias("node"), "depth"))
