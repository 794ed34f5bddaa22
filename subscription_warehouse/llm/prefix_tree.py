"""Tree of the beginnings that conversations share.

Equal conversations are collapsed into one weighted sequence first, so a
conversation that occurs a million times costs as much as one. Sequences that
are the beginning of others are told apart from the leaves by an anti join.
Every node is then a weighted sum over the sequences that pass through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.llm.turns import group_digests, numbered_turns
from subscription_warehouse.operators import running_totals
from subscription_warehouse.session import ensure_checkpoint_dir


def _node(depth: Column, first: Column, second: Column) -> Column:
    """Name of the node that a beginning leads to: its length and two sums over hashes of its turns."""
    return F.concat_ws("/", depth, first, second)


def _beginnings(turns: DataFrame, **options) -> DataFrame:
    """(conv_id, depth, node, parent, size): the node after each turn, and the code points of that turn's text."""
    said = [F.col("position"), F.col("role"), F.col("text")]
    # The hashes cover the position, so their sums depend on the order of the turns.
    hashed = numbered_turns(turns, **options).select(
        "conv_id", "position", F.char_length("text").cast("long").alias("size"),
        *[F.xxhash64(F.lit(seed), *said).cast("decimal(38,0)").alias(name) for seed, name in ((1, "a"), (2, "b"))])
    summed = running_totals(hashed, "conv_id", "position",
                            {"first": ("sum", F.col("a")), "second": ("sum", F.col("b"))}, peers=True, **options)
    return summed.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "size",
        _node(F.col("position") + 1, F.col("first"), F.col("second")).alias("node"),
        _node(F.col("position"), F.col("first") - F.col("a"), F.col("second") - F.col("b")).alias("parent"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, **options) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id) that have no
    turns; they end at the root. Returns conv_id (the smallest one with that
    beginning), depth (turns in it), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (nodes without children below or at it),
    saved_tokens (code points that need not be read again if each beginning
    is read once: below and at the node, all texts but the first copy) and
    ends_sha256, the digest of the comma-joined ids of the conversations that end there.

    See ``numbered_turns`` for nulls and ties. No conversation gives no row.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    root = _node(F.lit(0), F.lit(0), F.lit(0))
    steps = _beginnings(turns, **options).checkpoint()
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", root.alias("node")))
    ends = ends.checkpoint()

    # One weighted sequence for each group of equal conversations, read from the smallest of them.
    sequences = ends.groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))
    continued = steps.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = (sequences.join(leaves, "conv_id", "left")
                 .select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")).checkpoint())
    begun = steps.select("conv_id", "depth", "size", "node", "parent").unionByName(ends.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), root.alias("node"),
        F.lit(None).cast("string").alias("parent")))
    paths = begun.join(sequences, "conv_id").checkpoint()

    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("first_conv"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.max("size").alias("size")).checkpoint()
    # What a node saves is counted on the path of its first conversation, then summed from each path's end upwards.
    saving = F.when(F.col("conv_id") == F.col("first_conv"), (F.col("n_convs") - 1) * F.col("size")).otherwise(0)
    spared = (paths.select("conv_id", "depth", "node")
              .join(nodes.select("node", "first_conv", "n_convs", "size"), "node")
              .select("conv_id", "node", (-F.col("depth")).alias("height"), saving.alias("saving")))
    saved = (running_totals(spared, "conv_id", "height", {"below": ("sum", F.col("saving"))}, peers=True, **options)
             .groupBy("node").agg(F.sum("below").alias("saved_tokens")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first_conv").alias("parent_conv_id"))
    digests = group_digests(ends.withColumn("ends", F.col("conv_id").cast("string")), "node", ["conv_id"], ["ends"], ",")
    return (nodes.join(saved, "node").join(children, "node", "left").join(parents, "parent", "left")
            .join(digests, "node", "left")
            .select(F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("n_leaves").cast("long").alias("n_leaves"), F.col("saved_tokens").cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
