"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir


def _priority(node: Column, turn: int) -> Column:
    """Order in which nodes absorb others: by name at first, then by a new hash each round."""
    return node if turn == 0 else F.xxhash64(F.lit(turn), node)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    Returns (node, component) for the nodes that occur in ``edges``; edges
    with a null end are ignored and a self loop makes a component of one.

    The graph is contracted round by round: each node joins the neighbour that
    comes first in the round's order (or stays), edges are rewritten to the
    joined nodes, and duplicates and loops vanish. Random orders remove a
    constant share of the nodes per round whatever the shape of the graph, and
    a first round in natural order settles stars at once. The end nodes are
    then traced back through the rounds. Minima are combined before each
    shuffle and a node with very many edges meets a single row in each join,
    so adaptive execution can split its edges over several tasks. Each round
    is checkpointed to the session's shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Edges may be costly to find and are used three times.
    named = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
             .checkpoint())
    nodes = named.select("a").union(named.select("b")).distinct()
    graph = (named.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    moves: list[DataFrame] = []
    while not graph.isEmpty():
        turn = len(moves)
        if turn == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        both = graph.union(graph.select("b", "a"))
        move = (both.groupBy("a").agg(F.min(F.struct(_priority(F.col("b"), turn).alias("p"), "b")).alias("first"))
                .select(F.col("a").alias("from"),
                        F.when(F.col("first.p") < _priority(F.col("a"), turn), F.col("first.b"))
                        .otherwise(F.col("a")).alias("to"))
                .checkpoint())
        moves.append(move)
        graph = (graph.join(move.select(F.col("from").alias("a"), F.col("to").alias("c")), "a")
                 .join(move.select(F.col("from").alias("b"), F.col("to").alias("d")), "b")
                 .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                 .distinct().checkpoint())
    ends = None
    for move in reversed(moves):
        if ends is not None:
            move = (move.join(ends.select(F.col("from").alias("to"), F.col("to").alias("end")), "to", "left")
                    .select("from", F.coalesce("end", "to").alias("to")))
        ends = move
    if ends is None:
        return nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    ends = ends.checkpoint()
    smallest = ends.groupBy("to").agg(F.min("from").alias("component"))
    labels = ends.join(smallest, "to").select("from", "component")
    return (nodes.join(labels, F.col("a") == F.col("from"), "left")
            .select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component")))


def star_edges(pairs: DataFrame, node: str, via: str) -> DataFrame:
    """Edges (src, dst) that link all nodes sharing a ``via`` value to the smallest of them.

    Nodes that share nothing get no edge, and a value shared by n nodes gives
    n - 1 edges, never all pairs.
    """
    shared = (pairs.where(F.col(node).isNotNull() & F.col(via).isNotNull())
              .select(F.col(node).alias("src"), F.col(via).alias("via")).distinct())
    centres = shared.groupBy("via").agg(F.min("src").alias("dst"), F.max("src").alias("last")).where("dst < last")
    return shared.join(centres.select("via", "dst"), "via").where("src <> dst").select("src", "dst")
