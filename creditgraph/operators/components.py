"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgraph.session import LoopState, staged


def first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """`node` and `root`: where each node moves, over two steps if its first neighbour moves as well."""

    def rank(end: str) -> Column:
        return F.struct((F.xxhash64(end, F.lit(turn)) if turn % 2 else F.lit(0)).alias("order"), F.col(end).alias("name"))

    first = edges.groupBy("a").agg(F.min(rank("b")).alias("best"))
    moves = first.select(F.col("a").alias("node"), F.least(F.col("best"), rank("a"))["name"].alias("root"))
    further = moves.select(F.col("node").alias("root"), F.col("root").alias("last")).where("root <> last")
    return moves.join(further, "root", "left").select("node", F.coalesce("last", "root").alias("root"))


def component_roots(edges: DataFrame) -> DataFrame:
    """`node` and `root` for every node of `edges` (columns `a`, `b`); a component has one root.

    In each turn every node moves to its first neighbour and the edges follow, so the graph
    shrinks until no edge is left.  "First" is by value at the start, which ends stars at once,
    and by a hash every other time, which also halves long chains.  A hub costs no more than its
    edges, since only minimums are gathered by node.
    """
    ends = edges.where("a <> b").select("a", "b")
    state, moves = LoopState("edges"), []
    rest = state.keep(ends.union(ends.select("b", "a")).distinct())
    while not rest.isEmpty():
        moves.append(staged(first_neighbours(rest, len(moves)), "moves"))
        to = moves[-1]
        half = rest.join(to, rest["a"] == to["node"]).select(F.col("root").alias("a"), "b").where("a <> b").distinct()
        moved = half.join(to, half["b"] == to["node"]).select("a", F.col("root").alias("b"))
        rest = state.keep(moved.where("a <> b").distinct())
    if not moves:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return staged(roots, "roots")
