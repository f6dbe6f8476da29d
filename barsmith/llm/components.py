"""Connected components of a large graph, by contracting it round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.workspace import shared_dir, stored

#: A key with more than one in this many rows is frequent. So there are fewer frequent keys than this.
FREQUENT = 1_000
#: Any task can take this many rows of one key, so smaller tables are joined plainly.
FEW_ROWS = 100_000


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key``.

    Rows with a frequent key stay where they are and get its entry by broadcast, which
    holds under ``FREQUENT`` entries. All others are shuffled by the key, so none fills a task.
    Both inputs are read more than once and should be stored or checkpointed.
    """
    total = rows.count()
    if total <= FEW_ROWS:
        return rows.join(table, key, how)
    frequent = rows.groupBy(key).count().where(F.col("count") * FREQUENT > total).select(key)
    common = rows.join(F.broadcast(frequent.join(table, key, how)), key)
    return common.unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(table, key, how))


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: (node, root), from edges (a, b).

    Each round puts the nodes in a new pseudo-random order, points every node at the first
    among itself and its neighbours, follows these pointers twice, and merges nodes with
    what they point at. In expectation a fixed share of the nodes goes in every round, in long
    chains too, so the rounds grow with the logarithm of the largest component. Only
    nodes and edges of the shrinking graph are shuffled, and each round is checkpointed in
    the shared folder, so a lost executor costs one round at most. No edges give no rows.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    graph = both.where("a <> b").distinct().checkpoint()
    members, turn = None, 0
    while not graph.isEmpty():
        turn += 1
        order = {c: F.xxhash64(c, F.lit(turn)) for c in "ab"}
        first = graph.groupBy("a").agg(F.min_by("b", order["b"]).alias("b"))
        near = first.select(F.col("a").alias("node"), F.when(order["b"] < order["a"], F.col("b")).otherwise(F.col("a")).alias("up")).checkpoint()
        step = look_up(near, near.select(F.col("node").alias("up"), F.col("up").alias("root")), "up").select("node", "root").checkpoint()
        if members is None:
            members = step
        else:
            # Nodes whose component was complete before this round keep their root.
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            members = look_up(members, moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        graph = look_up(graph, step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a").select("ra", "b").distinct().checkpoint()
        graph = look_up(graph, step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        # Every join multiplies Spark's size estimates. Files have a size of their own, so the next round starts from that.
        graph = stored(graph.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct())
    if members is None:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    smallest = members.groupBy("root").agg(F.min("node").alias("smallest")).checkpoint()
    return look_up(members, smallest, "root").select("node", F.col("smallest").alias("root"))
