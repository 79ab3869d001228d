"""Connected components of an undirected graph given as an edge list.

Every round merges each node into one neighbour, the one with most edges,
and relabels the edges; those that now run within a merged node go. A star
collapses in one round, and random choice among equals shrinks paths and
grids by a constant factor, so few rounds are needed. No step collects a
node's neighbours: counts and minima combine before they are shuffled. Each
round's tables are written and read back, so lineage stays short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir


def _merges(edges: DataFrame, salt: int) -> DataFrame:
    """(node, into): the best of each node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    edge_counts = both.groupBy("v").agg(F.count(F.lit(1)).alias("n"))

    def rank(node: str) -> Column:
        return F.struct((-F.col("n")).alias("n"), F.xxhash64(node, F.lit(salt)).alias("h"), F.col(node).alias("node"))

    own = edge_counts.select(F.col("v").alias("node"), rank("v").alias("best"))
    others = both.join(edge_counts, "v").groupBy(F.col("u").alias("node")).agg(F.min(rank("v")).alias("best"))
    return own.unionByName(others).groupBy("node").agg(F.min("best")["node"].alias("into"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id it connects to.

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v`` in either
    direction, repeats allowed. Isolated nodes are their own component. Edges
    must run between listed nodes.
    """
    base = fresh_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    u, v = F.col("u").cast("long"), F.col("v").cast("long")
    left = saved(edges.select(F.least(u, v).alias("u"), F.greatest(u, v).alias("v")).where("u != v").distinct(), "edges0")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        i = len(rounds)
        merges = saved(_merges(left, i), f"merges{i}")
        rounds.append(merges)
        a = merges.select(F.col("node").alias("u"), F.col("into").alias("a"))
        b = merges.select(F.col("node").alias("v"), F.col("into").alias("b"))
        moved = left.join(a, "u").join(b, "v").where("a != b")
        left = saved(moved.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), f"edges{i + 1}")

    found = nodes.select(F.col("node").cast("long").alias("node"))
    if not rounds:
        return found.withColumn("component", F.col("node"))
    roots = rounds[-1].withColumnRenamed("into", "root")
    for merges in reversed(rounds[:-1]):
        later = roots.withColumnRenamed("node", "into")
        roots = merges.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    roots = saved(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(roots.join(smallest, "root").select("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
