"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import saved


def _simple(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``edges`` (``a``, ``b``) that has another neighbour.

    Each round merges every vertex into its smallest neighbour if that is smaller than itself, so at least
    half of the vertices go; the tables of merges are then followed from the last to the first.
    """
    merges = []
    edges = saved(_simple(edges), "edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merge = saved(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select("id", F.least("id", "to").alias("to")), "merges")
        merges.append(merge)
        for end in ("a", "b"):
            edges = edges.join(merge, edges[end] == merge["id"]).withColumn(end, F.col("to")).select("a", "b")
        edges = saved(_simple(edges), "edges")
    if not merges:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = merges[-1].withColumnRenamed("to", "component")
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("id").alias("to"), "component")
        found = merge.join(later, "to", "left").select("id", F.coalesce("component", "to").alias("component"))
    return found
