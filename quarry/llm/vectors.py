"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes them equally long, after which the largest inner product is the
smallest distance. Each vector is filed under its nearest pivot, in a ring by its distance from it. A query
first searches its nearest ring; by the triangle inequality, only rings that can hold something closer than
what it found there are searched after that, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved

PIVOTS = 16
RINGS = 8  # per pivot, equally wide
BLOCK = 4096  # vectors or queries that meet in one task at a time
SCALE = 256


def scaled(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id`` and ``v``: components times 256 rounded down; vectors NULL or with NULL or non-finite components are left out.

    Columns named in ``keep`` stay as they are.
    """
    x = F.col(column)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return (vectors.where(x.isNotNull()).where(usable)
            .select(F.col(key).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("v"), *keep))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows as float64, exact for sums below 2^53; shorter vectors are filled up with zeros."""
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def _pivot_distances(v: np.ndarray, pivots: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Distances after every vector but a query is made ``longest`` (squared length) long by one more component."""
    squared = (v * v).sum(1)[:, None]
    p = (pivots * pivots).sum(1)[None, :]
    rest = 0 if query else 2 * np.sqrt(np.maximum(longest - squared, 0) * np.maximum(longest - p, 0))
    return np.sqrt(np.maximum((squared if query else longest) + longest - 2 * v @ pivots.T - rest, 0))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` largest inner products of each query.

    Both tables hold ``id`` and ``v`` (whole numbers). A query's own id is no candidate of it. Ties go to the
    smaller id; with fewer candidates all are returned.
    """
    spark = vectors.sparkSession
    facts = vectors.agg(F.max(F.size("v")).alias("width"), F.max(F.aggregate("v", F.lit(0).cast("long"), lambda s, c: s + c * c)).alias("longest")).first()
    width = max(facts["width"] or 0, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    longest = float(facts["longest"] or 0)
    sample = vectors.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(PIVOTS).toPandas()
    pivots = _matrix(sample["v"], width) if len(sample) else np.zeros((1, width))
    step = 2 * math.sqrt(longest) / RINGS or 1.0

    def file(batches):
        for rows in batches:
            far = _pivot_distances(_matrix(rows["v"], width), pivots, longest, query=False)
            pivot = far.argmin(1)
            near = far[np.arange(len(rows)), pivot]
            yield rows.assign(ring=pivot * (RINGS + 1) + np.minimum(near / step, RINGS).astype(int), far=near)

    filed = saved(vectors.mapInPandas(file, "id long, v array<long>, ring int, far double"), "vectors")
    rings = filed.groupBy("ring").agg(F.min("far").alias("low"), F.max("far").alias("high"), F.count("*").alias("n")).orderBy("ring").toPandas()
    if not len(rings):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    at, blocks = rings["ring"].to_numpy(), -(-rings["n"].to_numpy() // BLOCK)
    query_blocks = max(1, -(-queries.count() // BLOCK))
    block_count = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(at, blocks) for x in pair]), F.col("ring"))
    candidates = (filed.withColumn("block", F.pmod(F.xxhash64("id"), block_count))
                  .withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select("ring", "block", "side", "id", "v"))

    def visits(found: bool):
        """Rings to search: the one of the nearest border at first, later all others that can hold a closer vector."""
        def run(batches):
            for rows in batches:
                far = _pivot_distances(_matrix(rows["v"], width), pivots, longest, query=True)[:, at // (RINGS + 1)]
                least = np.maximum(np.maximum(far - rings["high"].to_numpy(), rings["low"].to_numpy() - far), 0)
                nearest = least.argmin(1)[:, None] == np.arange(len(at))
                if found:
                    squared = np.array([float(np.dot(v, v)) for v in rows["v"].map(lambda v: np.asarray(v, float))])
                    reach = np.sqrt(np.maximum(squared + longest - 2 * rows["worst"].to_numpy(float), 0))
                    chosen = ~nearest & (np.isnan(reach)[:, None] | (least <= reach[:, None] * (1 + 1e-9) + 1e-6))
                else:
                    chosen = nearest
                row, ring = np.nonzero(chosen)
                yield pd.DataFrame({"id": rows["id"].to_numpy()[row], "v": rows["v"].to_numpy()[row], "ring": at[ring], "blocks": blocks[ring]})
        return run

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            own = own.sort_values("id")
            ids, table = own["id"].to_numpy(), _matrix(own["v"], width).T
            for start in range(0, len(asked), 256):
                part = asked.iloc[start:start + 256]
                scores = _matrix(part["v"], width) @ table
                for query, row in zip(part["id"].to_numpy(), scores):
                    row[ids == query] = -np.inf
                    if len(row) > k:
                        least = np.partition(row, -k)[-k]
                        keep = np.concatenate((np.flatnonzero(row > least), np.flatnonzero(row == least)[:k]))
                    else:
                        keep = np.arange(len(row))
                    keep = keep[np.isfinite(row[keep])]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[keep], "score": row[keep].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    def searched(asked: DataFrame, found: bool) -> DataFrame:
        visited = (asked.mapInPandas(visits(found), "id long, v array<long>, ring int, blocks int")
                   .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                   .withColumn("side", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).select("ring", "block", "side", "id", "v"))
        keys = ("ring", "block", "side")
        return (candidates.groupBy(*keys).cogroup(visited.groupBy(*keys))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    def best(found: DataFrame) -> DataFrame:
        """The k best of each query, by a sorted list of at most k of each block."""
        ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id")))
        return found.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("best"))

    near = saved(searched(queries, False), "nearest-ring")
    worst = best(near).select("query_id", F.when(F.size("best") == k, -F.element_at("best", -1)["less"]).alias("worst"))
    asked = queries.join(worst, queries["id"] == worst["query_id"], "left").select("id", "v", F.col("worst").cast("double"))
    return (best(near.unionByName(searched(asked, True))).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")))


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = scaled(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0))
