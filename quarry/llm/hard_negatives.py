"""Hard negatives for contrastive training, found through zone maps over Hilbert-ordered blocks.

Vectors are written as Parquet in blocks that follow a Hilbert curve within each label, so neighbours in space
mostly share a block. A zone map keeps the least and largest value of every dimension for each block. Interval
arithmetic on it bounds the scores that a block can hold for an anchor, and a block is read for an anchor only
if these bounds meet one of the anchor's score windows. The bounds are safe, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import saved

BLOCKS = 64  # at most, so that an anchor visits few places; larger tables get larger blocks
BLOCK_ROWS = 1024  # small tables get fewer blocks
TILE = 4096  # anchors that meet a part of a block at a time
PART_ROWS = 16384  # rows of a block that are in memory at a time
ANCHORS_AT_ONCE = 64  # anchors whose blocks are chosen, or scores worked out, in one go
CURVE_DIMENSIONS, CURVE_BITS = 8, 7  # the curve runs through the dimensions that vary most

_WINDOWS = "anchor long, label int, v array<long>, window array<long>, low array<double>, high array<double>"


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole numbers below 2**bits (at most 63 bits in all)."""
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of each cube, from the largest down
        bit, lower = 1 << level, (1 << level) - 1
        for i in range(dimensions):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(turned, lower, swap)
            x[i] ^= swap
    for i in range(1, dimensions):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def _in_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors as Parquet, one file for each ``block`` of neighbours with one label, and their width."""
    once = vectors.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")
    rows = saved(once, "labelled-vectors")
    spread = (rows.select(F.posexplode("v").alias("at", "x")).groupBy("at")
              .agg(F.variance("x").alias("variance"), F.min("x").alias("low"), F.max("x").alias("high")).toPandas())
    width = len(spread)
    curve = spread.sort_values(["variance", "at"], ascending=[False, True]).head(CURVE_DIMENSIONS)
    at, low = curve["at"].to_numpy(int), curve["low"].to_numpy(float)
    step = np.maximum(curve["high"].to_numpy(float) - low, 1) / ((1 << CURVE_BITS) - 1)

    def place(batches):
        for batch in batches:
            cells = np.clip((_matrix(batch["v"], width)[:, at] - low) / step, 0, (1 << CURVE_BITS) - 1)
            yield batch.assign(curve=hilbert_index(cells, CURVE_BITS) if len(at) else 0)

    blocks = min(BLOCKS, max(1, -(-rows.count() // BLOCK_ROWS)))
    ordered = (rows.mapInPandas(place, "id long, label int, v array<long>, curve long")
               .repartitionByRange(blocks, "label", "curve", "id").sortWithinPartitions("label", "curve", "id"))
    return saved(ordered.withColumn("block", F.spark_partition_id()), "vector-blocks"), width


class Zones(NamedTuple):
    """By block: its number, parts, first and last label, and the least and largest value of every dimension."""

    blocks: np.ndarray
    parts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray


def places(anchors: pd.DataFrame, zones: Zones, same_label: bool, first_block_only: bool = False) -> Iterator[pd.DataFrame]:
    """The anchors once for each block that may hold a score they want, a few anchors at a time, since each may need every block."""
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        asked = anchors.iloc[start:start + ANCHORS_AT_ONCE]
        v, label = _matrix(asked["v"], zones.low.shape[1]), asked["label"].to_numpy()[:, None]
        up, down = np.maximum(v, 0), np.minimum(v, 0)
        most, least = up @ zones.high.T + down @ zones.low.T, up @ zones.low.T + down @ zones.high.T
        fits = (zones.first <= label) & (label <= zones.last) if same_label else (zones.first != label) | (zones.last != label)
        fits &= np.array([((m >= np.reshape(lows, (-1, 1))) & (n <= np.reshape(highs, (-1, 1)))).any(0)
                          for m, n, lows, highs in zip(most, least, asked["low"], asked["high"])])
        if first_block_only:
            fits &= np.arange(len(zones.blocks)) == np.where(fits, most, -np.inf).argmax(1)[:, None]
        row, block = np.nonzero(fits)
        yield asked.iloc[row].assign(block=zones.blocks[block], parts=zones.parts[block])


class BlockIndex:
    """Vectors in Hilbert-ordered blocks with their zone map."""

    def __init__(self, vectors: DataFrame):
        self.rows, self.width = _in_blocks(vectors)
        edges = (self.rows.select("block", F.posexplode("v").alias("at", "x")).groupBy("block", "at")
                 .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")).toPandas())
        labels = self.rows.groupBy("block").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.count("*").alias("n")).orderBy("block").toPandas()
        self.blocks, self.first, self.last = (labels[c].to_numpy() for c in ("block", "first", "last"))
        self.parts = -(-labels["n"].to_numpy() // PART_ROWS)
        # Shorter vectors count as filled up with zeros.
        self.low, self.high = np.zeros((len(labels), self.width)), np.zeros((len(labels), self.width))
        at, full = np.searchsorted(self.blocks, edges["block"]), edges["n"].to_numpy() == labels["n"].to_numpy()[np.searchsorted(self.blocks, edges["block"])]
        self.low[at, edges["at"]] = np.where(full, edges["low"], np.minimum(edges["low"], 0))
        self.high[at, edges["at"]] = np.where(full, edges["high"], np.maximum(edges["high"], 0))

    def search(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best scores within each window: ``anchor``, ``window``, ``best`` (a sorted list of ``less``, the score negated, and ``id``).

        ``windows`` has one row per anchor with its id, label and vector, and lists of the ``window`` numbers and of the
        bounds ``low`` and ``high`` (inclusive) of the scores wanted. Candidates have the anchor's label, or any
        other, and never its id. The block that could hold an anchor's highest score is read first; what it holds
        raises the lower bounds for all others.
        """
        first = self._search(windows, k, same_label, first_block_only=True)
        reached = (first.where(F.size("best") == k).groupBy("anchor")
                   .agg(F.map_from_entries(F.collect_list(F.struct("window", -F.element_at("best", -1)["less"]))).alias("reached")))
        raised = F.zip_with("window", "low", lambda window, low: F.greatest(low, F.coalesce(F.try_element_at("reached", window).cast("double"), low)))
        return self._search(windows.join(reached, "anchor", "left").withColumn("low", raised).drop("reached"), k, same_label)

    def _search(self, windows: DataFrame, k: int, same_label: bool, first_block_only: bool = False) -> DataFrame:
        width, zones = self.width, Zones(self.blocks, self.parts, self.first, self.last, self.low, self.high)
        anchors = windows.count()
        tiles = max(1, -(-anchors // TILE))

        def choose(batches):
            return (some for batch in batches for some in places(batch, zones, same_label, first_block_only))

        chosen = (windows.repartition(-(-anchors // (4 * ANCHORS_AT_ONCE)) or 1, "anchor").mapInPandas(choose, f"{_WINDOWS}, block int, parts int")
                  .withColumn("tile", F.pmod(F.xxhash64("anchor"), F.lit(tiles)).cast("int")))
        chosen = saved(chosen, "chosen-blocks")
        asked = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        visits = chosen.select("block", "tile", "parts").distinct().toDF("block", "tile", "parts")
        read = self.rows.join(visits, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

        def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = [np.empty((4, 0), np.int64)]
            if len(rows) and len(asked):
                rows = rows.sort_values("id")
                ids, labels, table = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"], width).T
                for start in range(0, len(asked), ANCHORS_AT_ONCE):
                    some = asked.iloc[start:start + ANCHORS_AT_ONCE]
                    for row, (anchor, label, *bounds) in zip(_matrix(some["v"], width) @ table, some[["anchor", "label", "window", "low", "high"]].itertuples(index=False)):
                        other = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (row >= min(bounds[1])))
                        scores = row[other]
                        for window, least, most in zip(*bounds):
                            at = np.flatnonzero((scores >= least) & (scores <= most))
                            if len(at) > k:
                                cut = np.partition(scores[at], -k)[-k]
                                at = np.concatenate((at[scores[at] > cut], at[scores[at] == cut]))[:k]
                            found.append(np.array([np.full(len(at), anchor), np.full(len(at), window), -scores[at].astype(np.int64), ids[other[at]]]))
            return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor", "window", "less", "id"])

        keys = ("block", "part", "tile")
        found = (read.select(*keys, "id", "label", "v").groupBy(*keys)
                 .cogroup(asked.select(*keys, "anchor", "label", "v", "window", "low", "high").groupBy(*keys))
                 .applyInPandas(best, "anchor long, window long, less long, id long"))
        ordered = F.array_sort(F.collect_list(F.struct("less", "id")))  # at most k of each part of a block
        return found.groupBy("anchor", "window").agg(F.slice(ordered, 1, k).alias("best"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """High-scoring vectors of other labels for each anchor and each of its positives.

    ``vectors`` holds ``id``, ``label`` and ``v`` (whole numbers), ``anchors`` the ids to start from. A score is
    an inner product; the higher comes first, then the smaller id. An anchor's positives are its ``positives``
    best others of its label. Negatives are the ``negatives`` best of other labels that score ``lowest`` to
    ``highest`` percent of the positive's score. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Fewer candidates give fewer rows, an anchor without positives or fitting negatives none. Rows with a NULL id,
    label or vector take no part. An id found more than once counts once, with its smallest label and vector.
    """
    usable = vectors.where("id is not null and label is not null and v is not null").select("id", F.col("label").cast("int").alias("label"), "v")
    index = BlockIndex(usable)
    own = index.rows.join(anchors.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("anchor"), "label", "v")
    everything = own.select("*", F.array(F.lit(0).cast("long")).alias("window"), F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    found = index.search(everything, positives, same_label=True).select("anchor", F.explode("best").alias("hit"))
    pairs = saved(found.select("anchor", F.col("hit.id").alias("window"), (-F.col("hit.less")).alias("score")), "positives")
    share = F.col("score").cast("decimal(20,0)")
    bounds = pairs.select("anchor", F.struct("window", F.ceil(share * lowest / 100).cast("double").alias("low"),
                                             F.floor(share * highest / 100).cast("double").alias("high")).alias("bounds")).where("bounds.low <= bounds.high")
    windows = (own.join(bounds.groupBy("anchor").agg(F.collect_list("bounds").alias("bounds")), "anchor")
               .select("anchor", "label", "v", "bounds.window", "bounds.low", "bounds.high"))
    hits = index.search(windows, negatives, same_label=False).select("anchor", "window", F.posexplode("best").alias("at", "hit"))
    return (hits.join(pairs, ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("hit.id").alias("negative_id"), F.col("score").alias("positive_score"), (-F.col("hit.less")).alias("negative_score")))

