"""Near-copies of documents: sorted MinHash signatures propose candidates, full shingle sets confirm them.

Every distinct shingle set gets a MinHash signature, and the signatures are sorted in several orders, each
starting with other hash functions. Neighbours that agree in the first few of them are candidates, and
candidates form regions. In a region the signatures of all texts are compared, and the full sets of those
that look alike. Large regions are first gone through in sorted order, which links most of what is alike.
What can still be linked there is found by a prefix filter and compared block by block, over many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, mix, read_documents, saved, shingle_set
from quarry.llm.graph import components

SIMILARITY = 0.85
ORDERS, DEPTH = 20, 5  # orders of the signatures, and hash functions that each order starts with
# Texts compared with each one before it in its region's order. Regions of up to this many texts are
# compared whole; larger ones are gone through in several orders, and then the groups found are compared.
NEIGHBOURS, PASSES = 2048, 10
_COUNTERS = 1 << 20  # shingles share these when it is counted how frequent they are
# Full sets are compared if the share of equal hash values is at most this much below the similarity. Of the
# pairs that are similar enough, fewer than one in ten million differ by more.
ESTIMATE_MARGIN = 0.25

_FUNCTIONS = mix(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_VALUE = 4  # bytes of one hash value


def signature(shingles: np.ndarray) -> bytes:
    """Smallest value of the set under each hash function, big-endian so that bytes sort like numbers."""
    return (shingles.astype(np.uint32)[:, None] * _FUNCTIONS).min(axis=0).astype(">u4").tobytes()


def describe(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``shingle_key`` (equal for equal sets, NULL for empty ones) and ``signature``."""
    def compute(columns: dict[str, list]) -> dict[str, object]:
        sets = [shingle_set(t, shingle_words) for t in columns["text"]]
        return {"n_shingles": [len(s) for s in sets],
                "shingle_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets]}
    return add_columns(docs.select("doc_id", "text"), "n_shingles long, shingle_key binary, signature binary", lambda: compute, drops=("text",))


def _order(number) -> F.Column:
    """The signature read from another hash function on, twice as deep as neighbours must agree."""
    return F.substring(F.concat("signature", "signature"), number * (DEPTH * _VALUE) + 1, F.lit(2 * DEPTH * _VALUE))


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of neighbours in some sorted order whose first ``DEPTH`` hash values agree."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sets.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))).select("order", _order(F.col("order")).alias("key"), "id")

    def pairs(batches):
        end = None
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("id").to_pylist()
            orders = batch.column("order").to_pylist()
            keys = [(o, k[:DEPTH * _VALUE]) for o, k in zip(orders, keys)]
            if end:
                keys.insert(0, end[0])
                ids.insert(0, end[1])
            same = [i for i in range(1, len(keys)) if keys[i] == keys[i - 1]]
            if keys:
                end = keys[-1], ids[-1]
            yield pa.RecordBatch.from_arrays([pa.array([ids[i - d] for i in same], type=pa.int64()) for d in (1, 0)], names=["a", "b"])

    return (rows.repartitionByRange(parts, "order", "key", "id").sortWithinPartitions("order", "key", "id")
            .mapInArrow(pairs, "a long, b long").distinct())


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


class LinkFinder:
    """Finds links between each text of a region and up to ``NEIGHBOURS`` texts before it, or all if ``whole``.

    Links within a group are found only as far as they are needed to hold it together.
    """

    def __init__(self, similarity: float, whole: bool = False):
        self.whole = whole
        self.percent = round(100 * similarity)
        self.alike = (similarity - ESTIMATE_MARGIN) * len(_FUNCTIONS)
        self.signatures = np.zeros((len(_FUNCTIONS), NEIGHBOURS), np.uint16)  # one column for each text held
        self.groups = np.zeros(NEIGHBOURS, np.int64)
        self.start_region()

    def start_region(self) -> None:
        self.seen, self.texts = 0, []

    def links(self, node: int, group: int, signature: bytes, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Links of the next text to those before it that are not yet in its ``group``."""
        own = np.frombuffer(signature, ">u4").astype(np.uint16)
        held, found = len(self.texts), []
        if self.whole and held == len(self.groups):
            self.signatures = np.concatenate([self.signatures, np.zeros_like(self.signatures)], axis=1)
            self.groups = np.concatenate([self.groups, np.zeros_like(self.groups)])
        groups = self.groups[:held]
        equal = np.add.reduce((self.signatures[:, :held] == own[:, None]).view(np.uint8), axis=0, dtype=np.uint8)
        left = np.flatnonzero((equal >= self.alike) & (groups != group))
        left = left[np.argsort(-equal[left].astype(np.int16), kind="stable")]  # likeliest first
        while len(left):
            other, known = self.texts[left[0]]
            common = _overlap(shingles, known)
            if 100 * common >= self.percent * (len(shingles) + len(known) - common):
                found.append((other, node))
                joined = groups[left[0]]
                groups[groups == group] = joined
                group = joined
                left = left[groups[left] != group]
            else:
                left = left[1:]
        at = self.seen % len(self.groups)
        self.texts[at:at + 1] = [(node, shingles)]
        self.signatures[:, at], self.groups[at] = own, group
        self.seen += 1
        return found


def confirmed_links(texts: DataFrame, order: int | None, similarity: float, shingle_words: int) -> DataFrame:
    """Links between texts of different ``group`` in a region, by their full sets.

    Without an ``order`` each region is compared whole in one task; with one, regions of any size are spread
    over tasks, and texts that stand near each other in that sorted order are compared.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def links(batches):
        region, finder = None, LinkFinder(similarity, whole=order is None)
        for batch in batches:
            found = []
            for where, node, group, known, text in zip(*(batch.column(c).to_pylist() for c in ("region", "id", "group", "signature", "text"))):
                if where != region:
                    region = where
                    finder.start_region()
                found += finder.links(node, group, known, shingle_set(text, shingle_words))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=pa.int64()) for i in (0, 1)], names=["a", "b"])

    keyed = texts.select("region", _order(F.lit(order or 0)).alias("key"), "id", "group", "signature", "text")
    spread = keyed.repartition(parts, "region") if order is None else keyed.repartitionByRange(parts, "region", "key", "id")
    return spread.sortWithinPartitions("region", "key", "id").drop("key").mapInArrow(links, "a long, b long")


def _counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many of the texts hold the shingles that share each counter."""
    def count(batches):
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                np.add.at(total, shingle_set(text, shingle_words) % np.uint64(_COUNTERS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(_COUNTERS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def open_texts(texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Those of ``texts`` that can be similar enough to one of another ``group`` in their region.

    Two such sets share one of their rarest shingles: with fewer than ``1 - similarity`` of a set left out,
    the rest must hold one of the other's. Any order of shingles will do; with the rarest first few texts stay.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_counts(texts, shingle_words))
    percent = round(100 * similarity)

    def rarest(batches):
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column("text").to_pylist()]
            firsts = [s[np.lexsort((s, counts.value[s % np.uint64(_COUNTERS)]))[:len(s) - -(-percent * len(s) // 100) + 1]] for s in sets]
            owner = pa.array(np.repeat(np.arange(len(sets)), np.array([len(f) for f in firsts], np.int64)))
            shingles = np.concatenate(firsts).view(np.int64) if firsts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(owner) for c in ("region", "id", "group")), pa.array(shingles)],
                                             names=["region", "id", "group", "shingle"])

    held = saved(texts.select("region", "id", "group", "text").mapInArrow(rarest, "region long, id long, group long, shingle long"), "rarest-shingles")
    shared = (held.groupBy("region", "shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
              .where("least < most").select("region", "shingle"))
    return texts.join(held.join(shared, ["region", "shingle"]).select("id").distinct(), "id")


def in_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` with each pair of blocks of a region as a region of its own, so that every two groups meet.

    The largest group of a region has blocks of its own, which need not be compared with each other.
    """
    sizes = texts.groupBy("region", "group").agg(F.count("*").alias("n"))
    blocks = (sizes.groupBy("region").agg(F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("main"))
              .select("region", F.col("main.group").alias("main"), F.ceil(F.col("main.n") * 2 / NEIGHBOURS).alias("own"),
                      F.ceil((F.col("all") - F.col("main.n")) * 2 / NEIGHBOURS).alias("others")).where("others > 0"))
    in_main, number = F.col("group") == F.col("main"), F.xxhash64("id")
    block = F.when(in_main, F.pmod(number, "own")).otherwise(F.col("own") + F.pmod(number, "others"))
    meets = F.explode(F.sequence(F.when(in_main, F.col("own")).otherwise(0), F.col("own") + F.col("others") - 1))
    paired = texts.join(F.broadcast(blocks), "region").withColumn("block", block).withColumn("with", meets)
    return paired.withColumn("region", F.xxhash64("region", F.least("block", "with"), F.greatest("block", "with"))).select(*texts.columns)


def links_between_groups(texts: DataFrame, links: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The links that ``texts`` of large regions still lack: all between groups that ``links`` leave apart."""
    groups = components(links)
    grouped = texts.drop("group").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    apart = grouped.groupBy("region").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("region")
    grouped = saved(grouped.join(F.broadcast(apart), "region"), "groups-apart")
    still_open = saved(open_texts(grouped, similarity, shingle_words), "open-texts")
    return confirmed_links(in_blocks(still_open), None, similarity, shingle_words)


def find_near_copies(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are linked if their sets of shingles (runs of five words, A-Z in lower case) have a Jaccard
    similarity of at least ``similarity``. ``component_id`` is the smallest id reachable over links, and the
    document with that id is the one kept. A shorter text is one shingle; a NULL or empty one has none and
    is linked with nothing. Rows without an id are linked only as copies of another row's set.
    """
    rows = saved(describe(docs, shingle_words), "signatures")
    sets = (rows.where("shingle_key is not null").groupBy("shingle_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    sets = saved(sets, "sets")
    regions = components(candidate_pairs(sets.where("id is not null")))
    regions = saved(regions.select("id", F.col("component").alias("region")), "regions")
    sizes = regions.groupBy("region").agg(F.count("*").alias("members"))
    members = regions.join(sizes, "region").join(sets, "id")
    texts = members.join(docs.select(F.col("doc_id").alias("id"), "text").where("text is not null"), "id")
    texts = saved(texts.select("region", "members", "id", F.col("id").alias("group"), "signature", "text"), "candidates")
    large = texts.where(F.col("members") > NEIGHBOURS)
    links = confirmed_links(texts.where(F.col("members") <= NEIGHBOURS), None, similarity, shingle_words)
    for number in range(PASSES):
        links = links.unionByName(confirmed_links(large, number * ORDERS // PASSES, similarity, shingle_words))
    links = saved(links, "links")
    if not large.isEmpty():
        links = links.unionByName(links_between_groups(large, links, similarity, shingle_words))
    groups = components(links)
    of_set = sets.join(groups, "id", "left").select("shingle_key", F.coalesce("component", "id").alias("component_id"))
    linked = rows.where("shingle_key is not null").join(of_set, "shingle_key").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("shingle_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return find_near_copies(read_documents(spark, folder))
