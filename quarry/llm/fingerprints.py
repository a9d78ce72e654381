"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where its own symbols say so: deterministic coin tossing shrinks neighbouring
symbols to a few labels that still differ, and phrases start at the labels' local peaks. Phrases get names
and are parsed the same way again. A cut depends only on a few symbols around it, so equal passages are cut
alike wherever they stand, and an edit renames only the phrases next to it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import mix, read_documents

# Names of these levels make the fingerprint; their phrases are about 9 and 27 characters long.
LEVELS = (2, 3)
SLOTS = 64  # of 16 bits, each the smallest of the names under an order of its own

_ODD = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_ONE = np.uint64(1)


def _toss(labels: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which each symbol differs from its left neighbour, and that bit."""
    apart = labels[1:] ^ labels[:-1]
    bit = np.bitwise_count((apart & (~apart + _ONE)) - _ONE).astype(np.uint64)
    return np.concatenate((labels[:1] & _ONE, bit * np.uint64(2) + (labels[1:] >> bit & _ONE)))


def _phrases(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases of a sequence of 64-bit symbols."""
    first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    length = np.diff(first, append=len(symbols)).astype(np.uint64)
    symbols = mix(symbols[first] + length * np.uint64(0x9E3779B97F4A7C15))  # a run of equal symbols is one
    labels = symbols
    for _ in range(3):  # 64 bits, then under 128, 14 and 8 labels
        labels = _toss(labels)
    peak = np.concatenate(([True], (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]), [False]))[:len(labels)]
    start = np.flatnonzero(peak)
    place = (np.arange(len(symbols)) - np.repeat(start, np.diff(start, append=len(symbols)))).astype(np.uint64)
    return mix(np.add.reduceat(mix(symbols + place * np.uint64(0xC2B2AE3D27D4EB4F)), start))


def fingerprint(text: str) -> np.ndarray:
    """``SLOTS`` 16-bit values; none for an empty text."""
    symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(symbols):
        return np.empty(0, np.uint16)
    names = []
    for level in range(1, max(LEVELS) + 1):
        symbols = _phrases(symbols)
        if level in LEVELS:
            names.append(symbols)
    names = np.concatenate(names)
    least = (names[:, None] * _ODD).min(axis=0)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common (0 to 1); two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    same = float((a == b).mean())
    return 2 * same / (1 + same)


def with_next(docs: DataFrame) -> DataFrame:
    """Documents laid out so that each one's successor by descending id follows it in the same partition.

    Ids are cut into ranges. The first row of every range is also sent to the end of the range before it
    (marked ``guest``); that of the first range to the last one. So texts are shuffled once.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-2**63)).cast("long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key.cast("double").alias("key"))
    cuts = keys.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bucketizer = Bucketizer(splits=[-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")], inputCol="key", outputCol="range")
    placed = bucketizer.transform(docs.select("doc_id", "text", key.alias("id"), key.cast("double").alias("key"))) \
        .select("doc_id", "text", "id", F.col("range").cast("int").alias("range"))
    heads = {r["range"]: r["id"] for r in bucketizer.transform(keys.select("key", F.col("key").alias("id")))
             .groupBy(F.col("range").cast("int").alias("range")).agg(F.max("id").alias("id")).collect()}
    if not heads:
        return placed.withColumn("guest", F.lit(False))
    order = sorted(heads, reverse=True)
    host = dict(zip(order, order[-1:] + order[:-1]))
    at = F.col("range") + 1
    head = F.element_at(F.array(*[F.lit(heads.get(r)).cast("double") for r in range(max(order) + 1)]), at)
    goes_to = F.element_at(F.array(*[F.lit(host.get(r, -1)) for r in range(max(order) + 1)]), at)
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(goes_to.alias("range"), F.lit(True).alias("guest"))
    spread = placed.withColumn("to", F.explode(F.when(F.col("id").cast("double") == head, F.array(own, guest)).otherwise(F.array(own))))
    return (spread.select("doc_id", "text", "id", "to.range", "to.guest").repartition(parts, "range")
            .sortWithinPartitions("range", "guest", F.desc("id"), F.xxhash64("text")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every whole text, and of the text with its last third taken from the next document.

    Returns ``doc_id``, ``n_chars`` (code points), ``fingerprint`` (hexadecimal), ``edited_sha256`` and
    ``edited_fingerprint`` of the edited text, ``near_edited`` and ``near_next``, the likeness to the edited
    and to the next document's text. The next document has the next lower id; after the last comes the
    first, so a sole document follows itself. A NULL text counts as empty, a NULL id comes last; rows with
    equal ids follow one another.
    """
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]

    def compared(current, following) -> tuple:
        doc_id, text, own = current
        size = len(text)
        edited = text[:size - size // 3] + following[1][:size // 3]
        print_of_edited = fingerprint(edited)
        return (doc_id, size, hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(), print_of_edited.tobytes().hex(),
                likeness(own, print_of_edited), likeness(own, following[2]))

    def run(batches):
        last, last_range = None, None
        for batch in batches:
            rows = []
            for doc_id, text, where, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest"))):
                if guest and last is None:
                    continue
                row = (doc_id, text or "", fingerprint(text or ""))
                if last is not None and last_range == where:
                    rows.append(compared(last, row))
                last, last_range = (None if guest else row), where
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, (_, t) in enumerate(fields)], names=[n for n, _ in fields])

    return with_next(docs).select("doc_id", "text", "range", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def run_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(read_documents(spark, folder))
