"""Removal of long repeated byte strings, found with run-length suffix indexes over shared stretches.

Only stretches that can hold a repeated string are indexed. Every string of the given length is filed under
the smallest hash among its 32-byte parts, so equal strings meet under one key. Strings that follow each
other under one key form a stretch. A stretch that occurs twice is repeated as a whole; one that shares
its key with different stretches is compared with them in a suffix index, or by the hashes of its strings if
they are too many for one task. In the index the Burrows-Wheeler
transform falls into few runs, lengths of matches are worked out at the ends of runs only, and are carried
along the text between them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import _BASE, _BASE_INVERSE, _powers, mix, read_documents, saved, text_bytes

LENGTH = 400
PART = 32
INDEXED_BYTES = 200_000  # stretches of whole keys are indexed together up to about this size
SPREAD_BYTES = 2_000_000  # stretches of one key that are larger in all are compared by hashes, over many tasks

_STRETCH = "first int, last int"


def _sums(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any part is read off."""
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * _powers(_BASE, len(symbols)), out=total[1:])
    return total


def _hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (total[end] - total[start]) * _powers(_BASE_INVERSE, len(total))[start]


def stretches(text: str | None, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Stretches of a text: ``key``, ``content`` (hash), ``first`` and ``last`` start of their strings, ``again``.

    ``again`` is true if the part that gave the key occurs more than once in the text.
    """
    raw = text_bytes(text or "")
    starts = len(raw) - length + 1
    if starts < 1:
        return {}
    total = _sums(raw.astype(np.uint64))
    at = np.arange(len(raw) - PART + 1)
    parts = mix(_hashes(total, at, at + PART))
    width = length - PART + 1
    rows = np.full(-(-len(parts) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(parts)] = parts
    rows = rows.reshape(-1, width)
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    to_left = np.minimum.accumulate(rows, axis=1).ravel()
    least = np.minimum(to_right[:starts], to_left[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], starts) - 1
    key, ordered = least[first], np.sort(parts)
    again = np.searchsorted(ordered, key, "right") - np.searchsorted(ordered, key) > 1
    content = mix(_hashes(total, first, last + length) + (last - first).astype(np.uint64))
    return {"key": key.view(np.int64), "content": content.view(np.int64), "first": first, "last": last, "again": again}


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per text: whether the string of ``length`` bytes from each start also starts elsewhere in the texts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    symbols = np.empty(ends[-1], np.int64)
    begins = ends - sizes - 1
    for number, (begin, text) in enumerate(zip(begins, texts)):
        symbols[begin:begin + len(text)] = np.frombuffer(text, np.uint8)
        symbols[begin + len(text)] = 256 + number  # ends differ, so no match crosses them
    # Suffix order by doubling the length that ranks tell apart. While two of them fit in one number, no sort is needed.
    def joined(rank: np.ndarray, step: int, room: int) -> np.ndarray:
        after = np.zeros(count, np.int64)
        after[:-step] = rank[step:]
        return rank * room + after

    count, step, bits = len(symbols), 1, (257 + len(texts)).bit_length()
    keys = symbols + 1
    while 2 * bits * step <= 62 and step < count:
        keys = joined(keys, step, 1 << (bits * step))
        step *= 2
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == count:
            break
        keys = joined(rank, step, count + 1)
        step *= 2
    rank -= 1
    # The transform, and the rows where one of its runs starts.
    transform = symbols[order - 1]
    run_starts = np.concatenate(([True], transform[1:] != transform[:-1]))
    # Match lengths with the row above: by binary search on hashes at run starts, one less at each next byte elsewhere.
    sampled = np.sort(order[run_starts])
    above = order[np.maximum(rank[sampled] - 1, 0)]
    total = _sums(symbols.astype(np.uint64))
    low, high = np.zeros(len(sampled), np.int64), np.where(rank[sampled] > 0, count - np.maximum(sampled, above), 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = _hashes(total, sampled, sampled + middle) == _hashes(total, above, above + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    since = np.searchsorted(sampled, np.arange(count), "right") - 1
    matched = low[since] - (np.arange(count) - sampled[since])
    long = matched[order] >= length
    found = np.empty(count, bool)
    found[order] = long | np.append(long[1:], False)
    return [found[b:b + max(0, s - length + 1)] for b, s in zip(begins, sizes)]


def _intervals(marked: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids, found = batch.column("text_id").to_pylist(), [stretches(t, length) for t in batch.column("text").to_pylist()]
            pairs = [(i, f) for i, f in zip(ids, found) if f]
            if pairs:
                owner = pa.array([i for i, _ in pairs]).take(pa.array(np.repeat(np.arange(len(pairs)), [len(f["key"]) for _, f in pairs])))
                columns = [np.concatenate([f[c] for _, f in pairs]) for c in ("key", "content", "first", "last", "again")]
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([owner, *[pa.array(c).cast(t) for c, t in zip(columns, types)]],
                                                 names=["text_id", "key", "content", "first", "last", "again"])
    return texts.mapInArrow(run, f"text_id string, key long, content long, {_STRETCH}, again boolean")


def _cut_out(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches listed with each text."""
    def run(batches):
        for batch in batches:
            rows = [(s["key"], text_id, s["first"], s["alone"], raw[s["first"]:s["last"] + length])
                    for text_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "wanted")))
                    for raw in [text.encode("utf-8", "surrogatepass")] for s in wanted]
            types = (pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)],
                                             names=["key", "text_id", "first", "alone", "bytes"])
    return texts.mapInArrow(run, "key long, text_id string, first int, alone boolean, bytes binary")


def _matched(parts: DataFrame, length: int) -> DataFrame:
    """Repeated starts within stretches that occur once, by an index over all stretches of the same keys."""
    def marks(group: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([g[2] for g in group], length) if group else []
        rows = [(text_id, first + a, first + b) for (text_id, first, _, alone), marked in zip(group, found) if alone for a, b in _intervals(marked)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))],
                                          names=["text_id", "first", "last"])

    def run(batches):
        group, size, last_key, last_row = [], 0, None, None
        for batch in batches:
            for key, text_id, first, alone, raw in zip(*(batch.column(c).to_pylist() for c in ("key", "text_id", "first", "alone", "bytes"))):
                if (key, text_id, first) == last_row:  # copies of one text
                    continue
                if key != last_key and size > INDEXED_BYTES:
                    yield marks(group)
                    group, size = [], 0
                group.append((text_id, first, raw, alone))
                size, last_key, last_row = size + len(raw), key, (key, text_id, first)
        yield marks(group)
    return parts.repartition("key").sortWithinPartitions("key", "text_id", "first").mapInArrow(run, f"text_id string, {_STRETCH}")


def _matched_by_hash(parts: DataFrame, length: int) -> DataFrame:
    """Like ``_matched``, for keys of any size: the hash of every string is counted."""
    def run(batches):
        for batch in batches:
            hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for first, raw in zip(batch.column("first").to_pylist(), batch.column("bytes").to_pylist()):
                at = np.arange(len(raw) - length + 1)
                hashes.append(mix(_hashes(_sums(np.frombuffer(raw, np.uint8).astype(np.uint64)), at, at + length)))
                starts.append(first + at)
            owner = pa.array(np.repeat(np.arange(len(starts) - 1), np.array([len(s) for s in starts[1:]], np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), batch.column("text_id").take(owner),
                                              pa.array(np.concatenate(starts)).cast(pa.int32()), batch.column("alone").take(owner)],
                                             names=["hash", "text_id", "start", "alone"])

    strings = saved(parts.mapInArrow(run, "hash long, text_id string, start int, alone boolean"), "strings")
    place = F.xxhash64("text_id", "start")  # copies of one text have the same places
    repeated = strings.groupBy("hash").agg(F.min(place).alias("least"), F.max(place).alias("most")).where("least < most").select("hash")
    return strings.where("alone").join(repeated, "hash").select("text_id", F.col("start").alias("first"), F.col("start").alias("last")).distinct()


def remove_repeats(docs: DataFrame, length: int = LENGTH, texts: bool = False, spread_bytes: int = SPREAD_BYTES) -> DataFrame:
    """Texts of ``docs`` without the bytes that lie in a string of ``length`` bytes found more than once.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``;
    with ``texts`` also ``kept``, the remaining bytes. All occurrences go, overlapping ones too, as judged on
    the texts as given. Matches never cross texts. A NULL text counts as empty; shorter texts stay whole.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))
    found = saved(_stretch_rows(own.select("text_id", "text"), length), "stretches")
    kinds = found.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "first", "last")).alias("one"), F.max("again").alias("again"))
    keys = found.groupBy("key").agg(F.count("*").alias("all"), F.max("again").alias("inner")).where("all > 1 or inner").select("key")
    kinds = saved(kinds.join(keys, "key"), "stretch-kinds")
    whole = found.join(kinds.where("n > 1").select("key", "content"), ["key", "content"]).select("text_id", "first", "last").distinct()
    size = F.sum(F.col("one.last") - F.col("one.first") + length)
    open_keys = saved(kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.max("again").alias("inner"), size.alias("size"))
                      .where("least = 1 and (kinds > 1 or inner)").select("key", "size"), "open-keys")

    def parts_of(keys: DataFrame) -> DataFrame:
        wanted = (kinds.join(keys.select("key"), "key").groupBy("one.text_id")
                  .agg(F.collect_list(F.struct("key", "one.first", "one.last", (F.col("n") == 1).alias("alone"))).alias("wanted")))
        return _cut_out(own.select("text_id", "text").join(wanted, "text_id"), length)

    large = open_keys.where(F.col("size") > spread_bytes)
    partly = _matched(parts_of(open_keys.where(F.col("size") <= spread_bytes)), length)
    if not large.isEmpty():
        partly = partly.unionByName(_matched_by_hash(parts_of(large), length))
    marks = saved(whole.unionByName(partly).groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("marks")), "marks")

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, marked in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "marks"))):
                raw = text_bytes(text)
                edge = np.zeros(len(raw) + 1, np.int32)
                for m in marked or ():
                    edge[m["first"]] += 1
                    edge[m["last"] + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = raw[~gone].tobytes()
                rows.append((doc_id, len(raw), int(gone.sum()), len(_intervals(gone)), hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())[:6 if texts else 5]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:len(types)])

    return own.join(marks, "text_id", "left").select("doc_id", "text", "marks").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * texts)


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes found more than once are removed."""
    return remove_repeats(read_documents(spark, folder))
