"""Removal of passages that an earlier document already holds, found with compressed FM-indexes.

Every window of words is filed under the smallest hash among its parts, so equal windows meet under one key,
and windows that follow each other under one key form a stretch. The distinct stretches of the keys found more
than once are dealt to shards. Each shard is indexed by its Burrows-Wheeler transform in a wavelet matrix, and
the stretches are streamed through it: backward search matches each window word by word against earlier documents,
and a word that fails rules out all windows that hold it and what follows. Where documents share a stretch as a
whole, all but the first lose it; the first loses the windows that the index finds in an earlier document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import _BASE, _BASE_INVERSE, _powers, mix, read_documents, saved, slices, text_bytes, word_bounds

WINDOW = 50
PART = 16
RUN = 16  # windows that are searched one after the other
SHARD_WORDS = 200_000  # stretches of whole keys are indexed together up to about this size
SPREAD_WORDS = 1_000_000  # keys with more words in their stretches are dealt anew, by single windows

_PLACE = "doc_id long, version long, first int, last int"


class FmIndex:
    """Word sequences, each of a document, in a wavelet matrix over their Burrows-Wheeler transform."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, words: int):
        """``texts`` hold numbers from 0 to ``words - 1``, ``owners`` the order of the documents they are from."""
        sizes = np.array([len(t) + 1 for t in texts])
        symbols = np.zeros(sizes.sum(), np.int64)  # 0 ends a text
        inside = np.ones(len(symbols), bool)
        inside[np.cumsum(sizes) - 1] = False
        symbols[inside] = np.concatenate(texts) + 1
        order = _suffix_order(symbols)
        transform = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=words + 1))))
        self.bits = max(1, int(words).bit_length())
        self.ones, self.ranks, self.zeros = [], [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (transform >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 + -len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            self.ones.append(packed)
            self.ranks.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))))
            self.zeros.append(len(bit) - int(bit.sum()))
            transform = np.concatenate((transform[~bit], transform[bit]))
        # Earliest document within any span of rows, from spans of powers of two.
        self.earliest = [np.repeat(owners, sizes)[order]]
        while 2 << len(self.earliest) - 1 <= len(order):
            half, last = 1 << len(self.earliest) - 1, self.earliest[-1]
            self.earliest.append(np.minimum(last[:-half], last[half:]))

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the matches that go on with ``word`` in front, from the rows ``low`` to ``high`` (exclusive)."""
        at, symbol = np.concatenate((low, high)), np.concatenate((word, word)) + 1
        base = np.zeros(len(at), np.int64)  # where the symbol's rows start on each level
        for level, ones, ranks, zeros in zip(range(self.bits - 1, -1, -1), self.ones, self.ranks, self.zeros):
            up = (symbol >> level & 1).astype(bool)
            both = np.concatenate((at, base))
            block = both >> 6
            rank = ranks[block] + np.bitwise_count(ones[block] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1)))
            moved = np.where(np.concatenate((up, up)), zeros + rank, both - rank)
            at, base = moved[:len(at)], moved[len(at):]
        found = self.before[symbol] + at - base
        return found[:len(low)], found[len(low):]

    def earliest_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Earliest document in the rows ``low`` to ``high`` (exclusive, not empty)."""
        size = np.frexp((high - low).astype(float))[1] - 1
        result = np.empty(len(low), np.int64)
        for power in np.unique(size):
            some, rows = size == power, self.earliest[power]
            result[some] = np.minimum(rows[low[some]], rows[high[some] - (1 << power)])
        return result


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order; suffixes that are equal up to a text's end stay in the order of the texts."""
    count, step = len(symbols), 1
    ends = np.flatnonzero(symbols == 0)
    keys = symbols + len(ends)
    keys[ends] = np.arange(len(ends))
    order = np.argsort(keys, kind="stable")
    while True:
        ordered = keys[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == count - 1:
            return order
        keys = rank * (count + 1)
        keys[:-step] += rank[step:] + 1
        order = np.argsort(keys, kind="stable")
        step *= 2


def earlier_windows(texts: list[np.ndarray], owners: np.ndarray, words: int, window: int = WINDOW) -> list[np.ndarray]:
    """Per text: whether the window from each start also lies in a text of an earlier owner.

    All texts are searched at once, in runs of ``RUN`` windows, and many windows of a run at a time: the words from
    the first window's start to the last one's end are read backwards, and if they match as a whole, so do all
    windows among them. If not, half as many are tried. When a single window is lost at some word, every window that
    holds the part from there on fails as well.
    """
    index = FmIndex(texts, owners, words)
    symbols, begin = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])
    edge = np.zeros(len(symbols) + 1, np.int64)  # 1 at the first of some found windows, -1 after the last
    windows = np.maximum(np.diff(begin) - window + 1, 0)
    runs = -(-windows // RUN)
    text, rows = np.repeat(np.arange(len(texts)), runs), len(symbols) + len(texts)
    start = begin[text] + RUN * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
    end = np.minimum(start + RUN + window - 1, begin[text + 1])
    many = end - start - window + 1
    at = end
    low, high = np.zeros(len(text), np.int64), np.full(len(text), rows)
    while len(text):
        at = at - 1
        low, high = index.extend(low, high, symbols[at])
        some = low < high
        some[some] = index.earliest_in(low[some], high[some]) < owners[text[some]]
        done = some & (at == start)
        edge[start[done]] += 1
        edge[start[done] + many[done]] -= 1
        fresh = done | ~some
        start = np.where(done, start + many, np.where(~some & (many == 1), at + 1, start))
        many = np.where(done, many * 2, np.where(some, many, np.maximum(many // 2, 1)))
        many[fresh] = np.minimum(many, end - start - window + 1)[fresh]
        at[fresh] = (start + many + window - 1)[fresh]
        low[fresh], high[fresh] = 0, rows
        stay = start + window <= end
        text, start, end, many, at, low, high = (a[stay] for a in (text, start, end, many, at, low, high))
    found = np.cumsum(edge[:-1]) > 0
    return [found[a:b] for a, b in zip(begin, begin[1:])]


def _sums(words: np.ndarray) -> np.ndarray:
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=total[1:])
    return total


def _hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(total))[start])


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words as they stand."""
    start, end = word_bounds(raw)
    return _hashes(_sums(raw.astype(np.uint64) + np.uint64(1)), start, end)


def stretches(text: str, window: int = WINDOW, part: int = PART) -> dict[str, np.ndarray]:
    """Stretches of a text: ``key``, ``content`` (a hash), and the ``first`` and ``last`` start of their windows."""
    raw = text_bytes(text)
    words = _word_hashes(raw) if len(raw) >= 2 * window - 1 else np.empty(0)
    starts = len(words) - window + 1
    if starts < 1:
        return {}
    part = min(part, window)
    total, at = _sums(words), np.arange(len(words) - part + 1)
    parts = _hashes(total, at, at + part)
    least = parts[:starts].copy()
    for k in range(1, window - part + 1):
        np.minimum(least, parts[k:k + starts], out=least)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], starts) - 1
    content = _hashes(total, first, last + window) + (last - first).astype(np.uint64)
    return {"key": least[first].view(np.int64), "content": content.view(np.int64), "first": first, "last": last}


def _spread(owners: list, counts: list[int], arrays: dict[str, tuple[np.ndarray, pa.DataType]], names: list[str]) -> pa.RecordBatch:
    """A batch with the owners' values repeated beside the arrays."""
    at = pa.array(np.repeat(np.arange(len(counts)), np.array(counts, np.int64)))
    columns = [pa.array(o, type=pa.int64()).take(at) for o in owners]
    return pa.RecordBatch.from_arrays(columns + [pa.array(a).cast(t) for a, t in arrays.values()], names=names)


def _all_stretches(docs: DataFrame, window: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for some in slices(batch):
                found = [stretches(t, window) for t in some.column("text").to_pylist()]
                keep = [i for i, f in enumerate(found) if f]
                if keep:
                    owners = [some.column(c).take(pa.array(keep)).to_pylist() for c in ("doc_id", "version")]
                    types = {"key": pa.int64(), "content": pa.int64(), "first": pa.int32(), "last": pa.int32()}
                    yield _spread(owners, [len(found[i]["key"]) for i in keep], {c: (np.concatenate([found[i][c] for i in keep]), t) for c, t in types.items()},
                                  ["doc_id", "version", *types])
    return docs.mapInArrow(run, "doc_id long, version long, key long, content long, first int, last int")


def _cut_out(docs: DataFrame, window: int) -> DataFrame:
    """The words of the stretches listed with each text."""
    def run(batches):
        for batch in batches:
            for some in slices(batch):
                rows = []
                for doc_id, text, wanted in zip(*(some.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
                    raw = text_bytes(text)
                    start, end = word_bounds(raw)
                    rows += [(s["key"], s["content"], doc_id, raw[start[s["first"]]:end[s["last"] + window - 1]].tobytes()) for s in wanted]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)], names=["key", "content", "doc_id", "words"])
    return docs.mapInArrow(run, "key long, content long, doc_id long, words binary")


def _searched(parts: DataFrame, window: int) -> DataFrame:
    """Windows of each distinct stretch that an earlier document holds, as ``spans`` of starts within the stretch."""
    def marks(group: list[tuple]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        texts = [np.array([numbers.setdefault(w, len(numbers)) for w in g[3].split()], np.int64) for g in group]
        found = earlier_windows(texts, np.unique([g[2] for g in group], return_inverse=True)[1], len(numbers), window) if group else []
        spans = [_intervals(f) for f in found]
        columns = [pa.array([g[i] for g in group], type=pa.int64()) for i in range(2)]
        columns.append(pa.array([[{"a": a, "b": b} for a, b in s] for s in spans], type=pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))))
        return pa.RecordBatch.from_arrays(columns, names=["key", "content", "spans"])

    def run(batches):
        group, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "doc_id", "words"))):
                if row[:2] == last:  # from a repeated row
                    continue
                if size > SHARD_WORDS and row[0] != last[0]:
                    yield marks(group)
                    group, size = [], 0
                group.append(row)
                size, last = size + window, row[:2]
        yield marks(group)

    return (parts.repartition("key").sortWithinPartitions("key", "content")
            .mapInArrow(run, "key long, content long, spans array<struct<a: int, b: int>>"))


def _intervals(marked: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def _windows_alone(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Every window of the wanted stretches by itself, under its own hash."""
    def run(batches):
        for batch in batches:
            for some in slices(batch):
                rows = {c: some.column(c).to_pylist() for c in ("doc_id", "version", "text", "wanted")}
                hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for text, places in zip(rows["text"], rows["wanted"]):
                    total = _sums(_word_hashes(text_bytes(text)))
                    start = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in places])
                    hashes.append(_hashes(total, start, start + window))
                    starts.append(start)
                arrays = {"hash": (np.concatenate(hashes).view(np.int64), pa.int64()), "start": (np.concatenate(starts), pa.int32())}
                yield _spread([rows["doc_id"], rows["version"]], [len(s) for s in starts[1:]], arrays, ["doc_id", "version", *arrays])

    places = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("wanted"))
    return docs.join(places, ["doc_id", "version"]).select("doc_id", "version", "text", "wanted").mapInArrow(run, "doc_id long, version long, hash long, start int")


def remove_passages(docs: DataFrame, window: int = WINDOW, texts: bool = False, spread_words: int = SPREAD_WORDS) -> DataFrame:
    """Texts of ``docs`` without the words that lie in a window of ``window`` words which an earlier document holds.

    Documents are in the order of ``doc_id``; the first to hold a passage keeps it. Words lie between ASCII white
    space and are compared as they stand. Windows are judged on the texts as given. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256`` (kept words joined by single spaces, in UTF-8); with ``texts`` also ``kept``.

    A NULL text counts as empty, shorter texts stay whole. A document without ``doc_id`` stays whole and takes
    nothing from others. Rows with the same ``doc_id`` don't take words from each other.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    known = own.where("doc_id is not null")
    found = saved(_all_stretches(known, window), "word-stretches")
    # The place that stands for a stretch is its first: the smallest document, then version and start.
    kinds = saved(found.groupBy("key", "content").agg(F.min(F.struct("doc_id", "version", "first", "last")).alias("one"), F.max("doc_id").alias("to")), "word-stretch-kinds")
    size = F.sum(F.col("one.last") - F.col("one.first") + window)
    keys = saved(kinds.groupBy("key").agg(F.min("one.doc_id").alias("from"), F.max("to").alias("to"), size.alias("size"), F.count("one").alias("kinds"))
                 .where("from < to"), "shared-keys")
    # The only stretch of its key is all that its windows can match: it needs no search.
    searched = (F.col("kinds") > 1) & (F.col("size") <= spread_words)
    spread = (F.col("kinds") > 1) & (F.col("size") > spread_words)

    def cut_out(keys: DataFrame) -> DataFrame:
        wanted = (kinds.join(keys.select("key"), "key").select("key", "content", "one.*").groupBy("doc_id", "version")
                  .agg(F.collect_list(F.struct("key", "content", "first", "last")).alias("wanted")))
        return _cut_out(known.join(wanted, ["doc_id", "version"]), window)

    spans = saved(_searched(cut_out(keys.where(searched)), window), "earlier-windows")
    firsts = (kinds.join(keys.where(~spread).select("key"), "key").join(spans, ["key", "content"], "left")
              .select("key", "content", F.col("one.doc_id").alias("holder"), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))
    marks = (found.join(firsts, ["key", "content"])
             .select("doc_id", "version", F.when(F.col("doc_id") > F.col("holder"), F.array(F.struct(F.col("first").alias("a"), F.col("last").alias("b"))))
                     .otherwise(F.transform("spans", lambda s: F.struct((F.col("first") + s["a"]).alias("a"), (F.col("first") + s["b"]).alias("b")))).alias("spans"))
             .where(F.size("spans") > 0))
    large = keys.where(spread).select("key")
    if not large.isEmpty():
        windows = saved(_windows_alone(known, found.join(large, "key"), window), "single-windows")
        least = saved(windows.groupBy("hash").agg(F.min("doc_id").alias("from"), F.max("doc_id").alias("to")).where("from < to"), "shared-windows")
        marks = marks.unionByName(windows.join(least, "hash").where(F.col("doc_id") > F.col("from"))
                                  .select("doc_id", "version", F.array(F.struct(F.col("start").alias("a"), F.col("start").alias("b"))).alias("spans")))
    marks = marks.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("marks"))

    def run(batches):
        for batch in batches:
            for some in slices(batch):
                rows = []
                for doc_id, text, marked in zip(*(some.column(c).to_pylist() for c in ("doc_id", "text", "marks"))):
                    words = text.encode("utf-8", "surrogatepass").split()
                    edge = np.zeros(len(words) + 1, np.int32)
                    for m in marked or ():
                        edge[m["a"]] += 1
                        edge[m["b"] + window] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if marked else words)
                    rows.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "surrogatepass") if texts else None))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())[:5 if texts else 4]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)],
                                                 names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"][:len(types)])

    return own.join(marks, ["doc_id", "version"], "left").select("doc_id", "text", "marks").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * texts)


def run_remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier document holds are removed."""
    return remove_passages(read_documents(spark, folder))
