"""Row-preserving Arrow batches, saved intermediate tables, and word hashing for text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as Parquet under the cluster's shared folder and read it back, which cuts its lineage."""
    folder = f"{run_folder(frame.sparkSession, job)}/table"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about ``size`` bytes in a text column, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def add_columns(frame: DataFrame, fields: str, start: Callable[[], Callable[[dict[str, list]], dict[str, object]]],
                reads: tuple[str, ...] = ("text",), drops: tuple[str, ...] = ()) -> DataFrame:
    """``frame`` with columns computed batch by batch in Python; no shuffle, rows and other columns untouched.

    ``start()`` runs once per task and returns the function that maps the columns named in ``reads``
    (as lists) to the new columns. A column of ``frame`` named like a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new} | {d.lower() for d in drops}
    kept = [f for f in frame.schema if f.name.lower() not in names]
    schema = StructType([*kept, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(new).types
        compute = start()
        for batch in batches:
            made = compute({name: batch.column(name).to_pylist() for name in reads})
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(made[f.name], type=t) for f, t in zip(new, types)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    needed = list(dict.fromkeys([f.name for f in kept] + list(reads)))
    return frame.select(*[f"`{c}`" for c in needed]).mapInArrow(run, schema)


# Word hashing. A word's hash is a polynomial in its bytes modulo 2^64, read off a running sum over the
# whole text, so a text costs a few array operations however many words it has.
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    have = known.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        known[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words lie between ASCII white space."""
    edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    return edge[::2], edge[1::2]


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text`` (between ASCII white space), A-Z read as a-z."""
    raw = text_bytes(text)
    if not len(raw):
        return np.empty(0, np.uint64)
    start, end = word_bounds(raw)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LOWER[raw] * _powers(_BASE, len(raw)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(raw))[start])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, an empty one has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    runs = np.full(last, width, np.uint64)
    for k in range(width):
        runs = runs * _BASE + words[k:k + last]
    return np.unique(mix(runs))
