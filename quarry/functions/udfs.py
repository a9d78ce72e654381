"""Shapes for a caller's own Python logic, all Arrow-batched (never row at a time).

Every report in this package uses built-in functions; these shapes are for
logic that built-ins cannot express:

* ``vectorized``   a scalar function over whole column batches
* ``fold_by_key``  a fold per key with a partial step: a Python fold of each
                   Arrow batch, then a built-in combine of the partial results
                   (the seq / combine pair of a keyed aggregation)
* ``grouped_fold`` a fold of each group's values to one value (no partial step,
                   so each group's values meet in one task; keep groups bounded)
* ``per_group``    a function from each group's rows to zero or more rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn`` (Series -> Series of the same length) as a scalar Pandas UDF."""
    def batch(values: pd.Series) -> pd.Series:
        return fn(values)
    return F.pandas_udf(batch, return_type)


def fold_by_key(df: DataFrame, key: str, value: str, seq: Callable[[pd.Series], float] | str,
                combine: Callable[[Column], Column], name: str, partial_type: str = "double") -> DataFrame:
    """Fold ``value`` per ``key``: ``seq`` folds each key's values within one Arrow batch
    (one pandas group-by per batch, not one Python call per key), and ``combine``
    (a built-in aggregate such as ``F.sum``) merges the partial results with map-side
    combining, so a hot key never meets in one Python worker. ``seq`` may be a
    pandas aggregation name (``"sum"``, ``"max"``) to stay vectorized inside pandas.
    """
    key_type = dict(df.dtypes)[key]

    def partials(batches):
        for pdf in batches:
            folded = pdf.groupby(key, dropna=False)[value].agg(seq).reset_index()
            yield folded.rename(columns={value: "_partial"})

    parts = df.select(key, value).mapInPandas(partials, f"{key} {key_type}, _partial {partial_type}")
    return parts.groupBy(key).agg(combine(F.col("_partial")).alias(name))


def grouped_fold(fn: Callable[[pd.Series], float], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn`` (Series -> one value) as a grouped-aggregate Pandas UDF for ``groupBy().agg``."""
    def fold(values: pd.Series) -> float:
        return fn(values)
    return F.pandas_udf(fold, return_type)


def per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
              schema: str) -> DataFrame:
    """Apply ``fn`` to each group's rows (one pandas DataFrame per group) and union the results."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
