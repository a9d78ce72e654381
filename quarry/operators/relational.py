"""Relational building blocks: dedupe, dimension joins and bag set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for dumps where rows sharing the key are exact copies.

    Shuffles on the key with map-side partial aggregation, so repeated rows
    collapse before they cross the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """A join condition equating ``columns`` of both sides, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that the sides hold in different numbers, with how many ``more`` the left one has (NULL equals NULL)."""
    counted = left.withColumn("more", F.lit(1)).union(right.select(*left.columns).withColumn("more", F.lit(-1)))
    return counted.groupBy(*left.columns).agg(F.sum("more").alias("more")).where("more <> 0")


def bag_subtract(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``, duplicates of ``left`` kept.

    This is the subtraction of pair datasets (not SQL ``EXCEPT ALL``, which
    would cancel one left row per right row): a left row survives, with all its
    copies, whenever no right row equals it. NULLs compare equal.
    """
    cols = list(columns or left.columns)
    right_keys = right.select(*cols).distinct()
    return left.join(right_keys, null_safe_match(left, right_keys, cols), "left_anti")


def membership_flags(first: DataFrame, second: DataFrame, key: str,
                     first_flag: str, second_flag: str) -> DataFrame:
    """One row per key found in either input, with a flag for each side.

    Union, intersection and one-sided difference of the two key sets are all
    filters on the flags, computed with a single shuffle on the key.
    """
    tagged = (first.select(F.col(key), F.lit(True).alias(first_flag), F.lit(False).alias(second_flag))
              .unionByName(second.select(F.col(key), F.lit(False).alias(first_flag),
                                         F.lit(True).alias(second_flag))))
    return tagged.groupBy(key).agg(F.max(first_flag).alias(first_flag),
                                   F.max(second_flag).alias(second_flag))


def _null_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    for field in like.schema.fields:
        df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df


def outer_join_in_parts(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                        how: str = "left") -> DataFrame:
    """A left or full outer equi-join written as an inner join plus anti joins.

    Adaptive execution splits a hot key on both sides of an inner join, but
    never on the side whose unmatched rows an outer join must add. Here the
    matched rows come from an inner join, and the unmatched rows of each kept
    side from an anti join against the other side's distinct keys, which can
    hold no hot key. Column names of the two sides must differ.
    """
    if how not in ("left", "full"):
        raise ValueError("how is 'left' or 'full'")
    matched = left.join(right, left[left_on] == right[right_on], "inner")
    right_keys = right.select(F.col(right_on).alias("_key")).distinct()
    left_only = _null_columns(left.join(right_keys, left[left_on] == right_keys["_key"], "left_anti"), right)
    result = matched.unionByName(left_only)
    if how == "full":
        left_keys = left.select(F.col(left_on).alias("_key")).distinct()
        right_only = right.join(left_keys, right[right_on] == left_keys["_key"], "left_anti")
        result = result.unionByName(_null_columns(right_only, left))
    return result
