"""Ranking, top-k and row numbering.

Ties matter here: ``rank`` leaves gaps after ties, ``dense_rank`` ranks
distinct values (so every row tied at a cut is kept), and ``row_number`` is
made repeatable by ending its ordering with a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_root


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# A group with more rows than this is numbered across many tasks instead of
# in one window task. Hot groups number at most total_rows / HOT_GROUP_ROWS,
# which bounds the key list that is gathered and broadcast. A session can
# change it with the setting ``quarry.hotGroupRows``.
HOT_GROUP_ROWS = 2_000_000
HOT_GROUP_ROWS_SETTING = "quarry.hotGroupRows"


def hot_groups(df: DataFrame, group: Sequence[str], hot_rows: int) -> DataFrame | None:
    """Keys of the groups holding more than ``hot_rows`` rows, or None when there are none.

    One aggregation with per-task partial counts over the group columns only;
    at most ``rows / hot_rows`` keys can qualify, so the gathered key list is
    small by construction.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    keys = [tuple(r)[:-1] for r in sizes.where(F.col("_rows") > hot_rows).collect()]
    if not keys:
        return None
    return df.sparkSession.createDataFrame(keys, df.select(*group).schema)


def split_hot_groups(df: DataFrame, group: Sequence[str], hot_rows: int | None = HOT_GROUP_ROWS):
    """(rows of ordinary groups, rows of hot groups, hot keys); the last two are None if none is hot.

    Both sides are filtered against the broadcast hot-key list, which keeps
    each side's partitioning, so ordinary groups keep their one-shuffle plan.
    """
    if hot_rows == HOT_GROUP_ROWS:
        hot_rows = int(df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(HOT_GROUP_ROWS)))
    hot = hot_groups(df, group, hot_rows) if hot_rows is not None else None
    if hot is None:
        return df, None, None
    keys = F.broadcast(hot.toDF(*[f"_hot_{g}" for g in group]))
    # NULL is a group key like any other, so keys match null-safely.
    cond = [df[g].eqNullSafe(keys[f"_hot_{g}"]) for g in group]
    return df.join(keys, cond, "left_anti"), df.join(keys, cond, "left_semi"), hot


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``1 +`` the number of rows of the group ordered strictly before the row (gaps after ties)."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*group).orderBy(*order)))


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """1-based position inside the group; ``order`` must end with a unique key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def _numbered_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows with a global number ``_g`` in (group, order) order and their group's first number ``_g0``.

    The group starts hold one row per group; callers pass only hot groups,
    whose count is bounded, so the starts are broadcast.
    """
    numbered = global_row_number(df, [*[F.col(g).asc() for g in group], *order], "_g")
    starts = (numbered.groupBy(*group).agg(F.min("_g").alias("_g0"))
              .toDF(*[f"_start_{g}" for g in group], "_g0"))
    cond = [numbered[g].eqNullSafe(starts[f"_start_{g}"]) for g in group]
    joined = numbered.join(F.broadcast(starts), cond)
    return joined.drop(*[f"_start_{g}" for g in group])


def position_within_spread(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                           name: str) -> DataFrame:
    """``position_within`` for very large groups: numbered across many tasks, not one window task."""
    located = _numbered_groups(df, group, order)
    return located.withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int")).drop("_g", "_g0")


def rank_within_spread(df: DataFrame, group: Sequence[str], order: Sequence[Column], values: Sequence[str],
                       unique: Sequence[str], name: str) -> DataFrame:
    """``rank_within`` for very large groups, computed across many tasks.

    ``values`` are the columns whose equality makes a tie and ``unique`` the
    columns that identify a row. A row's rank is the first global number of
    its tie minus the first number of its group, plus one.
    """
    located = _numbered_groups(df, group, [*order, *[F.col(c).asc() for c in unique]])
    keys = [*group, *values]
    ties = located.groupBy(*keys).agg(F.min("_g").alias("_t0"))
    cond = [located[k].eqNullSafe(ties[k]) for k in keys]
    joined = located.join(ties, cond).select(located["*"], ties["_t0"])
    return joined.withColumn(name, (F.col("_t0") - F.col("_g0") + 1).cast("int")).drop("_g", "_g0", "_t0")


def dense_top_n(df: DataFrame, group: Sequence[str], value: str, n: int, name: str) -> DataFrame:
    """All rows whose ``value`` is among the group's ``n`` highest distinct values.

    Only distinct values are ranked; the rows are found by joining the best ones
    back, so a group of any size and any number of ties is spread over tasks.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    values = df.where(F.col(value).isNotNull()).select(*group, value).distinct()
    return with_value_ranks(df, values.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n), [*group, value], name)


def with_value_ranks(df: DataFrame, ranks: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows of ``df`` with the rank that ``ranks`` holds for their ``keys`` (NULL equals NULL); other rows go."""
    ranks = ranks.select(*[F.col(k).alias(f"_ranked_{k}") for k in keys], name)
    return df.join(ranks, [df[k].eqNullSafe(ranks[f"_ranked_{k}"]) for k in keys]).select(df["*"], name)


def rank_by_value(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """``1 +`` the number of rows of the group with a higher ``value`` (gaps after ties, NULL last).

    Rows are counted per distinct value first and only the counts are ranked,
    so no group has to fit in one task.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(name, F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + 1)
    return with_value_ranks(df, ranks, [*group, value], name)


def exact_median(df: DataFrame, group: Sequence[str], value: str, rows: str, median: str) -> DataFrame:
    """Number of non-NULL values per group as ``rows`` and their exact ``median`` (the mean of the two middle ones if even).

    Rows are counted per distinct value first and only the counts are ordered, so no group has to fit in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    placed = counts.select("*", F.sum("_rows").over(whole.orderBy(value)).alias("_last"), F.sum("_rows").over(whole).alias("_all"))

    def value_at(place: Column) -> Column:
        return F.sum(F.when((F.col("_last") >= place) & (F.col("_last") - F.col("_rows") < place), F.col(value)))

    middle = (value_at(F.floor((F.col("_all") + 1) / 2)) + value_at(F.floor(F.col("_all") / 2) + 1)) / 2
    return placed.groupBy(*group).agg(F.max("_all").alias(rows), middle.alias(median))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a partial top-k per task, not a full sort."""
    return df.orderBy(*_cols(order)).limit(k)


def numbered_top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "position") -> DataFrame:
    """Top ``k`` rows with their 1-based position; ``order`` must end with a unique key."""
    best = top_k(df, order, k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in one global order without a single-task window.

    Rows are range-partitioned on the ordering (boundaries come from a sample,
    so a heavily repeated value is split on the tie-breaking columns) and
    sorted inside each range. Each row's number is its place inside its range
    plus the row count of all earlier ranges; only the per-range counts, one
    row per range, are gathered. ``order`` must end with a unique key so the
    numbering is repeatable.

    Range boundaries come from a sample, and a recomputed shuffle may deliver
    rows in another order, so the numbered ranges are checkpointed to the
    shared checkpoint folder once; the counts and the numbering both read that
    copy and always agree (the copy also survives lost executors).
    """
    spark = df.sparkSession
    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = (ranged.withColumn("_range", F.spark_partition_id())
             .withColumn("_place", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_range").cast("long"), 33))).checkpoint(eager=True)
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_range")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("long"))
            .drop("_range", "_place", "_offset"))
