"""Mixing sources to target weights along a training run, with DataFrame operations only.

Every source gets a target number of words. Its documents are lined up in a fixed random order and read
from the start, more than once if the target exceeds the source, until the target is met. When in the run
a document comes is found by inverting its source's cumulative demand under a weight that changes with time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import read_documents, saved

WORD = r"[^\x20\x09-\x0D]+"
# Sources in code point order (NULL last) weigh this much, repeating.
WEIGHTS = (5, 2, 1)
# Words that the mix takes, as a share of all words, and at most of one source's words.
TOTAL_SHARE, SOURCE_SHARE = 1.5, 2.0
# A weight starts the run at this multiple of its mean and reaches 2 less this at the end, in a straight
# line: heavy sources gain with time, light ones fade.
START = {5: 0.5, 2: 1.0, 1: 1.5}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order_key() -> Column:
    return F.xxhash64("doc_id", "size", F.lit("mix"))


def _slice(key: Column) -> Column:
    """One of 4,096 consecutive slices of the order, so that no source is lined up in a single task."""
    return F.shiftright(key, 52)


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``weight`` and ``target`` words; one row each, from ``source`` and ``size``.

    Targets share ``TOTAL_SHARE`` of all words by weight. None exceeds ``SOURCE_SHARE`` of its source; what
    is over goes to the others by weight. That level is found in one go: with the sources ordered by
    the room they have for their weight, it is the highest share per weight left after filling those before.
    """
    everything = Window.partitionBy()
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_room = Window.partitionBy().orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
            .withColumn("room", F.col("source_size") * SOURCE_SHARE)
            .withColumn("filled", F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room"))
            .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max((F.sum("source_size").over(everything) * TOTAL_SHARE - F.col("filled")) / F.col("open")).over(everything))
            .select("source", "source_size", "weight", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, sized: DataFrame | None = None) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``size`` in words) with what the mix takes of each document.

    Adds ``source_size`` and ``target`` of the source; ``taken`` (words, repeats counted; the document at
    which a target is met counts up to there), ``position``, the point of the run from 0 to 1 at which the
    document first comes (NULL if it never does), and ``positions``, one for each time that at least half
    of it is taken. ``sized``: the same rows with few columns, if at hand.
    A NULL source is a source of its own. Documents without words are never taken. Columns of ``docs``
    with these names are replaced. Equal ids and sizes are interchangeable, so reruns agree.
    """
    sized = (docs if sized is None else sized).select("doc_id", "source", "size")
    slices = sized.groupBy("source", _slice(_order_key()).alias("slice")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    targets = source_targets(sized)
    plan = slices.join(targets, slices["of"].eqNullSafe(targets["source"])).select(F.struct("*").alias("plan")) \
        .select(F.struct(F.col("plan.of").alias("source")).alias("_of"), F.col("plan.slice").alias("_slice"),
                F.struct("plan.before", "plan.source_size", "plan.weight", "plan.target").alias("_plan"))

    # Within a struct a NULL source equals a NULL source, so both sides join on plain columns. The sums below
    # run over the same columns: the texts are shuffled once for both.
    own = [c for c in docs.columns if c.lower() not in ("source_size", "target", "taken", "position", "positions")]
    keyed = docs.select(*own, F.struct("source").alias("_of"), _order_key().alias("_key")).withColumn("_slice", _slice(F.col("_key")))
    lined_up = keyed.join(plan, ["_of", "_slice"])
    ahead = Window.partitionBy("_of", "_slice").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    target, whole = F.col("_plan.target"), F.col("_plan.source_size")
    start = F.col("_start")

    def taken_in(reading: int) -> Column:
        """Words taken when the source is read for the first (0) or a later time."""
        return F.greatest(F.lit(0), F.least(F.col("size"), F.floor(target) - start - whole * reading))

    slope = {w: F.lit(2 - 2 * s) for w, s in START.items()}
    first = F.element_at(F.create_map(*[F.lit(x) for ws in START.items() for x in ws]), F.col("_plan.weight"))
    change = F.element_at(F.create_map(*[x for w, s in slope.items() for x in (F.lit(w), s)]), F.col("_plan.weight"))

    def position(reading: int) -> Column:
        """Demand up to time t is first * t + change * t^2 / 2, of 1 in all; solved for t."""
        demand = F.least((start + whole * reading) / target, F.lit(1.0))
        return 2 * demand / (first + F.sqrt(first * first + 2 * change * demand))

    readings = range(int(-(-SOURCE_SHARE // 1)))
    taken = sum((taken_in(k) for k in readings[1:]), taken_in(0)).cast("long")
    positions = F.filter(F.array(*[F.when((taken_in(k) > 0) & (2 * taken_in(k) >= F.col("size")), position(k)) for k in readings]), F.isnotnull)
    return (lined_up.withColumn("_start", F.col("_plan.before") + F.sum("size").over(ahead) - F.col("size"))
            .select(*own, whole.alias("source_size"), target.alias("target"), taken.alias("taken"),
                    F.when(taken > 0, position(0)).alias("position"), positions.alias("positions")))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sorted by position, so that the files read in order follow the run; documents never taken last."""
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def as_mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix of their sources takes them, in training order.

    Only whole documents are put out: one at which a target is met comes if at least half of it is due.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    few = saved(sized.select("doc_id", "source", "size"), "sizes")
    mixed = mix_sources(sized, few).select(*[f"`{c}`" for c in docs.columns if c.lower() != "position"], F.explode("positions").alias("position"))
    return mixed.orderBy("position", "doc_id").select(*[f"`{c}`" for c in mixed.columns if c != "position"])


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by source takes of each, in training order."""
    docs = read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return in_training_order(mix_sources(saved(docs, "sizes")))
