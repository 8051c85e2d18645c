"""Mix sources to target weights by repeating and sampling whole documents.

Sizes are summed per source, weights turn into a target per source, and each document is taken
``floor(rate)`` times plus once more with the probability of the remaining fraction. The coin is
a hash of a seed, the document's id and its text, so a rerun or a retried task takes the same
documents. A source of few or very uneven documents can miss its target by chance, so one pass adds
up what each of several fixed seeds would take, and every source uses its best one. Everything is
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.session import materialise

WEIGHTS = (5.0, 2.0, 1.0)
VOLUME = 1.5
MOST_REPEATS = 2.0
SEEDS = 16


def word_count(text: Column | str) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """One row (source, source_size, target) per source of a table with columns source and size.

    Sources in code-point order, null last, take the weights in turn. They share ``volume`` times
    all sizes by weight. No target exceeds ``most_repeats`` times its source's size; what is left
    over is shared again by weight among the others. That fixed point is found in one pass:
    ordered by size per weight, the sources that reach their limit come first.
    """
    totals = materialise(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    # From here on there is one row per source, so single-task windows are cheap.
    turn = F.pmod(F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    every = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    order = W.orderBy("fill", F.asc_nulls_last("source"))
    place = F.row_number().over(order)
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(0, W.unboundedFollowing)
    ranked = (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(volume)))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("place", place)
    )
    # The first source whose limit lies above the level sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("place", "level"))).over(every)["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def plan_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    most_repeats: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each row: (doc_id, text_key, size, source_size, target, copies).

    A null text has size 0 and a null source is a source of its own. Repeated rows share one coin,
    so all of them are taken equally often. An empty table gives no rows.
    """
    sized = _sized(docs, doc_id, text, source)
    rates = _rates(sized, weights, volume, most_repeats, seed)
    copies = _copies(F.col("__seed"), F.col("doc_id"), F.col("text_key"))
    return sized.join(rates, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "text_key", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    most_repeats: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs``, each as often as ``plan_copies`` says, with all their columns.

    The rates of all sources are computed first; the rows then stream through one join with that
    small table.
    """
    sized = _sized(docs, doc_id, text, source)
    rates = _rates(sized, weights, volume, most_repeats, seed).select("__source", "__rate", "__seed")
    copies = _copies(F.col("__seed"), F.col(f"`{doc_id}`"), F.xxhash64(F.col(f"`{text}`")))
    taken = docs.join(rates, F.col(f"`{source}`").eqNullSafe(F.col("__source")))
    repeated = taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    sized = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{source}`").alias("source"),
        F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
        word_count(F.col(f"`{text}`")).alias("size"),
    )
    return materialise(sized, "sizes")


def _rates(sized: DataFrame, weights: Sequence[float], volume: float, most_repeats: float, seed: int) -> DataFrame:
    """The targets as a stored table, with the rate and the seed by which each source's documents are taken."""
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats))))
    targets = source_targets(sized, weights, volume, most_repeats).withColumnRenamed("source", "__source")
    targets = materialise(targets.withColumn("__rate", F.coalesce(rate, F.lit(0.0))), "targets")
    seeds = [F.lit(seed + k).cast("long") for k in range(SEEDS)]
    taken = [F.sum(F.col("size") * _copies(s, F.col("doc_id"), F.col("text_key"))) for s in seeds]
    tried = sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).groupBy(*targets.columns).agg(
        F.array(*taken).alias("taken")
    )
    missed = [F.struct(F.abs(F.col("taken")[k] - F.col("target")).alias("by"), s.alias("seed")) for k, s in enumerate(seeds)]
    return materialise(tried.withColumn("__seed", F.array_min(F.array(*missed))["seed"]).drop("taken"), "rates")


def _copies(seed: Column, doc_id: Column, text_key: Column) -> Column:
    """``__rate`` rounded down, plus one if a hash falls into the remaining fraction."""
    drawn = F.pmod(F.xxhash64(seed, doc_id, text_key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor("__rate")
    return (whole + (drawn < F.col("__rate") - whole).cast("long")).cast("int")
