"""Row and key deduplication.

Both forms are shuffle-once operators. Whole-row distinct is a hash aggregate
with a map-side partial step. Key deduplication keeps the first row of each key
under an explicit, total order; Spark plans ``row_number() = 1`` with a
partial ``WindowGroupLimit`` before the exchange, so a hot key ships at most
one row per map task instead of all of its copies. For that each task sorts all
rows it has read. Where few rows share a key this saves nothing, and a task that
reads a large file spills its rows, so such rows are shuffled as they come.

A merge of two tables shuffles only the rows of keys that both hold, unless these
are many. In the same way, a large table in which few keys repeat is deduplicated by
shuffling its keys alone, and then the rows of the repeated ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialise

#: Up to this many keys are sent to every task (some hundred MB in each executor); more are shuffled.
FEW_KEYS = 4_000_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all column values (nulls equal)."""
    return df.dropDuplicates()


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], few_copies: bool = False
) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order``.

    ``order`` must make the choice total (end with every other column) for the
    result to be independent of row order and partitioning. Null keys form one
    group, like any other value. ``few_copies`` says that most keys have one row:
    rows are then sorted once, after the shuffle, and not before it as well.
    """
    rank = "__survivor_rank"
    if few_copies:
        df = df.repartition(*keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into all of the session's shuffle partitions, however small these are.

    A grouping by ``keys`` that follows holds the keys of one partition in memory. Without this, a task
    that reads a large file first holds all of its keys, which saves nothing where few rows share one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_of_few_copies(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """:func:`first_per_key` for a large table in which few keys, and none of them null, have several rows.

    The repeated keys are found first, from the key column alone. Only their rows are shuffled; all
    others stay in the task that reads them, in the order in which they are stored.
    """
    counts = spread(df.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = materialise(counts.where(F.col("__rows") > 1).select(key), "repeated-keys")
    number = repeated.count()
    if number == 0:
        return df
    if number > FEW_KEYS:
        return first_per_key(df, [key], order, few_copies=True)
    repeated = key_lookup(repeated, number)
    best = first_per_key(df.join(repeated, key, "left_semi"), [key], order, few_copies=True)
    return df.join(repeated, key, "left_anti").unionByName(best)


def key_lookup(keys: DataFrame, number: int) -> DataFrame:
    """``keys`` for a join that leaves the other side unshuffled if their ``number`` is small."""
    return F.broadcast(keys) if number <= FEW_KEYS else keys


def merge_rows(
    stored: DataFrame, updates: DataFrame, key: str, order: Sequence[Column], common: DataFrame, number: int
) -> DataFrame:
    """One row per key of two tables that each hold a key once: the first under ``order``.

    ``common`` holds the ``number`` keys, none of them null, that occur in both tables. If they are
    few, only their rows are shuffled and compared; all others stay in the task that reads them.
    """
    rows = stored.unionByName(updates)
    if number == 0:
        return rows
    if number > FEW_KEYS:
        return first_per_key(rows, [key], order, few_copies=True)
    common = key_lookup(common, number)
    best = first_per_key(rows.join(common, key, "left_semi"), [key], order, few_copies=True)
    return rows.join(common, key, "left_anti").unionByName(best)


def survivor_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls last, over ``columns`` in the given order."""
    return [F.col(c).asc_nulls_last() for c in columns]


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct row, or with ``keys`` one row per key.

    The survivor of a key is the first row under ``order_by``, then every
    other column ascending, nulls last, so the choice is the same on every run.
    """
    if not keys:
        return distinct_rows(df)
    rest = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, [*(order_by or []), *survivor_order(rest)])
