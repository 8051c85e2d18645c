"""Dense, consecutive surrogate keys in natural-key order, at any scale.

``row_number()`` over an unpartitioned window would move every row into one
task. Instead the rows are range-partitioned on the order key and sorted within
each partition; each row gets its position inside its partition, and each
partition an offset equal to the row count of all partitions before it. The
range bounds are sampled, so the tagged rows are written once to the shared
checkpoint folder (one pass, unlike ``checkpoint()``, which computes its input
twice) before they are counted: the counts and the
positions then come from the same materialised rows, and a lost executor cannot
make them disagree. Only the row count of each partition reaches the driver;
the offsets return to the tasks as a literal array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import clean_text
from starforge.session import materialise

_PART = "__key_part"
_POS = "__key_pos"


def _target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, … following ``order_by`` ascending.

    ``order_by`` must identify rows uniquely (a natural key, or a key plus a
    date); text compares by code point. The result is independent of how the
    input is partitioned or ordered. ``start`` may be a one-row scalar column
    expression such as a literal.
    """
    n = partitions or _target_partitions(df)
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    tagged = (
        df.repartitionByRange(n, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    tagged = materialise(tagged, "keys")
    # monotonically_increasing_id is (partition << 33) + position in partition.
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = dict(tagged.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    start_col = start if isinstance(start, Column) else F.lit(start)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1) if offsets else F.lit(0)
    keyed = tagged.withColumn(name, (start_col.cast("long") + offset + local).cast("long"))
    return keyed.drop(_PART, _POS)


def delivery_order_keys(delivered: DataFrame, key: str, name: str) -> DataFrame:
    """Number the ids of delivered CSV or Parquet files 1, 2, … by the first row that carries each.

    Files count in ascending order of path, rows in their stored order, however Spark splits the
    files. Ids are trimmed; null and blank ones are skipped. Rows added at the end of a delivery
    leave earlier keys as they are. Columns: ``key`` and ``name``.
    """
    # A task reads each of its blocks from start to end, so within a block its row ids ascend.
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = delivered.select(clean_text(key).alias(key), place.alias("place")).where(F.col(key).isNotNull())
    first = rows.groupBy(key).agg(F.min("place").alias("place")).select(key, "place.*")
    return assign_surrogate_keys(first, ["file", "block", "row"], name).select(key, name)
