"""Keyed merges into bucketed tables, the building block of every streaming sink.

A batch of cleaned rows is merged into a stored table by key under the
survivor rule (the latest delivery of a sale wins). The table is partitioned
by a hash bucket of the key, so a key never changes partition and only the
buckets the batch touches are rewritten, as a new version that readers see
whole or not at all.

Before a batch publishes, the version it starts from is recorded under the
batch's id. A batch replayed after a failure merges into that same version
again, so it finds the same replaced rows as the first time, even if the
first attempt had already published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedup import first_of_few_copies, key_lookup, merge_rows
from starforge.session import materialise
from starforge.sources import fs
from starforge.sources.store import TableStore

BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def with_bucket(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def version_before(store: TableStore, layer: str, name: str, batch_id: int) -> str | None:
    """The version that was current when this batch of this stream was first merged."""
    # Spark keeps a stream's id in its checkpoint; another stream counts its batches anew.
    stream = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    record = f"{store.table_dir(layer, name)}/_batches/{stream}-{batch_id}"
    known = fs.read_text(store.spark, record)
    if known is None:
        known = store.version(layer, name) or ""
        fs.write_text_atomic(store.spark, record, known)
    return known or None


def _buckets_of(store: TableStore, layer: str, name: str, buckets: int) -> int:
    """The number of buckets that the table was created with; ``buckets`` creates it."""
    folder = f"{store.table_dir(layer, name)}/_buckets"
    known = fs.newest_record(store.spark, folder)
    if known is None:
        fs.add_record(store.spark, folder, str(buckets))
    return int(known or buckets)


def merge_by_key(
    store: TableStore,
    layer: str,
    name: str,
    updates: DataFrame,
    key: str,
    order: Sequence[Column],
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Merge the batch ``updates`` into the bucketed table ``layer.name``.

    Returns the stored rows of the batch's keys before and after the merge. ``buckets`` counts for
    a new table; a table keeps the number it was created with.
    """
    buckets = _buckets_of(store, layer, name, buckets)
    base = version_before(store, layer, name, batch_id)
    latest = first_of_few_copies(updates, key, order)
    updates = materialise(with_bucket(latest, key, buckets), f"updates-{name}")
    touched = [str(r[0]) for r in updates.select(BUCKET).distinct().collect()]
    if base is None:
        store.publish_partitions(updates, layer, name, BUCKET)
        return updates.limit(0), updates
    current = store.read_partitions(layer, name, touched, base)
    common = materialise(current.select(key).join(updates.select(key), key, "left_semi"), f"common-{name}")
    number = common.count()
    store.publish_partitions(merge_rows(current, updates, key, order, common, number), layer, name, BUCKET)
    common = key_lookup(common, number)
    # Updates of new keys are stored as they are, so only the rows of common keys are looked up.
    compared = store.read_partitions(layer, name, touched).join(common, key, "left_semi")
    after = updates.join(common, key, "left_anti").unionByName(compared)
    return current.join(common, key, "left_semi"), after
