"""Structured Streaming jobs over the sales and change feeds.

Each job reads a folder of Parquet files as a stream with a declared schema
and processes micro-batches with ``foreachBatch``. Spark's checkpoint records
the offsets of every batch, and each sink is idempotent: it merges the batch
into a stored state under an order-independent rule and changes its report
by the difference, so a batch replayed after a failure changes
nothing, and the final tables do not depend on how the feed was split.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starforge import retail
from starforge.operators import scd2
from starforge.operators.clean import typed_rows
from starforge.operators.loads import hourly_volume, is_late
from starforge.sources import fs
from starforge.sources.store import TableStore
from starforge.session import materialise
from starforge.streaming.merge import BUCKET, DEFAULT_BUCKETS, merge_by_key, version_before

RAW_SALES_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("sale_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("store_id", StringType()),
        StructField("quantity", StringType()),
        StructField("unit_price", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
CHANGES_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("change_date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files in ``folder`` and below whose names match ``glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _semi(rows: DataFrame, keys: DataFrame, col: str, key_col: str) -> DataFrame:
    """Rows whose ``col`` is among ``keys`` (null matches null)."""
    k = keys.select(F.col(key_col).alias("__k"))
    return rows.join(k, rows[col].eqNullSafe(k["__k"]), "left_semi")


def _anti(rows: DataFrame, keys: DataFrame, col: str, key_col: str) -> DataFrame:
    """Rows whose ``col`` is not among ``keys`` (null matches null)."""
    k = keys.select(F.col(key_col).alias("__k"))
    return rows.join(k, rows[col].eqNullSafe(k["__k"]), "left_anti")


def clean_sales_batch(batch: DataFrame) -> DataFrame:
    """A raw sales batch typed as silver, rows without keys dropped."""
    return typed_rows(batch, retail.SALES).dropna(how="any", subset=list(retail.SALES.required))


class SilverSalesSink:
    """Upsert each batch into silver sales by ``sale_id`` (latest delivery wins).

    ``buckets`` fixes the hash partitioning of the stored state when it is
    first created; size it so one bucket is a comfortable task (thousands for
    a table of many terabytes).
    """

    def __init__(self, store: TableStore, buckets: int = DEFAULT_BUCKETS):
        self.store = store
        self.buckets = buckets

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        cleaned, spec = clean_sales_batch(batch), retail.SALES
        return merge_by_key(
            self.store, "silver", "sales", cleaned, spec.key, spec.survivor_order(), batch_id, self.buckets
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)

    def table(self) -> DataFrame:
        return self.store.read_partitions("silver", "sales").drop(BUCKET)


class _TotalsSink(SilverSalesSink):
    """Merge into silver sales, and keep totals per group current by what the merge changed.

    The rows that a batch replaced are taken from the totals and the rows it stored are added, so
    a batch reads neither other sales nor their groups. A batch starts from the totals of the
    version recorded under its id; one that is replayed after a failure gives the same totals again.
    """

    report: str
    group: str
    count: str

    def group_of(self, rows: DataFrame) -> DataFrame:
        """The rows that count, with their report group in the column ``group``."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        base = version_before(self.store, "gold", self.report, batch_id)
        before, after = self.merge(batch, batch_id)
        self.side_output(batch, batch_id)
        parts = [self._signed(before, -1), self._signed(after, 1)]
        if base is not None:
            parts.append(self.store.read("gold", self.report, base))
        totals = reduce(DataFrame.unionByName, parts).groupBy(self.group).agg(
            F.sum(self.count).alias(self.count), F.sum("priced").alias("priced"),
            F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
        )
        self.store.publish(totals.where(F.col(self.count) > 0), "gold", self.report)

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        amount = F.coalesce(F.col("sales_amount"), F.lit(0)).cast("decimal(38,2)")
        return self.group_of(rows).groupBy(self.group).agg(
            (sign * F.count(F.lit(1))).alias(self.count), (sign * F.count("sales_amount")).alias("priced"),
            (sign * F.sum(amount)).cast("decimal(38,2)").alias("total_sales"),
        )

    def side_output(self, batch: DataFrame, batch_id: int) -> None:
        return None

    def result(self) -> DataFrame:
        """One row per group with a sale; the total is null where no sale has an amount."""
        total = F.when(F.col("priced") > 0, F.col("total_sales")).alias("total_sales")
        return self.store.read("gold", self.report).select(self.group, self.count, total)


class DailyOnTimeSink(_TotalsSink):
    """Daily revenue of sales that arrived on time; later rows go to a side table."""

    report, group, count = "daily_on_time_sales", "sale_date", "sales"

    def group_of(self, rows: DataFrame) -> DataFrame:
        return rows.where(~is_late(F.col("sale_date"), F.col("loaded_at")) & F.col("sale_date").isNotNull())

    def side_output(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_sales_batch(batch)
        late = cleaned.where(F.col("sale_date").isNull() | is_late(F.col("sale_date"), F.col("loaded_at")))
        self.store.replace_partitions(late.withColumn("batch_id", F.lit(batch_id)), "silver", "late_sales", ["batch_id"])

    def late_rows(self) -> DataFrame:
        return self.store.read("silver", "late_sales")


class StoreStateTotalsSink(_TotalsSink):
    """Running revenue per store state."""

    report, group, count = "store_state_totals", "store_state", "transactions"

    def __init__(self, store: TableStore, stores: DataFrame, buckets: int = DEFAULT_BUCKETS):
        super().__init__(store, buckets)
        self.stores = stores.select("store_id", F.col("state").alias("store_state"))

    def group_of(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.stores, "store_id", "left")


class MonthlyRestatementSink(_TotalsSink):
    """Monthly sales, restated for the months that a load batch touches."""

    report, group, count = "monthly_sales", "month", "transactions"

    def group_of(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", F.trunc("sale_date", "month"))

    def side_output(self, batch: DataFrame, batch_id: int) -> None:
        last = batch.agg(F.max("loaded_at")).first()[0]
        record = {"batch_id": batch_id, "loaded_until": last.isoformat() if last else None}
        fs.add_record(self.store.spark, f"{self.store.root}/_state/last_batch", json.dumps(record))


class HourlyLoadSink:
    """Raw rows, distinct sales and late rows per arrival hour, kept current as loads stream in.

    Raw rows are counted as delivered, repeats included, so each batch is
    stored as received, partitioned by load month and batch id: a replayed
    batch overwrites its own partitions instead of adding rows twice. The
    hours a batch touches are recomputed from the stored rows of their load
    months only.
    """

    report = "hourly_load_volume"

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sale_id", "sale_date", "loaded_at").withColumn("load_month", F.trunc(F.to_date("loaded_at"), "month"))
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        self.store.replace_partitions(rows, "bronze", "raw_sales_loads", ["load_month", "batch_id"])
        hour = F.date_trunc("hour", "loaded_at")
        touched = materialise(batch.select(hour.alias("window_start")).distinct(), "touched-hours")
        # Load months are few (one per calendar month), so they prune the stored partitions.
        months = [r[0] for r in touched.select(F.trunc(F.to_date("window_start"), "month")).distinct().collect()]
        stored = self.store.read("bronze", "raw_sales_loads").where(F.col("load_month").isin(months))
        in_touched = _semi(stored.withColumn("__hour", hour), touched, "__hour", "window_start")
        fresh = hourly_volume(in_touched.drop("load_month", "batch_id", "__hour"))
        if self.store.exists("gold", self.report):
            old = self.store.read("gold", self.report)
            fresh = _anti(old, touched, "window_start", "window_start").unionByName(fresh)
        self.store.publish(fresh, "gold", self.report)

    def result(self) -> DataFrame:
        return self.store.read("gold", self.report)


class ChangeFeedSink:
    """Keep the type 2 customer dimension current as change rows stream in.

    Change rows are buffered per batch. A change date is applied once all of
    its rows can have arrived: rows reach the warehouse before their
    effective date, so every date up to the latest ``received_at`` seen is
    complete. Applied dates are recorded after each published dimension
    version; applying a date again would change nothing, so a replay after a
    failure is harmless. :meth:`finish` applies the dates still pending once
    the whole feed has been read.
    """

    def __init__(self, store: TableStore, initial_dimension: DataFrame):
        self.store = store
        self.spark = store.spark
        if not store.exists("gold", "dim_customer"):
            store.publish(initial_dimension, "gold", "dim_customer")

    @property
    def _state_path(self) -> str:
        return f"{self.store.root}/_state/changes"

    def _state(self) -> dict:
        text = fs.newest_record(self.spark, self._state_path)
        return json.loads(text) if text else {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), "silver", "pending_changes", ["batch_id"])
        state = self._state()
        newest = batch.agg(F.max("received_at")).first()[0]
        seen = max([v for v in (state.get("received_until"), newest.isoformat() if newest else None) if v], default=None)
        state["received_until"] = seen
        fs.add_record(self.spark, self._state_path, json.dumps(state))
        if seen is not None:
            self._apply(until=seen)

    def _apply(self, until: str | None) -> None:
        state = self._state()
        pending = self.store.read("silver", "pending_changes").drop("batch_id")
        counted = scd2.clean_change_feed(pending, "customer_id", retail.CUSTOMER_TRACKED)
        if state.get("applied_until"):
            counted = counted.where(F.col("change_date") > F.lit(state["applied_until"]).cast("date"))
        if until is not None:
            counted = counted.where(F.col("change_date").cast("timestamp") <= F.lit(until).cast("timestamp"))
        last = counted.agg(F.max("change_date")).first()[0]
        if last is None:
            return
        dim = self.store.read("gold", "dim_customer")
        new_dim, _ = scd2.apply_changes(dim, counted, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED)
        self.store.publish(new_dim, "gold", "dim_customer")
        state["applied_until"] = last.isoformat()
        fs.add_record(self.spark, self._state_path, json.dumps(state))

    def finish(self) -> DataFrame:
        """Apply every pending date (the feed is complete) and return the dimension."""
        if self.store.exists("silver", "pending_changes"):
            self._apply(until=None)
        return self.store.read("gold", "dim_customer")
