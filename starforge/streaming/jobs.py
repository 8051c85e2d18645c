"""Named streaming jobs over a folder of delivered tables.

Each job streams a delivered table in arrival order, in loads of two years, until
it has caught up, then returns the table its sink maintains. Every job keeps
its state, checkpoint and outputs below a fresh folder of the shared checkpoint
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import model
from starforge.plans.model import read_source
from starforge.session import new_work_dir
from starforge.sources.store import TableStore
from starforge.streaming.loads import stream_in_loads
from starforge.streaming.sinks import (
    CHANGES_SCHEMA,
    RAW_SALES_SCHEMA,
    ChangeFeedSink,
    DailyOnTimeSink,
    HourlyLoadSink,
    MonthlyRestatementSink,
    SilverSalesSink,
    StoreStateTotalsSink,
)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def _stream_sales(spark: SparkSession, source_dir: str, sink, store: TableStore) -> None:
    sales = spark.read.schema(RAW_SALES_SCHEMA).parquet(f"{source_dir}/raw_sales.parquet")
    stream_in_loads(sales, "loaded_at", sink, f"{store.root}/_stream")


def sales_stream_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw sales into silver sales, upserting by sale_id."""
    store = _store(spark, "stream-silver-sales")
    sink = SilverSalesSink(store)
    _stream_sales(spark, source_dir, sink, store)
    return sink.table()


def streaming_daily_sales_late_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of on-time sales from the stream; late rows are set aside."""
    store = _store(spark, "stream-daily")
    sink = DailyOnTimeSink(store)
    _stream_sales(spark, source_dir, sink, store)
    return sink.result()


def streaming_store_state_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue per store state as sales stream in."""
    store = _store(spark, "stream-state-totals")
    stores = model.silver_stores(read_source(spark, source_dir, "raw_stores"))
    sink = StoreStateTotalsSink(store, stores)
    _stream_sales(spark, source_dir, sink, store)
    return sink.result()


def late_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales kept current by restating only the months each load touches."""
    store = _store(spark, "stream-monthly")
    sink = MonthlyRestatementSink(store)
    _stream_sales(spark, source_dir, sink, store)
    return sink.result()


def change_feed_stream_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the customer change feed as a stream to the type 2 customer dimension."""
    store = _store(spark, "stream-scd2")
    customers = model.silver_customers(read_source(spark, source_dir, "raw_customers"))
    sink = ChangeFeedSink(store, model.dim_customer_initial(customers))
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{source_dir}/customer_changes.parquet")
    stream_in_loads(changes, "received_at", sink, f"{store.root}/_stream")
    return sink.finish()


def hourly_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct sales and late rows per hour of arrival, from the sales stream."""
    store = _store(spark, "stream-hourly")
    sink = HourlyLoadSink(store)
    _stream_sales(spark, source_dir, sink, store)
    return sink.result()
