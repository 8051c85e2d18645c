"""Streaming sinks: batches arrive as files, the stream stops and restarts.

All ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from starforge import retail
from starforge.operators.clean import clean_table
from starforge.operators.loads import hourly_volume
from starforge.sources.store import TableStore
from starforge.streaming.loads import stream_in_loads
from starforge.streaming.sinks import (
    RAW_SALES_SCHEMA,
    DailyOnTimeSink,
    MonthlyRestatementSink,
    SilverSalesSink,
    StoreStateTotalsSink,
    read_stream,
    run_until_caught_up,
)
from tests.conftest import assert_same_rows

T = dt.datetime
ARROW_SALES = pa.schema(
    [("sale_id", pa.int64()), ("sale_date", pa.string()), ("customer_id", pa.string()), ("product_id", pa.string()),
     ("store_id", pa.string()), ("quantity", pa.string()), ("unit_price", pa.string()),
     ("loaded_at", pa.timestamp("us", tz="UTC"))]
)
UTC = dt.timezone.utc

BATCHES = [
    [(1, "2025-01-01", "C1", "P1", "S1", "2", "10.00", T(2025, 1, 2, tzinfo=UTC)),
     (2, "2025-01-03", "C2", "P1", "S1", "1", "4.50", T(2025, 1, 4, tzinfo=UTC))],
    [(1, "2025-01-01", "C1", "P1", "S1", "5", "10.00", T(2025, 1, 6, tzinfo=UTC)),
     (3, "2025-02-01", " C3 ", "P2", "S2", "two", "3", T(2025, 3, 1, tzinfo=UTC))],
    [(1, "2025-01-01", "C1", "P1", "S1", "9", "10.00", T(2025, 1, 3, tzinfo=UTC)),
     (4, "2025-02-02", "C4", "P2", None, "1", "1", T(2025, 2, 3, tzinfo=UTC)),
     (2, "2025-01-03", "C2", "P1", "S1", "1", "4.50", T(2025, 1, 4, tzinfo=UTC))],
]


def _write_batch(folder: str, i: int, rows) -> None:
    table = pa.Table.from_pylist([dict(zip(ARROW_SALES.names, r)) for r in rows], schema=ARROW_SALES)
    pq.write_table(table, os.path.join(folder, f"raw_sales-{i:03d}.parquet"))


def _run(spark, landing: str, sink, checkpoint: str) -> None:
    stream = read_stream(spark, landing, RAW_SALES_SCHEMA, "raw_sales*.parquet", max_files_per_trigger=1)
    run_until_caught_up(stream, sink, checkpoint)


def _all_rows(spark):
    rows = [r for b in BATCHES for r in b]
    return spark.createDataFrame(rows, RAW_SALES_SCHEMA)


def test_stream_to_silver_survives_a_restart(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    _write_batch(landing, 0, BATCHES[0])
    _run(spark, landing, SilverSalesSink(store), f"{root}/_checkpoint")
    for i in (1, 2):
        _write_batch(landing, i, BATCHES[i])
    sink = SilverSalesSink(store)
    _run(spark, landing, sink, f"{root}/_checkpoint")
    expected = clean_table(_all_rows(spark), retail.SALES)
    got = sink.table().select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "silver after restart")
    assert {r.sale_id: r.quantity for r in got.collect()} == {1: 5, 2: 1, 3: None}


def test_daily_on_time_and_monthly_restatement_match_a_batch_run(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(BATCHES):
        _write_batch(landing, i, rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily = DailyOnTimeSink(TableStore(spark, root))
    _run(spark, landing, daily, f"{root}/_checkpoint")
    got = {r.sale_date: (r.sales, r.total_sales) for r in daily.result().collect()}
    # Sale 3 arrived late; sale 1's latest delivery is on time with quantity 5.
    assert got == {dt.date(2025, 1, 1): (1, 50), dt.date(2025, 1, 3): (1, 4.5)}
    assert {r.sale_id for r in daily.late_rows().collect()} == {3}

    root2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monthly = MonthlyRestatementSink(TableStore(spark, root2))
    _run(spark, landing, monthly, f"{root2}/_checkpoint")
    got = {r.month: (r.transactions, r.total_sales) for r in monthly.result().collect()}
    assert got == {dt.date(2025, 1, 1): (2, 54.5), dt.date(2025, 2, 1): (1, None)}


def test_a_batch_replayed_after_its_merge_still_restates_the_month_a_sale_left(spark):
    first = [(1, "2025-01-01", "C1", "P1", "S1", "2", "10.00", T(2025, 1, 2, tzinfo=UTC)),
             (2, "2025-01-03", "C2", "P1", "S2", "1", "4.50", T(2025, 1, 4, tzinfo=UTC))]
    moved = [(1, "2025-02-01", "C1", "P1", "S2", "2", "10.00", T(2025, 2, 2, tzinfo=UTC))]
    first, moved = (spark.createDataFrame(rows, RAW_SALES_SCHEMA) for rows in (first, moved))
    stores = spark.createDataFrame([("S1", "TX"), ("S2", "NY")], "store_id string, state string")

    def stopped_and_replayed(sink):
        for batch_id, batch in enumerate((first, moved)):
            sink.merge(batch, batch_id)
            for _ in range(2):
                sink(batch, batch_id)
        return {tuple(r) for r in sink.result().collect()}

    monthly = MonthlyRestatementSink(TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert stopped_and_replayed(monthly) == {(dt.date(2025, 1, 1), 1, 4.5), (dt.date(2025, 2, 1), 1, 20)}
    states = StoreStateTotalsSink(TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), stores)
    assert stopped_and_replayed(states) == {("NY", 2, 24.5)}


def test_a_restarted_stream_keeps_the_buckets_of_its_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for batch_id, (rows, buckets) in enumerate(zip(BATCHES, (4, 64, 7))):
        SilverSalesSink(store, buckets)(spark.createDataFrame(rows, RAW_SALES_SCHEMA), batch_id)
    assert_same_rows(
        SilverSalesSink(store).table().select("sale_id", "quantity").collect(),
        clean_table(_all_rows(spark), retail.SALES).select("sale_id", "quantity").collect(), "silver",
    )


def test_a_table_streams_in_loads_by_arrival(spark):
    seen = []

    def sink(batch, batch_id):
        seen.append((batch_id, sorted(r.sale_id for r in batch.collect())))

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = spark.createDataFrame([(9, None, None, None, None, None, None, None)], RAW_SALES_SCHEMA)
    stream_in_loads(_all_rows(spark).unionByName(late), "loaded_at", sink, folder, days=1)
    assert seen == list(enumerate([[9], [1], [1], [2, 2], [1], [4], [3]]))


def test_hourly_volume_counts_sales_only_after_their_shuffle(spark):
    sent = spark.createDataFrame(
        [(1, "2024-01-01", 5), (1, "2023-01-01", 6), (2, "x", 7), (None, None, 8)], "sale_id long, sale_date string, minute int"
    ).selectExpr("sale_id", "sale_date", "make_timestamp(2024, 1, 2, 3, minute, 0) AS loaded_at")
    volume = hourly_volume(sent)
    plan = volume._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")
    assert len(plan) == 2 and "HashAggregate" not in plan[1]
    assert [tuple(r)[1:] for r in volume.collect()] == [(4, 2, 1)]
