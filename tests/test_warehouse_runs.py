"""Stored warehouse runs over small delivered tables written here.

All ids, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.operators import scd2
from starforge.plans.model import Sources
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc
T = dt.datetime

CUSTOMERS = pa.schema([(c, pa.string()) for c in
                       ("customer_id", "customer_name", "email", "city", "state", "signup_date")])
PRODUCTS = pa.schema([(c, pa.string()) for c in ("product_id", "product_name", "category", "price")])
STORES = pa.schema([(c, pa.string()) for c in ("store_id", "store_name", "city", "state")])
SALES = pa.schema([("sale_id", pa.int64()), ("sale_date", pa.string()), ("customer_id", pa.string()),
                   ("product_id", pa.string()), ("store_id", pa.string()), ("quantity", pa.string()),
                   ("unit_price", pa.string()), ("loaded_at", pa.timestamp("us", tz="UTC"))])
CHANGES = pa.schema([("customer_id", pa.string()), ("city", pa.string()), ("state", pa.string()),
                     ("change_date", pa.date32()), ("received_at", pa.timestamp("us", tz="UTC"))])

BASE_CUSTOMERS = [("C2", "Bo", None, "Rome", "Lazio", "2020-01-01"), ("C4", "Di", None, "Oslo", "Ost", "2021-05-05")]
NEW_CUSTOMER = ("C3", "Cy", None, "Nice", "Var", "2025-01-01")
SALES_ROWS = [
    (1, "2025-01-10", "C2", "P1", "S1", "2", "10.00", T(2025, 1, 11, tzinfo=UTC)),
    (2, "2025-02-10", "C3", "P1", "S1", "1", "10.00", T(2025, 2, 11, tzinfo=UTC)),
    (3, "2025-03-10", "C4", "P1", "S1", "1", "5.00", T(2025, 3, 11, tzinfo=UTC)),
    (4, "2025-07-02", "C4", "P1", "S1", "3", "5.00", T(2025, 7, 3, tzinfo=UTC)),
    (1, "2025-01-10", "C2", "P1", "S1", "4", "10.00", T(2025, 7, 4, tzinfo=UTC)),
]
CHANGE_ROWS = [("C4", "Bergen", "Vest", dt.date(2025, 7, 1), T(2025, 6, 20, tzinfo=UTC))]


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _sources(spark, customers, sales=SALES_ROWS, changes=CHANGE_ROWS):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "raw_customers", CUSTOMERS, customers)
    _write(folder, "raw_products", PRODUCTS, [("P1", "Lamp", "Home", "10.00")])
    _write(folder, "raw_stores", STORES, [("S1", "Main", "Rome", "Lazio")])
    _write(folder, "raw_sales", SALES, sales)
    _write(folder, "customer_changes", CHANGES, changes)
    return Sources.load(spark, folder)


def _target():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_broken_dimension_fails_the_integrity_check(spark):
    # Made up: one customer with two current versions under one key.
    rows = [("C1", 1, dt.date(2025, 1, 1), dt.date(9999, 12, 31), True)] * 2
    dim = spark.createDataFrame(
        rows, "customer_id string, customer_sk long, effective_date date, expiry_date date, is_current boolean"
    )
    with pytest.raises(ValueError, match="not_one_current"):
        scd2.require_integrity(dim, "customer_id", "customer_sk")


def test_several_current_rows_stop_the_job_that_would_publish_their_successor(spark):
    # Made up: customer C1 has two current rows.
    rows = [(k, "C1", "Rome", "Lazio", dt.date(2025, k, 1), dt.date(9999, 12, 31), True) for k in (1, 2)]
    dim = spark.createDataFrame(rows, "customer_sk long, customer_id string, city string, state string, "
                                "effective_date date, expiry_date date, is_current boolean")
    feed = spark.createDataFrame([("C2", "Oslo", "Ost", dt.date(2025, 3, 1), T(2025, 2, 1))],
                                 "customer_id string, city string, state string, change_date date, received_at timestamp")
    keys = ("customer_id", "customer_sk", ["city", "state"])
    with pytest.raises(Exception, match="several current rows for customer_id C1"):
        scd2.apply_changes(dim, scd2.clean_change_feed(feed, "customer_id", keys[2]), *keys)[0].collect()
    for named in ("C1", "C2"):
        entities = spark.createDataFrame([(named,)], "customer_id string")
        with pytest.raises(Exception, match="several current rows for customer_id C1"):
            scd2.correct_history(dim, feed, entities, *keys).collect()


def test_changes_for_unknown_customers_create_them_once(spark):
    dim = spark.createDataFrame(
        [(1, "C1", "Al", "Rome", "Lazio", dt.date(2024, 1, 1), dt.date(9999, 12, 31), True)],
        "customer_sk bigint, customer_id string, customer_name string, city string, state string, "
        "effective_date date, expiry_date date, is_current boolean",
    )
    changes = spark.createDataFrame(
        [("C9", dt.date(2024, 2, 1), "Nice", "Var"), ("C9", dt.date(2024, 3, 1), "Nice", "Var"),
         ("C9", dt.date(2024, 4, 1), None, "Var"), ("C1", dt.date(2024, 2, 1), "Oslo", "Ost")],
        "customer_id string, change_date date, city string, state string",
    )
    args = ("customer_id", "customer_sk", ["city", "state"])
    once, _ = scd2.apply_changes(dim, changes, *args, on_missing="insert")
    rows = {r.customer_sk: (r.customer_id, r.customer_name, r.city, r.is_current) for r in once.collect()}
    assert rows == {1: ("C1", "Al", "Rome", False), 2: ("C1", "Al", "Oslo", True),
                    3: ("C9", None, "Nice", False), 4: ("C9", None, None, True)}
    twice, _ = scd2.apply_changes(once, changes, *args, on_missing="insert")
    assert_same_rows(twice.collect(), once.collect(), "replayed changes")
    with pytest.raises(ValueError, match="on_missing"):
        scd2.apply_changes(dim, changes, *args, on_missing="drop")
