"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge import retail
from starforge.operators import dedup, keys
from starforge.operators.clean import clean_table
from starforge.operators.dedup import first_per_key, merge_rows
from starforge.operators.facts import Lookup, build_fact
from starforge.operators.quality import column_profile
from starforge.plans import jobs
from starforge.plans.model import Sources, Warehouse, fact_sales, read_source
from starforge.session import materialise
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark):
    for name in ("kpi_overall", "kpi_by_category", "state_store_rollup", "top_products_per_category"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_key_numbering_never_moves_all_rows_to_one_partition(spark, monkeypatch):
    plans = []

    def stored(df, label):
        plans.append(_plan(df))
        return materialise(df, label)

    monkeypatch.setattr(keys, "materialise", stored)
    products = clean_table(read_source(spark, data_dir("sf0.001"), retail.RAW_PRODUCTS), retail.PRODUCTS)
    keys.assign_surrogate_keys(products.select("product_id"), ["product_id"], "product_sk")
    assert plans and all("rangepartitioning" in p and "SinglePartition" not in p for p in plans)


def test_key_deduplication_limits_rows_before_the_shuffle(spark):
    raw = read_source(spark, data_dir("sf0.001"), retail.RAW_SALES)
    plan = _plan(first_per_key(raw, ["store_id"], [F.col("sale_id")]))
    assert "WindowGroupLimit" in plan and "Partial" in plan.split("Exchange hashpartitioning(store_id")[1]
    # Few sales share an id, so cleaning limits them after the shuffle.
    cleaned = _plan(clean_table(raw, retail.SALES)).split("Exchange hashpartitioning(sale_id")
    assert "WindowGroupLimit" in cleaned[0] and "WindowGroupLimit" not in cleaned[1]


def test_cleaned_rows_are_sorted_only_after_their_shuffle_and_travel_without_measures(spark):
    raw = read_source(spark, data_dir("sf0.001"), retail.RAW_SALES)
    before_shuffle = _plan(clean_table(raw, retail.SALES)).split("Exchange hashpartitioning(sale_id")[1]
    assert "Sort [" not in before_shuffle and "sales_amount" not in before_shuffle


def test_the_fact_replaces_store_ids_before_it_shuffles_sales(spark):
    wh = Warehouse(Sources.load(spark, data_dir("sf0.001")))
    dims = (wh.dim_customer_initial, wh.dim_product, wh.dim_store)
    plan = fact_sales(wh.silver_sales, *dims, versioned=False)._jdf.queryExecution().optimizedPlan().toString()
    stores, products, customers = (plan.index(f"Join LeftOuter, ({key}#") for key in ("store_id", "product_id", "customer_id"))
    assert stores > products > customers


def test_the_fact_joins_sales_without_their_measures(spark):
    wh = Warehouse(Sources.load(spark, data_dir("sf0.001")))
    sales = materialise(wh.silver_sales, "sales")
    fact = fact_sales(sales, wh.dim_customer_initial, wh.dim_product, wh.dim_store, versioned=False)
    scans = [line for line in _plan(fact).split("\n") if "FileScan parquet" in line and "sale_id" in line]
    assert scans and all("sales_amount" not in line for line in scans)
    measured = [df.select("sale_id", "sales_amount") for df in (fact, sales)]
    assert measured[0].exceptAll(measured[1]).count() == measured[1].exceptAll(measured[0]).count() == 0


def test_a_merge_shuffles_only_the_rows_of_common_keys(spark, monkeypatch):
    stored = spark.range(100).selectExpr("id", "0 AS amount", "1 AS place")
    updates = spark.range(98, 103).selectExpr("id", "7 AS amount", "id % 2 * 2 AS place")
    common = stored.select("id").join(updates.select("id"), "id", "left_semi")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        merged = merge_rows(stored, updates, "id", [F.col("place")], common, 2)
        assert "LeftAnti, BuildRight" in _plan(merged)
        few = sorted(map(tuple, merged.collect()))
        monkeypatch.setattr(dedup, "FEW_KEYS", 1)
        many = sorted(map(tuple, merge_rows(stored, updates, "id", [F.col("place")], common, 2).collect()))
    finally:
        spark.conf.set(threshold, before)
    # Of the two common keys the update of 98 sorts first, and the stored row of 99.
    assert few == many and [r[:2] for r in few[97:]] == [(97, 0), (98, 7), (99, 0), (100, 7), (101, 7), (102, 7)]


def test_a_report_reads_only_the_columns_it_needs(spark):
    plan = _plan(jobs.kpi_by_store_state(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert any("loaded_at" in line for line in scans)
    assert all("customer_name" not in line and "category" not in line for line in scans)


def test_the_sales_view_joins_the_customers_texts_after_the_products(spark):
    plan = jobs.sales_summary_view(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("product_name") < plan.rindex("customer_name")


def test_a_profile_keeps_one_number_per_value(spark):
    plan = _plan(column_profile(read_source(spark, data_dir("sf0.001"), retail.RAW_SALES), "sales", retail.SALES))
    per_value = [line for line in plan.split("\n") if "HashAggregate(keys=[" in line and "value#" in line.split("functions")[0]]
    assert per_value and all(line.count("count(") == 1 and "sum(" not in line for line in per_value)


def test_cleaning_sales_shuffles_only_keys_and_the_rows_of_repeated_keys(spark, monkeypatch):
    raw = spark.createDataFrame(
        [(n % 98, "2024-01-01", "C1", "P1", "S1", str(n), "1.00", dt.datetime(2024, 1, 1, 0, n % 60)) for n in range(100)],
        "sale_id long, sale_date string, customer_id string, product_id string, store_id string, "
        "quantity string, unit_price string, loaded_at timestamp",
    )
    cleaned = clean_table(materialise(raw, "raw"), retail.SALES)
    # Only the branch of the repeated keys has a shuffle of rows.
    assert "LeftAnti, BuildRight" in _plan(cleaned) and _plan(cleaned).count("Exchange hashpartitioning(sale_id") == 1
    few = sorted(map(tuple, cleaned.collect()))
    monkeypatch.setattr(dedup, "FEW_KEYS", 1)
    many = sorted(map(tuple, clean_table(raw, retail.SALES).collect()))
    # Sales 0 and 1 came again at minutes 38 and 39, later than at 0 and 1.
    assert few == many and len(few) == 98 and [r[5] for r in few[:3]] == [98, 99, 2]


def test_the_fact_keeps_sales_in_place_when_it_looks_up_products(spark):
    sales = spark.range(10).selectExpr("id AS sale_id", "concat('P', id % 3) AS product_id")
    products = spark.createDataFrame([("P0", 1), ("P1", 2)], "product_id string, product_sk long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fact = build_fact(sales, [Lookup(products, "product_id", "product_sk")], ["sale_id", "product_sk"])
        assert "SortMergeJoin" not in _plan(fact)
        assert sorted(map(tuple, fact.collect()))[:3] == [(0, 1), (1, 2), (2, None)]
    finally:
        spark.conf.set(threshold, before)
