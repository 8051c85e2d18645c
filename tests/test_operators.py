"""Edge cases of the operators on small rows built here.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starforge import retail
from starforge.functions.parsing import clean_text, parse_date, parse_long, parse_money
from starforge.operators.quality import column_profile
from starforge.operators import kpis, scd2
from starforge.operators.clean import clean_table, reject_reasons
from starforge.operators.dimensions import build_dimension, extend_dimension
from starforge.operators.facts import Lookup, build_fact
from starforge.operators.keys import assign_surrogate_keys

D = dt.date
M = decimal.Decimal


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_dates_parse_day_first_and_iso_whatever_the_order(spark):
    texts = ["07-03-2021", "17-03-2021", "2021-03-07", " 2021-03-08 ", "31-02-2021", "2025/06/01", "unknown",
             "", "7-3-2021", "2021-3-07", "12021-03-07", None]
    got = dict(
        one_col(spark, texts).select("v", parse_date(clean_text("v")).alias("d")).collect()
    )
    assert got["07-03-2021"] == D(2021, 3, 7)
    assert got["17-03-2021"] == D(2021, 3, 17)
    assert got["2021-03-07"] == D(2021, 3, 7)
    assert got[" 2021-03-08 "] == D(2021, 3, 8)
    for bad in ["31-02-2021", "2025/06/01", "unknown", "", "7-3-2021", "2021-3-07", "12021-03-07", None]:
        assert got[bad] is None, bad


def test_money_and_quantity_rules(spark):
    money = dict(one_col(spark, ["1299", "1299.99", "1299.9", " 5.00 ", "abc", "N/A", "", "12,999.00", "1.999",
                                 "-5", "1e3"]).select("v", parse_money(clean_text("v"))).collect())
    assert money["1299"] == M("1299.00") and money["1299.99"] == M("1299.99") and money["1299.9"] == M("1299.90")
    assert money[" 5.00 "] == M("5.00")
    assert all(money[k] is None for k in ["abc", "N/A", "", "12,999.00", "1.999", "-5", "1e3"])
    qty = dict(one_col(spark, ["3", "-1", "0", "3.7", "two", "1e3", "", "99999999999999999999"]).select(
        "v", parse_long(clean_text("v"))).collect())
    assert qty["3"] == 3 and qty["-1"] == -1 and qty["0"] == 0
    assert all(qty[k] is None for k in ["3.7", "two", "1e3", "", "99999999999999999999"])


def test_trim_removes_spaces_only(spark):
    got = dict(one_col(spark, ["  a  ", "\ta\t", "   ", "É "]).select("v", clean_text("v")).collect())
    assert got["  a  "] == "a" and got["\ta\t"] == "\ta\t" and got["   "] is None and got["É "] == "É"


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, customer_name string, email string, city string, "
                                       "state string, signup_date string")


def test_padded_blank_and_null_keys_collapse_to_one_customer(spark):
    rows = [("K1", "Ann", "a@x.test", "Oslo", "North", "01-02-2020"),
            (" K1 ", "Ann", "a@x.test", "Oslo", "North", "01-02-2020"),
            ("  ", "Ann", "a@x.test", "Oslo", "North", "01-02-2020"),
            (None, "Ann", "a@x.test", "Oslo", "North", "01-02-2020")]
    out = clean_table(_customers(spark, rows), retail.CUSTOMERS).collect()
    assert [r.customer_id for r in out] == ["K1"]
    assert out[0].signup_date == D(2020, 2, 1)


def test_survivor_is_the_same_for_any_partitioning(spark):
    rows = [("K1", "Bo", None, "Zed", "S", None), ("K1", "Bo", "b@x.test", "Zed", "S", None),
            ("K1", "Al", None, "Ame", "S", None), ("K2", None, None, None, None, None),
            ("K2", "Cy", None, None, None, "2020-01-01")]
    df = _customers(spark, rows)
    results = {tuple(sorted(clean_table(df.repartition(n), retail.CUSTOMERS).collect())) for n in (1, 3, 7)}
    assert len(results) == 1
    (result,) = results
    by_id = {r.customer_id: r for r in result}
    assert by_id["K1"].customer_name == "Al"
    assert by_id["K2"].customer_name == "Cy"  # nulls sort last


def test_latest_delivery_of_a_sale_wins(spark):
    t1, t2 = dt.datetime(2025, 1, 2, 10), dt.datetime(2025, 1, 5, 10)
    rows = [(1, "2025-01-01", "C1", "P1", "S1", "2", "10.00", t1),
            (1, "2025-01-01", "C1", "P1", "S1", "3", "10.00", t2),
            (2, "2025-01-01", "C1", "P1", None, "1", "5", t1),
            (3, "2025-01-01", "C1", "P1", "S1", None, "5", t1)]
    raw = spark.createDataFrame(rows, "sale_id long, sale_date string, customer_id string, product_id string, "
                                      "store_id string, quantity string, unit_price string, loaded_at timestamp")
    out = {r.sale_id: r for r in clean_table(raw, retail.SALES).collect()}
    assert set(out) == {1, 3}
    assert out[1].quantity == 3 and out[1].sales_amount == M("30.00")
    assert out[3].quantity is None and out[3].sales_amount is None
    reasons = {(r.raw_key, r.reason) for r in reject_reasons(raw, retail.SALES, "raw_sales").collect()}
    assert reasons == {("2", "null_key")}


def test_dense_keys_follow_code_point_order_for_any_partitioning(spark):
    ids = ["P9", "P10", "P3", "Pa", "PZ", "P1"]
    df = one_col(spark, ids, "id")
    expected = {k: i + 1 for i, k in enumerate(sorted(ids))}
    for n in (1, 7):
        got = {r.id: r.sk for r in assign_surrogate_keys(df.repartition(n), ["id"], "sk", partitions=n).collect()}
        assert got == expected
    empty = assign_surrogate_keys(df.limit(0), ["id"], "sk")
    assert empty.count() == 0


def _dim(spark, rows):
    src = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, city string, "
                                      "state string, signup_date date")
    return build_dimension(src, "customer_id", "customer_sk", retail.CUSTOMER_ATTRIBUTES, effective_from="signup_date")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, change_date date, city string, state string")


def test_scd2_statuses_and_new_versions(spark):
    dim = _dim(spark, [("C1", "A", None, "Oslo", "N", D(2020, 1, 1)), ("C2", "B", None, "Rome", "S", D(2020, 1, 1)),
                       ("C3", "C", None, None, "E", D(2020, 1, 1)), ("C4", "D", None, "Kyiv", "W", D(2020, 1, 1)),
                       ("C5", "E", None, "Lima", "W", D(2024, 6, 1))])
    changes = _changes(spark, [("C1", D(2024, 2, 1), "Bergen", "N"), ("C2", D(2024, 2, 1), "Rome", "T"),
                               ("C3", D(2024, 2, 1), "Nice", "E"), ("C4", D(2024, 2, 1), "Kyiv", "W"),
                               ("C9", D(2024, 2, 1), "X", "Y"), ("C5", D(2024, 2, 1), "Quito", "W"),
                               ("C1", D(2024, 3, 1), "Bergen", "N"), ("C1", D(2024, 4, 1), "Oslo", "N")])
    new_dim, status = scd2.apply_changes(dim, changes, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED)
    st = {(r.customer_id, r.change_date.month): r.status for r in status.collect()}
    assert st == {("C1", 2): "changed", ("C2", 2): "changed", ("C3", 2): "changed", ("C4", 2): "unchanged",
                  ("C9", 2): "not_found", ("C5", 2): "backdated", ("C1", 3): "unchanged", ("C1", 4): "changed"}
    rows = {r.customer_sk: r for r in new_dim.collect()}
    assert len(rows) == 5 + 4
    # New keys: the February changes in id order, then April.
    assert [(rows[k].customer_id, rows[k].city) for k in (6, 7, 8, 9)] == [
        ("C1", "Bergen"), ("C2", "Rome"), ("C3", "Nice"), ("C1", "Oslo")]
    assert rows[1].expiry_date == D(2024, 2, 1) and not rows[1].is_current
    assert rows[6].effective_date == D(2024, 2, 1) and rows[6].expiry_date == D(2024, 4, 1) and not rows[6].is_current
    assert rows[9].is_current and rows[9].expiry_date == D(9999, 12, 31)
    checks = {r.check_name: r.violations for r in scd2.integrity_checks(new_dim, "customer_id", "customer_sk").collect()}
    assert checks == {"not_one_current": 0, "duplicate_keys": 0, "broken_chain": 0, "bad_expiry": 0}
    again, status2 = scd2.apply_changes(new_dim, changes, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED)
    assert sorted(again.collect()) == sorted(new_dim.collect())
    assert "changed" not in {r.status for r in status2.collect()}


def test_fact_points_at_the_version_valid_on_the_sale_date(spark):
    dim = _dim(spark, [("C1", "A", None, "Oslo", "N", D(2023, 5, 10))])
    changes = _changes(spark, [("C1", D(2024, 2, 1), "Bergen", "N")])
    dim, _ = scd2.apply_changes(dim, changes, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED)
    sales = spark.createDataFrame(
        [(1, D(2020, 1, 1), "C1"), (2, D(2024, 1, 31), "C1"), (3, D(2024, 2, 1), "C1"), (4, None, "C1"),
         (5, D(2024, 1, 1), "C7")], "sale_id long, sale_date date, customer_id string")
    fact = build_fact(sales, [Lookup(dim, "customer_id", "customer_sk", versioned=True)],
                      ["sale_id", "customer_sk"], event_date="sale_date")
    assert dict(fact.collect()) == {1: 1, 2: 1, 3: 2, 4: 2, 5: None}


def test_extension_keeps_existing_keys(spark):
    d0 = _dim(spark, [("C2", "B", None, "Rome", "S", D(2020, 1, 1)), ("C4", "D", None, "Kyiv", "W", D(2020, 1, 1))])
    src = spark.createDataFrame([("C1", "A", None, "Oslo", "N", D(2021, 1, 1)), ("C2", "B2", None, "Pisa", "S", None),
                                 ("C3", "C", None, "Nice", "E", D(2021, 1, 1))],
                                "customer_id string, customer_name string, email string, city string, state string, "
                                "signup_date date")
    ext = extend_dimension(d0, src, "customer_id", "customer_sk", retail.CUSTOMER_ATTRIBUTES, "signup_date")
    got = {r.customer_id: (r.customer_sk, r.city) for r in ext.collect()}
    assert got == {"C2": (1, "Rome"), "C4": (2, "Kyiv"), "C1": (3, "Oslo"), "C3": (4, "Nice")}
    again = extend_dimension(ext, src, "customer_id", "customer_sk", retail.CUSTOMER_ATTRIBUTES, "signup_date")
    assert again.count() == 4


def _view(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, customer_name string, category string, "
                                       "store_state string, quantity long, sales_amount decimal(18,2)")


def test_top_customers_ties_go_to_the_lower_id(spark):
    rows = [(f"C{i:02d}", "Same Name", "K", "S", 1, M("10.00")) for i in range(12, 0, -1)]
    rows.append((None, None, "K", "S", 1, M("5.00")))
    top = kpis.kpi_top_customers(_view(spark, rows)).collect()
    assert [r.customer_id for r in top] == [f"C{i:02d}" for i in range(1, 11)]


def test_kpis_on_empty_input(spark):
    out = kpis.kpi_overall(_view(spark, []).withColumn("sale_id", F.lit(1))).collect()[0]
    assert out.total_transactions == 0 and out.unique_customers == 0
    assert out.total_sales is None and out.average_transaction_value is None and out.total_units_sold is None


def test_average_rounds_half_up_exactly(spark):
    rows = [("C1", "A", "K", "S", 1, M("0.01")), ("C2", "B", "K", "S", 1, M("0.00"))]
    assert kpis.kpi_overall(_view(spark, rows)).collect()[0].average_transaction_value == M("0.01")
    rows = [("C1", "A", "K", "S", 1, M("-0.01")), ("C2", "B", "K", "S", 1, M("0.00"))]
    assert kpis.kpi_overall(_view(spark, rows)).collect()[0].average_transaction_value == M("-0.01")


def test_grouped_totals_add_up_to_the_overall_total(spark):
    rows = [("C1", "A", "K", "S1", 2, M("10.50")), ("C2", "B", None, "S2", 1, None), ("C3", "C", "L", None, 3,
                                                                                        M("1.25"))]
    v = _view(spark, rows)
    total = kpis.kpi_overall(v).collect()[0].total_sales
    assert sum(r.total_sales or 0 for r in kpis.kpi_by_category(v).collect()) == total
    assert sum(r.total_sales or 0 for r in kpis.kpi_by_store_state(v).collect()) == total


def test_deduplicate_by_rows_or_by_key(spark):
    from starforge.operators.dedup import deduplicate

    df = spark.createDataFrame([("K1", "b"), ("K1", "a"), ("K1", "a"), ("K2", None)], "k string, v string")
    assert sorted(deduplicate(df).collect()) == sorted([("K1", "b"), ("K1", "a"), ("K2", None)])
    assert sorted(deduplicate(df, ["k"]).collect()) == [("K1", "a"), ("K2", None)]
    assert sorted(deduplicate(df, ["k"], [F.col("v").desc()]).collect()) == [("K1", "b"), ("K2", None)]


def test_clean_table_can_raise_on_bad_values(spark):
    rows = [("P1", "Lamp", "Home", "abc"), ("P2", "Desk", "Home", "12.50")]
    raw = spark.createDataFrame(rows, "product_id string, product_name string, category string, price string")
    with pytest.raises(ValueError, match="price"):
        clean_table(raw, retail.PRODUCTS, on_error="raise")
    lenient = {r.product_id: r.price for r in clean_table(raw, retail.PRODUCTS).collect()}
    assert lenient == {"P1": None, "P2": M("12.50")}


def test_an_empty_table_has_a_profile(spark):
    empty = spark.createDataFrame([], "a string, b long")
    rows = column_profile(empty, "nothing").collect()
    assert sorted(map(tuple, rows)) == [("nothing", "a", 0, 0, 0, 0, 0), ("nothing", "b", 0, 0, 0, 0, 0)]


def test_a_profile_counts_keys_only_after_their_shuffle(spark):
    sales = spark.createDataFrame(
        [(1, "2024-01-01"), (1, "x"), (2, None), (None, " ")], "sale_id long, sale_date string"
    )
    profile = column_profile(sales, "sales", retail.SALES)
    plan = profile._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")
    assert len(plan) == 2 and "HashAggregate" not in plan[1]
    assert {tuple(r)[1:] for r in profile.collect()} == {("sale_id", 4, 1, 0, 0, 2), ("sale_date", 4, 1, 1, 1, 3)}
