"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starforge.operators.approx import approx_distinct_by, approx_quantiles_by, heavy_hitters
from starforge.plans import jobs
from tests.conftest import data_dir


def test_heavy_hitters_against_exact_counts(spark):
    # A skewed made-up item stream: item 0 holds about a third of all units.
    n = 200_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("I0"))
        .otherwise(F.concat(F.lit("I"), (F.pmod(F.xxhash64("id"), F.lit(300)) + 1).cast("string")))
        .alias("item"),
        (F.pmod(F.xxhash64(F.col("id") * 7), F.lit(5)) + 1).alias("w"),
    ).unionByName(spark.createDataFrame([("I0", -1), ("I5", 0)], "item string, w long"))
    exact = {r.item: r.s for r in rows.groupBy("item").agg(F.sum("w").alias("s")).collect()}
    total = sum(exact.values())
    got = {r.item: r.approx_units for r in heavy_hitters(rows.repartition(7), "item", "w", support=0.01).collect()}
    for item, units in exact.items():
        if units >= 0.015 * total:
            assert item in got
        if units < 0.005 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * total


def test_distinct_and_quantiles_on_the_sales_view(spark):
    view = jobs._view(spark, data_dir("sf0.01"))
    exact = {r.store_state: r.n for r in view.groupBy("store_state").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.store_state: r.approx_customers for r in
              approx_distinct_by(view, ["store_state"], "customer_id", "approx_customers").collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.category: r for r in approx_quantiles_by(view, ["category"], "sales_amount", qs).collect()}
    amounts = {}
    for r in view.where(F.col("sales_amount").isNotNull()).select("category", "sales_amount").collect():
        amounts.setdefault(r.category, []).append(r.sales_amount)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for name, q in qs.items():
            value = getattr(got[cat], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
