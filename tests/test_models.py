"""Reports without a fixed expected output: checked by brute force and on held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.forecast import forecast_next_quarter, monthly_units
from starforge.operators.propensity import purchase_probability
from starforge.plans import jobs
from tests.conftest import data_dir


def test_forecast_beats_last_month_on_a_held_out_quarter(spark):
    view = jobs._view(spark, data_dir("sf0.01"), jobs.PRODUCT)
    cut = dt.date(2026, 10, 1)
    train = view.where(F.col("sale_date") < F.lit(cut))
    forecast = {(r.category, r.month): r.forecast_units for r in forecast_next_quarter(train).collect()}
    actual = {(r.category, r.month): r.units for r in monthly_units(view).where(F.col("month") >= F.lit(cut)).collect()}
    history = {}
    for r in monthly_units(train).collect():
        history.setdefault(r.category, []).append((r.month, r.units))
    last_month = {c: sorted(h)[-1][1] for c, h in history.items()}
    assert set(actual) <= set(forecast)
    model_error = sum(abs(forecast[k] - a) for k, a in actual.items())
    naive_error = sum(abs(last_month[k[0]] - a) for k, a in actual.items())
    assert model_error < naive_error


def test_purchase_propensity_beats_the_average_and_ignores_later_sales(spark):
    view = jobs._view(spark, data_dir("sf0.01"), ("customer",)).select("customer_id", "sale_date").cache()
    at = jobs.PROPENSITY_DATE
    found = {r.customer_id: r.probability for r in purchase_probability(view, at).collect()}
    assert found == {r.customer_id: r.probability for r in purchase_probability(view.where(F.col("sale_date") < at), at).collect()}
    sales = [r for r in view.collect() if r.customer_id and r.sale_date]
    counts = Counter(r.customer_id for r in sales if r.sale_date < at)
    bought = {r.customer_id for r in sales if 0 <= (r.sale_date - at).days < 90}
    assert found.keys() == counts.keys() and len(found) >= 1000

    def loss(chance):
        clipped = {c: min(max(chance(c), 0.001), 0.999) for c in found}
        return -sum(math.log(p if c in bought else 1 - p) for c, p in clipped.items())

    share = len(bought & found.keys()) / len(found)
    assert loss(found.get) < loss(lambda c: share)
    by_count = sorted(found, key=lambda c: (counts[c], c))
    assert all(found[a] <= found[b] for a, b in zip(by_count, by_count[1:]))


def test_purchase_propensity_without_history(spark):
    at = dt.date(2025, 1, 1)
    schema = "customer_id string, sale_date date"
    assert purchase_probability(spark.createDataFrame([], schema), at).count() == 0
    new = spark.createDataFrame([("C1", dt.date(2024, 12, 31)), (None, at), ("C2", None)], schema)
    assert [tuple(r) for r in purchase_probability(new, at).collect()] == [("C1", 0.5)]
