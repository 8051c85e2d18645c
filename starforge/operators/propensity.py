"""How likely customers are to buy again soon, learned from what they did just before.

Customers are described by their rate of sales so far. A logistic curve over its logarithm is fitted
to the last completed window: who bought in the ``days`` before the prediction date, by their rate
up to then. Rates rather than counts make the two moments comparable. Only one row per distinct
number of sales reaches the driver, whatever the number of customers.
"""

from __future__ import annotations

import datetime as dt
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 50


def purchase_probability(view: DataFrame, at: dt.date, days: int = 90) -> DataFrame:
    """(customer_id, probability) of a sale within ``days`` from ``at``, for customers with a sale before it.

    Sales dated ``at`` or later are not read. Without a completed window to learn from, everyone
    gets one half.
    """
    past = view.where(F.col("customer_id").isNotNull() & (F.col("sale_date") < F.lit(at)))
    start = at - dt.timedelta(days=days)
    early = F.col("sale_date") < F.lit(start)
    customers = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(early, 1)).alias("n_early"), F.min("sale_date").alias("first")
    )
    first = customers.agg(F.min("first")).first()[0] or at
    learned = customers.where("n_early > 0").groupBy("n_early").agg(
        F.count(F.lit(1)).alias("all"), F.count(F.when(F.col("n") > F.col("n_early"), 1)).alias("bought")
    )
    points = sorted((log(r.n_early / (start - first).days), r["all"], r.bought) for r in learned.collect() if start > first)
    slope, intercept = _logistic_curve(points)
    rate = F.log(F.col("n") / F.lit(max(1, (at - first).days)))
    return customers.select("customer_id", (1 / (1 + F.exp(-(slope * rate + intercept)))).alias("probability"))


def _logistic_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and intercept for (x, trials, successes) by Newton's method; a slight penalty keeps them finite."""
    if not points:
        return 0.0, 0.0
    middle = sum(x * n for x, n, _ in points) / sum(n for _, n, _ in points)
    a = b = 0.0
    for _ in range(_STEPS):
        ga, gb, haa, hab, hbb = a, b, 1.0, 0.0, 1.0
        for x, n, k in points:
            x -= middle
            p = 1 / (1 + exp(-max(-30.0, min(30.0, a * x + b))))
            miss, spread = n * p - k, n * p * (1 - p)
            ga, gb, haa, hab, hbb = ga + miss * x, gb + miss, haa + spread * x * x, hab + spread * x, hbb + spread
        det = haa * hbb - hab * hab
        step = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        size = max(1.0, abs(step[0]), abs(step[1]))
        a, b = a - step[0] / size, b - step[1] / size
    return a, b - a * middle
