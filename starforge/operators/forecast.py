"""Next-quarter demand per category from the monthly sales history.

A seasonal linear trend per category, fitted with aggregates only: the least
squares line comes from the sums of t, y, t² and t·y over the category's
months, and each calendar month's seasonal factor is the mean ratio of
actual to fitted units in that month of the year. The history is one row per
(category, month), so every step is a small grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def monthly_units(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
    return rows.groupBy("category", F.trunc("sale_date", "month").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")
    )


def forecast_next_quarter(view: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast units for the ``horizon`` months after the last month of history."""
    hist = monthly_units(view).withColumn("t", _month_index(F.col("month")).cast("double"))
    last = hist.agg(F.max("t")).first()[0]
    if last is None:
        return view.sparkSession.createDataFrame(
            [], "category string, month date, forecast_units double, trend_units double, seasonal_factor double, history_months bigint"
        )
    fit = hist.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("units")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    line = fit.select(
        "category",
        "n",
        slope.alias("b"),
    ).join(fit.select("category", "st", "sy", "n"), ["category", "n"])
    line = line.select("category", "n", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"))
    fitted = hist.join(line, "category").withColumn("fitted", F.col("a") + F.col("b") * F.col("t"))
    seasonal = (
        fitted.where(F.col("fitted") > 0)
        .groupBy("category", F.month("month").alias("moy"))
        .agg(F.avg(F.col("units") / F.col("fitted")).alias("factor"))
    )
    future = line.select(
        "category", "a", "b", "n", F.explode(F.sequence(F.lit(int(last) + 1), F.lit(int(last) + horizon))).alias("t")
    )
    future = future.select(
        "category",
        "n",
        F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.greatest(F.col("a") + F.col("b") * F.col("t"), F.lit(0.0)).alias("trend_units"),
    )
    out = future.join(seasonal, (future["category"] == seasonal["category"]) & (F.month(future["month"]) == seasonal["moy"]), "left")
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        future["category"].alias("category"),
        "month",
        F.round(F.col("trend_units") * factor, 1).alias("forecast_units"),
        F.round("trend_units", 1).alias("trend_units"),
        F.round(factor, 4).alias("seasonal_factor"),
        F.col("n").cast("long").alias("history_months"),
    )
