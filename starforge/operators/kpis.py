"""Sales KPIs and reports over the denormalised sales view.

Every report is a grouped aggregate, planned as a partial aggregate before
the shuffle, so a hot group (the online flagship store, a best seller) is
summed inside each map task and ships one row per task. Money sums stay
decimal: exact, with ``decimal(38,2)`` results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TOTAL = "decimal(38,2)"


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum; null when nothing is summed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(TOTAL)


def money_sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(money_sum(c), F.lit(0).cast(TOTAL))


def mean_half_up(total: str, count: str) -> Column:
    """``total / count`` rounded half-up (away from zero) to cents, exactly.

    Works on the integer number of cents with integral division, so there is
    no intermediate rounding. ``total`` and ``count`` name aggregated columns.
    """
    cents = f"cast({total} * 100 as decimal(38,0))"
    return F.expr(
        f"case when {count} > 0 then cast(cast(sign({cents}) as bigint) * "
        f"((abs({cents}) * 2 + {count}) div ({count} * 2)) as decimal(38,0)) / 100 end"
    ).cast(TOTAL)


def kpi_overall(view: DataFrame) -> DataFrame:
    agg = view.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        money_sum("sales_amount").alias("total_sales"),
        F.sum("sales_amount").alias("__sum"),
        F.count("sales_amount").alias("__n"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "total_transactions",
        "total_units_sold",
        "total_sales",
        mean_half_up("__sum", "__n").alias("average_transaction_value"),
        "unique_customers",
    )


def kpi_by(
    view: DataFrame,
    keys: Sequence[str],
    units: str | None = "units_sold",
    transactions: str | None = None,
    distinct: dict[str, str] | None = None,
) -> DataFrame:
    """Revenue (and optionally units, rows, distinct counts) per group; null is a group."""
    aggs = []
    if transactions:
        aggs.append(F.count(F.lit(1)).alias(transactions))
    if units:
        aggs.append(F.sum("quantity").cast("long").alias(units))
    aggs.append(money_sum("sales_amount").alias("total_sales"))
    for out, col in (distinct or {}).items():
        aggs.append(F.count_distinct(col).alias(out))
    return view.groupBy(*keys).agg(*aggs)


def by_total_desc(df: DataFrame, *ties: str) -> DataFrame:
    return df.orderBy(F.col("total_sales").desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def kpi_by_category(view: DataFrame) -> DataFrame:
    return by_total_desc(kpi_by(view, ["category"]), "category").select("category", "units_sold", "total_sales")


def kpi_by_store_state(view: DataFrame) -> DataFrame:
    return by_total_desc(kpi_by(view, ["store_state"], units=None), "store_state")


def kpi_top_customers(view: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by revenue; ties go to the lower id, null id last."""
    totals = kpi_by(view, ["customer_id", "customer_name"], units=None)
    return by_total_desc(totals, "customer_id", "customer_name").limit(top)


def kpi_by_customer_state(view: DataFrame) -> DataFrame:
    return kpi_by(view, ["customer_state"], units=None, distinct={"buyers": "customer_id"}).select(
        "customer_state", "total_sales", "buyers"
    )


def kpi_monthly_sales(view: DataFrame) -> DataFrame:
    monthly = view.withColumn("month", F.trunc("sale_date", "month"))
    return kpi_by(monthly, ["month"], transactions="transactions").select(
        "month", "transactions", "units_sold", "total_sales"
    )


def kpi_by_store(view: DataFrame) -> DataFrame:
    return kpi_by(view, ["store_id", "store_name", "store_state"], transactions="transactions").select(
        "store_id", "store_name", "store_state", "transactions", "units_sold", "total_sales"
    )


def kpi_by_category_month(view: DataFrame) -> DataFrame:
    monthly = view.withColumn("month", F.trunc("sale_date", "month"))
    return kpi_by(monthly, ["month", "category"]).select("month", "category", "units_sold", "total_sales")


def state_store_rollup(view: DataFrame) -> DataFrame:
    """Store detail rows, a subtotal per state and a grand total, told apart by ``level``."""
    rolled = view.rollup("store_state", "store_id").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("transactions"),
        money_sum("sales_amount").alias("total_sales"),
    )
    level = F.when(F.col("__g") == 0, "store").when(F.col("__g") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "store_state", "store_id", "transactions", "total_sales")


def customer_lifetime_summary(view: DataFrame) -> DataFrame:
    known = view.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("transactions"),
        money_sum("sales_amount").alias("total_sales"),
        F.count_distinct(F.trunc("sale_date", "month")).alias("active_months"),
    )


def running_monthly_total(view: DataFrame) -> DataFrame:
    """Monthly revenue and its running total.

    The running sum is a window over the monthly aggregate, one row per
    calendar month, so its single partition is bounded by the calendar, not by
    the data.
    """
    monthly = (
        view.where(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(money_sum_or_zero("sales_amount").alias("total_sales"))
    )
    running = F.sum("total_sales").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("month", "total_sales", running.cast(TOTAL).alias("running_total"))


def category_share(view: DataFrame) -> DataFrame:
    """Each category's share of revenue (a window over the per-category aggregate)."""
    totals = view.groupBy("category").agg(money_sum_or_zero("sales_amount").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy())
    share = F.when(overall != 0, F.col("total_sales").cast("double") / overall.cast("double"))
    return totals.select("category", "total_sales", share.alias("share"))


def discount_analysis(view: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales below list price per category, and the revenue given up."""
    prices = dim_product.select("product_id", F.col("price").alias("__list"))
    joined = view.where(F.col("category").isNotNull()).join(prices, "product_id", "left")
    discounted = (
        F.col("unit_price").isNotNull() & F.col("__list").isNotNull() & (F.col("unit_price") < F.col("__list"))
    )
    given_up = F.when(discounted & F.col("quantity").isNotNull(), (F.col("__list") - F.col("unit_price")) * F.col("quantity"))
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(discounted.cast("long")).alias("discounted_sales"),
        money_sum_or_zero(given_up).alias("discount_amount"),
    )


def new_vs_returning_monthly(view: DataFrame) -> DataFrame:
    """First-time and returning buyers per month.

    Sales are first reduced to one row per (customer, month), so the window
    that finds each customer's first month sees at most one row per calendar
    month, however many purchases a heavy buyer makes.
    """
    rows = view.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_month = rows.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("sales_amount").alias("__sales")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    flagged = per_month.withColumn("__new", F.col("month") == first)
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.col("__new").cast("long")).alias("new_buyers"),
        F.sum((~F.col("__new")).cast("long")).alias("returning_buyers"),
        money_sum(F.when(F.col("__new"), F.col("__sales"))).alias("new_buyer_sales"),
    )


def category_year_over_year(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("sale_date").isNotNull() & F.col("category").isNotNull())
    yearly = rows.groupBy(F.year("sale_date").alias("year"), "category").agg(
        money_sum_or_zero("sales_amount").alias("total_sales")
    )
    prior = yearly.select((F.col("year") + 1).alias("year"), "category", F.col("total_sales").alias("prior_sales"))
    joined = yearly.join(prior, ["year", "category"], "left")
    growth = F.when(
        F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
        F.col("total_sales").cast("double") / F.col("prior_sales").cast("double") - 1,
    )
    return joined.select(
        F.col("year").cast("int").alias("year"), "category", "total_sales", "prior_sales", growth.alias("growth")
    )


def store_rank_within_state(view: DataFrame) -> DataFrame:
    stores = view.where(F.col("store_id").isNotNull()).groupBy("store_state", "store_id").agg(
        money_sum_or_zero("sales_amount").alias("total_sales")
    )
    rank = F.dense_rank().over(Window.partitionBy("store_state").orderBy(F.col("total_sales").desc()))
    return stores.select("store_state", "store_id", "total_sales", rank.cast("int").alias("state_rank"))


def top_products_per_category(view: DataFrame, top: int = 5) -> DataFrame:
    rows = view.where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
    totals = rows.groupBy("category", "product_id", "product_name").agg(money_sum("sales_amount").alias("total_sales"))
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc())
    )
    ranked = totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select("category", "product_id", "product_name", "rank", "total_sales")


def sales_as_was_vs_as_is(view: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Revenue per customer city, at the time of sale and as the customer lives now.

    The as-is side first sums sales per customer, so the join to the current
    customer rows moves one row per customer rather than one per sale.
    """
    as_was = view.groupBy(F.col("customer_city").alias("city")).agg(money_sum("sales_amount").alias("as_was_sales"))
    per_customer = view.groupBy("customer_id").agg(F.sum("sales_amount").alias("__s"))
    current = current_customers.select("customer_id", F.col("city").alias("__city"))
    as_is = (
        per_customer.join(current, "customer_id", "left")
        .groupBy(F.col("__city").alias("city"))
        .agg(money_sum("__s").alias("as_is_sales"))
    )
    a, b = as_was.alias("a"), as_is.alias("b")
    joined = a.join(b, F.col("a.city").eqNullSafe(F.col("b.city")), "full_outer")
    return joined.select(
        F.coalesce(F.col("a.city"), F.col("b.city")).alias("city"), "as_was_sales", "as_is_sales"
    )


def cohort_retention(view: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who buy, and their revenue.

    Sales are summed per customer and month before anything else, so a heavy buyer's rows meet
    only as monthly totals. Every customer of a cohort buys in its first month, which gives its size.
    """
    rows = view.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    monthly = rows.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("sales_amount").alias("__sales")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("__sales").alias("total_sales"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return cells.select(
        "cohort_month",
        "months_since",
        size.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers",
        "total_sales",
    )


def monthly_buyers(view: DataFrame) -> DataFrame:
    """A summary that answers how many customers bought in any span of months.

    One row per month and ``previous`` month in which its buyers had bought before (null: never), with
    their number. Its size depends on the calendar alone.
    """
    months = view.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "customer_id", F.trunc("sale_date", "month").alias("month")
    ).distinct()
    previous = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return months.withColumn("previous", previous).groupBy("month", "previous").agg(
        F.count(F.lit(1)).alias("buyers")
    )


def buyers_by_period(summary: DataFrame) -> DataFrame:
    """Different buyers for every pair of first and last month, from :func:`monthly_buyers`.

    A customer counts in the first month of a span in which they buy: that is the one whose
    previous month lies before the span.
    """
    months = [r.month for r in summary.select("month").distinct().collect()]  # at most one per calendar month
    starts = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m <= F.col("month"))
    spans = summary.withColumn("first_month", F.explode(starts))
    new = F.col("previous").isNull() | (F.col("previous") < F.col("first_month"))
    added = spans.groupBy("first_month", "month").agg(F.sum(F.when(new, F.col("buyers")).otherwise(0)).alias("n"))
    upto = Window.partitionBy("first_month").orderBy("month")
    return added.select("first_month", F.col("month").alias("last_month"), F.sum("n").over(upto).alias("buyers"))
