"""Load monitoring: how late rows arrive, how much arrives per hour and what becomes of it.

Times are compared in the session time zone, which should be UTC to match
the delivered ``loaded_at`` instants.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.parsing import clean_text, parse_date
from starforge.operators.clean import typed_rows
from starforge.operators.dedup import first_per_key, spread
from starforge.operators.kpis import money_sum
from starforge.spec import TableSpec

# A sale is late when it arrives on or after the eighth day after its date.
LATE_AFTER_DAYS = 8


def late_cutoff(sale_date: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Midnight starting day ``sale_date + days``, as a timestamp."""
    return F.date_add(sale_date, days).cast("timestamp")


def is_late(sale_date: Column, loaded_at: Column, days: int = LATE_AFTER_DAYS) -> Column:
    return sale_date.isNotNull() & (loaded_at >= late_cutoff(sale_date, days))


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Per month of sale: sales, late sales, their revenue and the longest delay in days."""
    rows = sales.where(F.col("sale_date").isNotNull())
    late = is_late(F.col("sale_date"), F.col("loaded_at"))
    return rows.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(late.cast("long")).alias("late_sales"),
        money_sum(F.when(late, F.col("sales_amount"))).alias("late_amount"),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("sale_date"))).cast("int").alias("max_delay_days"),
    )


def hourly_volume(raw_sales: DataFrame, late_days: int = 7) -> DataFrame:
    """Raw rows, distinct sales and late rows per clock hour of arrival.

    Few sales are sent twice in an hour, so rows are counted per hour and sale only after their shuffle.
    """
    sale_date = parse_date(clean_text("sale_date"))
    late = sale_date.isNotNull() & (F.datediff(F.to_date("loaded_at"), sale_date) > late_days)
    hour = F.date_trunc("hour", "loaded_at").alias("window_start")
    sent = spread(raw_sales.select(hour, "sale_id", late.cast("long").alias("late")), "window_start", "sale_id")
    per_sale = sent.groupBy("window_start", "sale_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late"))
    return per_sale.groupBy("window_start").agg(
        F.sum("rows").alias("rows"),
        F.count("sale_id").alias("distinct_sales"),
        F.sum("late").alias("late_rows"),
    )


def reconcile_loads(delivered: DataFrame, fact: DataFrame, spec: TableSpec, sks: Sequence[str]) -> DataFrame:
    """Account for every delivered row by load day.

    Each row is rejected (a required id is null), kept, repeated (as new as the kept row of its
    key) or superseded by a later delivery. ``fact`` has one row per kept row, with its
    ``loaded_at``, its surrogate keys ``sks`` (null when unmatched) and ``sales_amount``.
    Copies are counted per key and load time first, so a key sent many times meets as few rows.
    """
    day = F.to_date("loaded_at").alias("load_date")
    typed = delivered.select(*[spec.typed(c).alias(c) for c in {*spec.required, "loaded_at"}])
    complete = reduce(and_, [F.col(c).isNotNull() for c in spec.required])
    rejected = typed.where(~complete).groupBy(day).agg(F.count(F.lit(1)).alias("rejected_rows"))
    sent = typed.where(complete).groupBy(spec.key, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    newest = F.col("loaded_at").eqNullSafe(F.max("loaded_at").over(Window.partitionBy(spec.key)))
    copies = sent.select(day, "n", newest.alias("newest")).groupBy("load_date").agg(
        F.sum(F.when(F.col("newest"), F.col("n") - 1)).alias("repeated_rows"),
        F.sum(F.when(~F.col("newest"), F.col("n"))).alias("superseded_rows"),
    )
    unmatched = reduce(or_, [F.col(k).isNull() for k in sks])
    kept = fact.groupBy(day).agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.sum(unmatched.cast("long")).alias("unmatched_rows"),
        money_sum("sales_amount").alias("kept_amount"),
    )
    parts = rejected.unionByName(copies, True).unionByName(kept, True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    received = total("rejected_rows") + total("superseded_rows") + total("repeated_rows") + total("kept_rows")
    counts = ("rejected_rows", "superseded_rows", "repeated_rows", "kept_rows", "unmatched_rows")
    return parts.groupBy("load_date").agg(
        received.alias("received_rows"), *[total(c).alias(c) for c in counts], money_sum("kept_amount").alias("kept_amount")
    )


def sales_vintages(delivered: DataFrame, spec: TableSpec, event_date: str, amount: str, loaded: str) -> DataFrame:
    """Each month's sales as they were known at the end of every later month.

    A delivered row counts from the month it was loaded until a later delivery of the same key
    replaces it. Both moments are changes to the totals of a month, so every state is a running
    sum over a few changes, and no row is copied into the months in which it counts.
    """
    month = F.trunc(loaded, "month")
    typed = typed_rows(delivered, spec).dropna(how="any", subset=list(spec.required)).withColumn("known_month", month)
    best = first_per_key(typed, [spec.key, "known_month"], spec.survivor_order())
    replaced = F.lead("known_month").over(Window.partitionBy(spec.key).orderBy("known_month"))
    states = best.withColumn("__replaced", replaced).select(
        F.trunc(event_date, "month").alias("sale_month"), F.col(amount).alias("amount"),
        F.explode(F.array(
            F.struct(F.col("known_month").alias("known_month"), F.lit(1).alias("sign")),
            F.struct(F.col("__replaced").alias("known_month"), F.lit(-1).alias("sign")),
        )).alias("change"),
    ).where("change.known_month is not null and sale_month is not null")
    changes = states.groupBy("sale_month", "change.known_month").agg(
        F.sum("change.sign").alias("transactions"),
        F.sum(F.col("change.sign") * F.col("amount").isNotNull().cast("int")).alias("priced"),
        F.sum(F.col("change.sign") * F.col("amount")).cast("decimal(38,2)").alias("total_sales"),
    )
    first, last = delivered.agg(F.min(month), F.max(month)).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    months = changes.select("sale_month").distinct().withColumn("known_month", F.explode(calendar))
    upto = Window.partitionBy("sale_month").orderBy("known_month")
    known = months.join(changes, ["sale_month", "known_month"], "left").select(
        "known_month", "sale_month",
        *[F.sum(c).over(upto).alias(c) for c in ("transactions", "priced", "total_sales")],
    )
    total = F.when(F.col("priced") > 0, F.col("total_sales")).cast("decimal(38,2)")
    return known.where("transactions > 0").select("known_month", "sale_month", "transactions", total.alias("total_sales"))
