"""Reproducible synthetic sales drawn from the cleaned entity tables.

Each value is drawn from a hash of ``'<seed>:<column>:<sale_id>'`` (the first
eight hex digits of its MD5), so a row depends only on its id: the table is
the same for any partitioning, any number of tasks, and any retry. Entities
are chosen by 0-based position in natural-key order, which is a dense key
numbering joined on the drawn position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.session import materialise

# Quantity is 1 + draw mod QUANTITY_RANGE; the date is start + draw mod DAY_RANGE days.
QUANTITY_RANGE = 5
DAY_RANGE = 251


def draw(seed: int, column: str, row_id: Column) -> Column:
    """Unsigned 32-bit integer from the first eight hex digits of md5('<seed>:<column>:<id>')."""
    text = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _positions(entities: DataFrame, key: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    ranked = materialise(assign_surrogate_keys(entities.select(key, *extra), [key], "__pos", start=0), "synth-pos")
    return ranked, ranked.count()


def synthesize_sales(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    n: int,
    seed: int = 42,
    start: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """``n`` sales with ids 1..n; entities drawn uniformly with replacement."""
    sales = spark.range(1, n + 1).select(F.col("id").alias("sale_id"))
    sid = F.col("sale_id")
    sales = sales.select(
        "sale_id",
        F.date_add(F.lit(start), (draw(seed, "sale_date", sid) % DAY_RANGE).cast("int")).alias("sale_date"),
        (1 + draw(seed, "quantity", sid) % QUANTITY_RANGE).alias("quantity"),
        draw(seed, "customer_id", sid).alias("__c"),
        draw(seed, "product_id", sid).alias("__p"),
        draw(seed, "store_id", sid).alias("__s"),
    )
    for key, tag, extra in (
        ("customer_id", "__c", ()),
        ("product_id", "__p", ("price",)),
        ("store_id", "__s", ()),
    ):
        pos, count = _positions({"customer_id": customers, "product_id": products, "store_id": stores}[key], key, extra)
        if count == 0:
            raise ValueError(f"cannot draw {key}: the entity table is empty")
        sales = sales.join(pos, (F.col(tag) % count) == pos["__pos"], "left").drop("__pos", tag)
    return sales.select(
        "sale_id",
        "sale_date",
        "customer_id",
        "product_id",
        "store_id",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("price").cast("decimal(18,2)").alias("unit_price"),
    )
