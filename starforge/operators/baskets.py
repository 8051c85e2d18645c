"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialise


def bought_together(view: DataFrame) -> DataFrame:
    """Baskets and lift of every pair of products that share a basket.

    A basket holds the distinct products of one customer on one date. ``lift`` compares the
    baskets with both products to what independent purchases would give. The baskets are stored
    once. The join pairs products inside a basket only, so its size follows what one customer
    buys in a day, and pairs are counted before they are shuffled.
    """
    basket = ["customer_id", "sale_date"]
    bought = view.select(*basket, "product_id").dropna().distinct()
    bought = materialise(bought, "baskets")
    all_baskets = bought.select(*basket).distinct().count()
    pairs = (
        bought.withColumnRenamed("product_id", "product_a")
        .join(bought.withColumnRenamed("product_id", "product_b"), basket)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    holding = bought.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    with_counts = pairs.join(holding.toDF("product_a", "n_a"), "product_a").join(
        holding.toDF("product_b", "n_b"), "product_b"
    )
    lift = F.col("baskets") * F.lit(float(all_baskets)) / (F.col("n_a") * F.col("n_b"))
    return with_counts.select("product_a", "product_b", "baskets", lift.alias("lift"))
