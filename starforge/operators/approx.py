"""Approximate reports: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles Spark's mergeable quantile
summary, both as partial aggregates. Heavy hitters use mergeable Misra-Gries
summaries: each task keeps at most ``k`` counters (pandas inside the task),
only those counters cross the shuffle, and merging them keeps the guarantee
that an estimate falls short of the true weight by at most ``total / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: list[str], col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` per group (standard error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))


def approx_quantiles_by(
    df: DataFrame, keys: list[str], col: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, the values at the given quantiles (rank error at most n / accuracy)."""
    rows = df.where(F.col(col).isNotNull())
    qs = list(quantiles.values())
    agg = rows.groupBy(*keys).agg(F.percentile_approx(col, qs, accuracy).alias("__q"))
    dtype = dict(df.dtypes)[col]
    return agg.select(*keys, *[F.col("__q")[i].cast(dtype).alias(name) for i, name in enumerate(quantiles)])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, keep the positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(item: str, weight: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf.groupby(item)[weight].sum()
            counters = _prune(counters.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({item: counters.index.astype(str), "count": counters.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, item: str, weight: str, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Items whose weight is at least about ``support`` of the total, with estimated weights.

    Positive weights go through the summaries; the rare non-positive weights
    (returns, corrections) are added back exactly per item. Every estimate is
    within ``total / (k + 1)`` of the true weight, so with ``k`` = 2000 an item
    of 1.5 % is always reported and one of 0.5 % never is.
    """
    rows = df.where(F.col(item).isNotNull() & F.col(weight).isNotNull()).select(
        F.col(item).cast("string").alias(item), F.col(weight).cast("long").alias(weight)
    )
    positive = rows.where(F.col(weight) > 0)
    schema = f"{item} string, count long"
    merged = (
        positive.mapInPandas(_summaries(item, weight, k), schema)
        .groupBy(item)
        .agg(F.sum("count").alias("count"))
    )
    top = merged.orderBy(F.col("count").desc()).limit(k + 1).agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).first()
    cut = int(top["m"]) if top["n"] == k + 1 else 0
    estimates = merged.select(item, (F.col("count") - F.lit(cut)).alias("count")).where(F.col("count") > 0)
    negative = rows.where(F.col(weight) <= 0).groupBy(item).agg(F.sum(weight).alias("__neg"))
    total = rows.agg(F.sum(weight)).first()[0] or 0
    adjusted = estimates.join(negative, item, "left").select(
        item, (F.col("count") + F.coalesce(F.col("__neg"), F.lit(0))).cast("long").alias("approx_units")
    )
    return adjusted.where(F.col("approx_units") >= F.lit(support * total))
