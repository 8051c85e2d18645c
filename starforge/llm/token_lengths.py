"""Exact histogram of document lengths in tokens, with suffix sums for every context limit.

Documents are encoded whole, counted per length inside each task and summed. Every length that
occurs then learns how many documents are longer and how many tokens these hold. With those two
numbers the tokens that a context limit keeps, the documents it cuts and any quantile are exact,
also for limits between two lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import map_texts
from starforge.llm.tokens import word_encoder
from starforge.session import materialise

_SPAN = 4096  # lengths summed together before they are summed over the whole range


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per token length that occurs in the column ``text``.

    Columns: n_tokens, documents (of this length), longer_documents, longer_tokens (what those
    hold), all_documents, all_tokens, truncated_tokens (all that remain when each document is cut
    to n_tokens) and share (of documents that fit whole). Null and empty texts have length 0;
    repeated rows count each time. An empty table gives no rows. Other columns are not read.
    """

    def make():
        encoder = word_encoder(tokenizer)

        def count(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([len(x) // encoder.width for x in encoder.encode(_strings(texts))], pa.int64())]

        return count

    lengths = map_texts(docs, text, [], [T.StructField("n_tokens", T.LongType())], make)
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    return with_suffix_sums(materialise(counts, "lengths"))


def _strings(texts: pa.Array) -> list[str]:
    return [x or "" for x in texts.cast(pa.large_string()).to_pylist()]


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Complete a table (n_tokens, documents) with the columns of ``length_histogram``.

    Lengths are summed per span of 4096 first, so the only unpartitioned window sees one row per
    span.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    counts = counts.withColumn("span", F.floor(F.col("n_tokens") / _SPAN))
    after = W.orderBy(F.desc("span")).rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy(F.desc("span")).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    spans = (
        counts.groupBy("span")
        .agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "span",
            F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
            F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
            F.sum("d").over(everything).alias("all_documents"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    inside = W.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    longer = counts.join(spans, "span").select(
        "n_tokens",
        "documents",
        (F.col("d_after") + F.coalesce(F.sum("documents").over(inside), F.lit(0))).alias("longer_documents"),
        (F.col("t_after") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))).alias("longer_tokens"),
        "all_documents",
        "all_tokens",
    )
    kept = F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")
    return longer.withColumn("truncated_tokens", kept).withColumn(
        "share", 1 - F.col("longer_documents") / F.col("all_documents")
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Per context limit: the documents it cuts, and the tokens that remain when they are cut."""
    rows = []
    n, documents = F.col("n_tokens"), F.col("documents")
    for limit in limits:
        rows.append(F.struct(
            F.lit(int(limit)).cast("long").alias("context_limit"),
            F.coalesce(F.sum(F.when(n > limit, documents)), F.lit(0)).alias("cut_documents"),
            F.coalesce(F.sum(F.least(n, F.lit(int(limit))) * documents), F.lit(0)).alias("tokens"),
        ))
    return histogram.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Per share: the smallest length that at least this share of documents does not exceed."""
    rows = [
        F.struct(F.lit(float(s)).alias("share"), F.min(F.when(F.col("share") >= s, F.col("n_tokens"))).alias("n_tokens"))
        for s in shares
    ]
    return histogram.agg(F.array(*rows).alias("r")).select(F.inline("r"))
