"""Dimensions: keyed entity tables, optionally versioned (type 2).

A versioned dimension carries ``effective_date``, ``expiry_date`` and
``is_current``; its initial load opens one current version per entity.
Extending a dimension with entities first seen later never renumbers the
keys it already holds: new keys start after the current maximum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys

OPEN_END = dt.date(9999, 12, 31)


def build_dimension(
    source: DataFrame,
    key: str,
    sk: str,
    attributes: Sequence[str],
    effective_from: str | None = None,
    start: int = 1,
) -> DataFrame:
    """Keyed dimension: ``sk`` is the rank of ``key`` (code-point order) from ``start``.

    With ``effective_from`` the dimension is versioned and this is its initial
    load: every entity gets one current version that opens on that column's
    date and never expires.
    """
    extra = [effective_from] if effective_from and effective_from not in attributes else []
    base = source.select(key, *attributes, *extra)
    keyed = assign_surrogate_keys(base, [key], sk, start=start)
    cols = [F.col(sk), F.col(key), *[F.col(a) for a in attributes]]
    if effective_from:
        cols += [
            F.col(effective_from).cast("date").alias("effective_date"),
            F.lit(OPEN_END).alias("expiry_date"),
            F.lit(True).alias("is_current"),
        ]
    return keyed.select(*cols)


def max_key(dim: DataFrame, sk: str) -> int:
    """Highest surrogate key of a dimension, 0 when empty (one scalar to the driver)."""
    value = dim.agg(F.max(sk)).first()[0]
    return int(value or 0)


def extend_dimension(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    sk: str,
    attributes: Sequence[str],
    effective_from: str | None = None,
) -> DataFrame:
    """Add one row for each source entity absent from ``dim``; keep every existing row.

    New keys are ``max(sk) + rank`` of the new natural keys in code-point order.
    Running it again with the same source adds nothing.
    """
    fresh = source.join(dim.select(key), key, "left_anti")
    added = build_dimension(fresh, key, sk, attributes, effective_from, start=max_key(dim, sk) + 1)
    return dim.unionByName(added.select(*dim.columns))
