"""Facts: swap natural ids for surrogate keys; denormalised star views.

Every lookup is a left join, so a sale whose id matches no dimension row stays
with a null key. A lookup against a versioned dimension also matches on the
event date: the version with ``valid_from <= date < expiry_date`` is chosen,
where an entity's first version counts from the beginning of time and a null
date takes the current version. That is still an equi-join on the natural key
(plus a residual range condition), so Spark plans it as a hash or sort-merge
join; an entity's versions are few, so the range check never fans out.

Dimensions are stored tables, so Spark knows their size in bytes: it broadcasts
one that is small enough, and otherwise shuffles both sides on the key, where
adaptive execution splits skewed keys (a flagship store, a heavy buyer). A lookup
of nothing but surrogate keys is broadcast up to a few million entities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedup import key_lookup
from starforge.operators.scd2 import with_validity
from starforge.session import materialise

@dataclass(frozen=True)
class Lookup:
    """One dimension lookup of a fact.

    ``attributes`` maps dimension columns to output names, for lookups that
    also carry descriptive columns (the denormalised view).
    """

    dimension: DataFrame
    key: str
    sk: str
    versioned: bool = False
    attributes: dict[str, str] = field(default_factory=dict)


def _lookup(events: DataFrame, lk: Lookup, event_date: str | None, keep_key: bool) -> DataFrame:
    dim = with_validity(lk.dimension, lk.key, lk.sk) if lk.versioned else lk.dimension
    cols = [F.col(lk.key).alias("__nk"), F.col(lk.sk)]
    cols += [F.col(c).alias(a) for c, a in lk.attributes.items()]
    helpers = ["__valid_from", "__expiry_date", "__is_current"] if lk.versioned else []
    if lk.versioned:
        cols += [F.col("valid_from").alias("__valid_from"), F.col("expiry_date").alias("__expiry_date"),
                 F.col("is_current").alias("__is_current")]
    right = dim.select(*cols)
    if lk.versioned:
        # Store the prepared side once: a join input that is a plain scan lets
        # adaptive execution split a skewed key (a heavy buyer) across tasks,
        # which it cannot do behind the window that derives valid_from.
        right = materialise(right, "versioned-lookup")
    elif not lk.attributes:
        # Short keys of a few million entities are cheaper to send to every task than the events are to shuffle.
        right = key_lookup(right, right.count())
    cond = events[lk.key] == right["__nk"]
    if lk.versioned:
        d = events[event_date] if event_date else F.lit(None).cast("date")
        cond = cond & (
            (d.isNull() & right["__is_current"])
            | (d.isNotNull() & (right["__valid_from"] <= d) & (d < right["__expiry_date"]))
        )
    joined = events.join(right, cond, "left")
    if not keep_key:
        joined = joined.drop(events[lk.key])
    return joined.drop("__nk", *helpers)


def build_fact(
    events: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[str],
    event_date: str | None = None,
    keep_natural_keys: bool = False,
) -> DataFrame:
    """Replace each lookup's natural key by its surrogate key; select ``columns``.

    One row per event, never more or fewer, provided each dimension holds
    one row per key (one valid version per key and date when versioned).
    """
    out = events
    for lk in lookups:
        out = _lookup(out, lk, event_date, keep_key=keep_natural_keys)
    return out.select(*columns)


def star_view(fact: DataFrame, lookups: Sequence[Lookup], columns: Sequence[str]) -> DataFrame:
    """Fact rows with the attributes of the dimension rows their keys point to.

    Joins on surrogate keys whatever the ``is_current`` flag, so each row shows
    the version it was recorded against. Only the given lookups are joined,
    so a report that needs one dimension does not pay for the others.
    """
    out = fact
    for lk in lookups:
        right = lk.dimension.select(
            F.col(lk.sk).alias("__sk"), *[F.col(c).alias(a) for c, a in lk.attributes.items()]
        )
        out = out.join(right, out[lk.sk] == right["__sk"], "left").drop("__sk")
    return out.select(*columns)
