"""Type 2 history for a versioned dimension, applied set-wise.

Changes are judged date by date against the dimension left by all earlier
dates. That sequential rule has a closed form, so every change date is applied
in one pass instead of one job per date:

* A change dated before the entity's current version starts can only be judged
  against that version (all later changes come after it in date order): it is
  ``unchanged`` when its values equal the current ones, else ``backdated``.
* For the remaining changes of an entity, in date order, the current values
  just before a change are the values of the previous change (equal or not,
  after it the entity holds them), or the current version's values for the
  first. So a change is ``changed`` exactly when it differs from its
  predecessor: a ``lag`` over the entity's changes.

An entity's changes are bounded by the number of distinct change dates, since
only one row per entity and date counts, so the per-entity window stays small
however skewed the feed is. New versions of one date get keys after all
earlier ones, in natural-key order: a dense numbering over (date, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.parsing import clean_text
from starforge.operators.dedup import first_per_key
from starforge.operators.dimensions import OPEN_END, max_key
from starforge.operators.keys import assign_surrogate_keys
from starforge.session import materialise

CHANGED = "changed"
UNCHANGED = "unchanged"
NOT_FOUND = "not_found"
BACKDATED = "backdated"


def clean_change_feed(
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    date_col: str = "change_date",
    received_col: str = "received_at",
) -> DataFrame:
    """Counted changes: trimmed, keyed, one per (key, date).

    The latest received row of a (key, date) counts; ties go to the smallest
    tracked values, nulls last.
    """
    cleaned = changes.select(
        clean_text(key).alias(key),
        *[clean_text(c).alias(c) for c in tracked],
        F.col(date_col),
        F.col(received_col),
    ).where(F.col(key).isNotNull())
    order = [F.col(received_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tracked]]
    return first_per_key(cleaned, [key, date_col], order).select(key, date_col, *tracked)


def _same(a: Column, b: Column, fields: Sequence[str]) -> Column:
    out = F.lit(True)
    for f in fields:
        out = out & a[f].eqNullSafe(b[f])
    return out


def classify_changes(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    date_col: str = "change_date",
    on_missing: str = "ignore",
) -> DataFrame:
    """Label each counted change ``changed``, ``unchanged``, ``backdated`` or ``not_found``.

    ``changes`` holds one row per (key, date) with the tracked columns (see
    :func:`clean_change_feed`). Output: key, date, tracked columns, status.
    With ``on_missing="insert"`` only an unknown entity's first change is ``not_found``: it
    creates the entity, and later ones are judged against it.
    """
    if on_missing not in ("ignore", "insert"):
        raise ValueError(f"on_missing must be 'ignore' or 'insert', not {on_missing!r}")
    current = dim.where(F.col("is_current")).select(
        F.col(key),
        F.struct(*[F.col(c) for c in tracked]).alias("__cur"),
        F.col("effective_date").alias("__cur_from"),
        F.lit(True).alias("__found"),
    )
    joined = changes.join(current, key, "left")
    found = F.coalesce(F.col("__found"), F.lit(False))
    in_sequence = found & (F.col("__cur_from").isNull() | (F.col(date_col) >= F.col("__cur_from")))
    if on_missing == "insert":
        in_sequence = ~found | in_sequence
    joined = joined.withColumn("__in_seq", in_sequence).withColumn(
        "__new", F.struct(*[F.col(c) for c in tracked])
    )
    previous = F.lag("__new").over(Window.partitionBy(key, "__in_seq").orderBy(date_col))
    reference = F.when(F.col("__in_seq") & previous.isNotNull(), previous).otherwise(F.col("__cur"))
    status = (
        F.when(~found & (previous.isNull() | F.lit(on_missing == "ignore")), F.lit(NOT_FOUND))
        .when(_same(F.col("__new"), reference, tracked), F.lit(UNCHANGED))
        .when(~F.col("__in_seq"), F.lit(BACKDATED))
        .otherwise(F.lit(CHANGED))
    )
    return joined.select(key, date_col, *tracked, status.alias("status"))


def apply_classified(
    dim: DataFrame,
    classified: DataFrame,
    key: str,
    sk: str,
    tracked: Sequence[str],
    date_col: str = "change_date",
    on_missing: str = "ignore",
) -> DataFrame:
    """Expire changed current versions and add their successors.

    Every existing row keeps its key; only current rows of changed entities
    change (expiry set to the first change date, no longer current). Each
    change opens a version that copies the untracked attributes and expires at
    the entity's next change, or never. With ``on_missing="insert"`` a change that
    found no entity opens the first version of a new one, without untracked attributes.
    """
    applied = [CHANGED, NOT_FOUND] if on_missing == "insert" else [CHANGED]
    changed = materialise(classified.where(F.col("status").isin(applied)).select(key, date_col, *tracked), "changed")
    keyed = assign_surrogate_keys(changed, [date_col, key], sk, start=max_key(dim, sk) + 1)
    return _open_versions(dim, keyed, key, sk, tracked, date_col)


def _open_versions(
    dim: DataFrame, keyed: DataFrame, key: str, sk: str, tracked: Sequence[str], date_col: str
) -> DataFrame:
    """``dim`` with one more version for each keyed change; fails if an entity has several current rows."""
    untracked = [
        c for c in dim.columns if c not in (sk, key, *tracked, "effective_date", "expiry_date", "is_current")
    ]
    nxt = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    versions = keyed.select(
        sk,
        key,
        *tracked,
        F.col(date_col).alias("effective_date"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("expiry_date"),
        nxt.isNull().alias("is_current"),
    )
    current = dim.where(F.col("is_current"))
    successors = versions.join(current.select(key, *untracked), key, "left").select(*dim.columns)
    first_change = keyed.groupBy(key).agg(F.min(date_col).alias("__first_change"))
    closed = single_current(current, key).join(first_change, key, "left").select(
        *[
            F.coalesce(F.col("__first_change"), F.col("expiry_date")).alias(c)
            if c == "expiry_date"
            else (F.col("is_current") & F.col("__first_change").isNull()).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in dim.columns
        ]
    )
    history = dim.where(~F.col("is_current"))
    return history.unionByName(closed).unionByName(successors)


def single_current(current: DataFrame, key: str) -> DataFrame:
    """The given current rows; computing them fails if an entity has more than one.

    The check is part of the plan, so a broken dimension stops the job that would publish its
    successor, without a job of its own.
    """
    message = F.concat(F.lit(f"several current rows for {key} "), F.col(key))
    checked = F.when(F.col("__rows") > 1, F.raise_error(message)).otherwise(F.lit(True))
    return current.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(key))).where(checked).drop("__rows")


def correct_history(
    dim: DataFrame,
    feed: DataFrame,
    entities: DataFrame,
    key: str,
    sk: str,
    tracked: Sequence[str],
    date_col: str = "change_date",
    received_col: str = "received_at",
) -> DataFrame:
    """The dimension after judging all changes of some ``entities`` again; every other row stays as it is.

    ``feed`` holds every change delivered so far, early or late, as :func:`clean_change_feed`
    takes it. The entities' versions become those that one run over the whole feed would give, so a
    late change can split a version, correct one, or make a later one needless. Published keys stay:
    an entity's first version keeps its own, and so does a version that a change of the same date had
    begun. Other versions get keys after the highest one, by date and entity. Doing it again changes
    nothing.
    """
    entities = entities.select(key).distinct()
    delivered = feed.join(entities, clean_text(feed[key]) == entities[key], "left_semi")
    known = dim.join(entities, key, "left_semi")
    first = F.min(sk).over(Window.partitionBy(key))
    known = materialise(known.withColumn("__first", F.col(sk) == first), "rejudged")
    reopened = known.where("__first").select(
        *[
            F.lit(OPEN_END).alias(c) if c == "expiry_date" else F.lit(True).alias(c) if c == "is_current" else F.col(c)
            for c in dim.columns
        ]
    )
    counted = clean_change_feed(delivered, key, tracked, date_col, received_col)
    classified = classify_changes(reopened, counted, key, tracked, date_col)
    changed = classified.where(F.col("status") == CHANGED).select(key, date_col, *tracked)
    published = known.where(~F.col("__first")).select(key, F.col("effective_date").alias(date_col), sk)
    changed = materialise(changed.join(published, [key, date_col], "left"), "rejudged-changes")
    fresh = changed.where(F.col(sk).isNull()).drop(sk)
    keyed = changed.where(F.col(sk).isNotNull()).unionByName(
        assign_surrogate_keys(fresh, [date_col, key], sk, start=max_key(dim, sk) + 1)
    )
    others = dim.join(entities, key, "left_anti")
    checked = single_current(others.where("is_current"), key).unionByName(others.where("not is_current"))
    still_one = single_current(known.where("is_current"), key).select(key)
    corrected = _open_versions(reopened.join(still_one, key, "left_semi"), keyed, key, sk, tracked, date_col)
    return checked.unionByName(corrected).select(*dim.columns)


def changed_since(old: DataFrame, new: DataFrame, key: str, sk: str) -> DataFrame:
    """Entities whose versions differ between two states of a dimension, and the first date (``since``) that differs."""

    def periods(dim: DataFrame, name: str) -> DataFrame:
        period = F.struct("valid_from", "expiry_date", "is_current")
        return with_validity(dim, key, sk).select(key, sk, period.alias(name))

    both = periods(old, "__old").join(periods(new, "__new"), [key, sk], "full")
    kept = F.col("__old").isNotNull() & F.col("__new").isNotNull()
    since = F.when(kept, F.least("__old.expiry_date", "__new.expiry_date")).otherwise(
        F.coalesce("__new.valid_from", "__old.valid_from")
    )
    return both.where(~F.col("__old").eqNullSafe(F.col("__new"))).groupBy(key).agg(F.min(since).alias("since"))


def apply_changes(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    sk: str,
    tracked: Sequence[str],
    date_col: str = "change_date",
    on_missing: str = "ignore",
) -> tuple[DataFrame, DataFrame]:
    """Classify counted changes and apply them; returns (new dimension, statuses)."""
    classified = classify_changes(dim, changes, key, tracked, date_col, on_missing)
    return apply_classified(dim, classified, key, sk, tracked, date_col, on_missing), classified


def current_rows(dim: DataFrame) -> DataFrame:
    """The current version of every entity."""
    return dim.where(F.col("is_current"))


def latest_rows(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Per entity, the version with the highest surrogate key."""
    return first_per_key(dim, [key], [F.col(sk).desc()])


def history(dim: DataFrame, key: str, sk: str, min_versions: int = 2) -> DataFrame:
    """All versions of entities that have at least ``min_versions`` of them."""
    counts = F.count(F.lit(1)).over(Window.partitionBy(key))
    return dim.withColumn("__versions", counts).where(F.col("__versions") >= min_versions).drop("__versions")


def with_validity(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Add ``valid_from``: the effective date, or the beginning of time for an entity's first version."""
    first = F.min(sk).over(Window.partitionBy(key))
    return dim.withColumn(
        "valid_from",
        F.when(F.col(sk) == first, F.lit("0001-01-01").cast("date")).otherwise(F.col("effective_date")),
    )


def as_of(dim: DataFrame, key: str, sk: str, on_date) -> DataFrame:
    """Each entity's version valid on ``on_date``, by the rule that links facts to versions.

    A version ends the day before its expiry date, so one that a change replaced on its first day
    is never valid, unless it is the entity's first: that counts from the beginning of time.
    """
    t = F.lit(on_date).cast("date")
    valid = with_validity(dim, key, sk)
    return valid.where((F.col("valid_from") <= t) & (t < F.col("expiry_date"))).drop("valid_from")


def integrity_checks(dim: DataFrame, key: str, sk: str, order: str | None = None) -> DataFrame:
    """Four checks on a versioned dimension, each a count of failing entities (or keys).

    Versions are chained in key order, or by ``order`` (``valid_from`` for a corrected history,
    whose later keys may belong to earlier dates).
    """
    dim = with_validity(dim, key, sk)
    per_entity = dim.groupBy(key).agg(
        F.sum(F.col("is_current").cast("int")).alias("__current"),
        F.max(
            (F.col("is_current") & (F.col("expiry_date") != F.lit(OPEN_END)))
            | (~F.col("is_current") & (F.col("expiry_date") == F.lit(OPEN_END)))
        ).alias("__bad_expiry"),
    )
    prev_expiry = F.lag("expiry_date").over(Window.partitionBy(key).orderBy(order or sk))
    breaks = (
        dim.select(key, (prev_expiry.isNotNull() & ~F.col("effective_date").eqNullSafe(prev_expiry)).alias("__b"))
        .where("__b")
        .select(key)
        .distinct()
    )
    dup_keys = dim.groupBy(sk).count().where(F.col("count") > 1)
    spark = dim.sparkSession
    not_one = per_entity.where(F.coalesce(F.col("__current"), F.lit(0)) != 1).select(
        F.lit("not_one_current").alias("check_name")
    )
    bad_exp = per_entity.where("__bad_expiry").select(F.lit("bad_expiry").alias("check_name"))
    dup = dup_keys.select(F.lit("duplicate_keys").alias("check_name"))
    brk = breaks.select(F.lit("broken_chain").alias("check_name"))
    failures = not_one.unionByName(dup).unionByName(brk).unionByName(bad_exp)
    names = spark.createDataFrame(
        [("not_one_current",), ("duplicate_keys",), ("broken_chain",), ("bad_expiry",)], "check_name string"
    )
    counts = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("violations"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


def require_integrity(dim: DataFrame, key: str, sk: str, order: str | None = None) -> DataFrame:
    """The result of :func:`integrity_checks`; ValueError if any check counts a violation."""
    checks = materialise(integrity_checks(dim, key, sk, order), "integrity")
    broken = {r.check_name: r.violations for r in checks.where("violations > 0").collect()}
    if broken:
        raise ValueError(f"the versioned dimension is broken: {broken}")
    return checks
