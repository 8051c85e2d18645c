"""Bronze to silver: trim, type, drop rows without keys, deduplicate, derive.

The order of steps matters: trimming before deduplication makes padded copies
of a key collapse, and blank keys become null so they are dropped rather than
surviving as a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedup import first_of_few_copies, first_per_key
from starforge.spec import TableSpec

NULL_KEY = "null_key"
# Reject reason for a value that fails its column kind's parse rule.
BAD_VALUE_REASONS = {"date": "bad_date", "long": "bad_quantity", "money": "bad_price"}


def typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every delivered row, trimmed and typed, with derived measures; no row dropped."""
    return _with_measures(df.select(*[spec.typed(c).alias(c) for c in spec.column_names]), spec)


def _with_measures(typed: DataFrame, spec: TableSpec) -> DataFrame:
    derived = {m.name: m.expr().alias(m.name) for m in spec.measures}
    return typed.select(*[derived.get(c, F.col(c)) for c in spec.output_columns()])


def clean_table(df: DataFrame, spec: TableSpec, on_error: str = "null") -> DataFrame:
    """The silver form of a delivered table: one typed row per natural key.

    Text that fails its column's parse rule becomes null (``on_error="null"``).
    With ``on_error="raise"`` the job first counts such values and raises if
    there are any, naming the columns.
    """
    if on_error == "raise":
        bad = [name for name, kind in spec.columns if kind in BAD_VALUE_REASONS]
        if bad:
            counts = df.agg(*[F.sum(spec.invalid(c).cast("long")).alias(c) for c in bad]).first()
            failing = {c: counts[c] for c in bad if counts[c]}
            if failing:
                raise ValueError(f"{spec.name}: values that fail their type: {failing}")
    elif on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    typed = df.select(*[spec.typed(c).alias(c) for c in spec.column_names])
    if spec.required:
        typed = typed.dropna(how="any", subset=list(spec.required))
    # Measures are derived from the survivors, so the shuffle does not carry them.
    if spec.few_copies and spec.key in spec.required:
        return _with_measures(first_of_few_copies(typed, spec.key, spec.survivor_order()), spec)
    return _with_measures(first_per_key(typed, [spec.key], spec.survivor_order(), few_copies=True), spec)


def reject_reasons(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Rows the silver layer drops or cannot type, with the first reason that applies.

    Reasons, in order: ``null_key`` (a required id is null after trimming), then
    ``bad_<kind>`` for each typed column whose non-blank text fails to parse.
    Repeated raw rows give repeated output rows.
    """
    first_col = spec.column_names[0]
    checks = [(_any([spec.typed(c).isNull() for c in spec.required]), NULL_KEY)]
    for name, kind in spec.columns:
        if kind in BAD_VALUE_REASONS:
            checks.append((spec.invalid(name), BAD_VALUE_REASONS[kind]))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(first_col).cast("string").alias("raw_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
