"""Data-quality reports over delivered and cleaned tables.

All of them are aggregates: the profile unpivots a table into (column,
value) pairs and aggregates those, so each distinct value of each column
ships once per map task however often it repeats. Keys and load times, which
seldom repeat, are counted only after their shuffle: a map task would hold
nearly all of its rows in memory to save nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import clean_text
from starforge.operators.clean import reject_reasons
from starforge.operators.dedup import spread
from starforge.operators.kpis import money_sum
from starforge.spec import KEEP, TableSpec


def orphan_report(sales: DataFrame, roles: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per role, sales whose id matches no entity id (exact, case-sensitive).

    ``roles`` maps a role name to (entity table, id column shared with sales).
    Always one row per role: a role without misses shows 0, 0 and null.
    """
    parts = []
    for role, (entities, key) in roles.items():
        misses = sales.select(key, "sales_amount").join(entities.select(key), key, "left_anti")
        parts.append(
            misses.agg(
                F.lit(role).alias("role"),
                F.count(F.lit(1)).alias("unmatched_sales"),
                F.count_distinct(key).alias("unmatched_ids"),
                money_sum("sales_amount").alias("unmatched_amount"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Natural keys (first column, trimmed, empty as null) held by two or more raw rows.

    ``versions`` counts distinct rows after trimming every text value, so exact
    and padded copies count once and conflicting copies more.
    """
    parts = []
    for name, df in raw.items():
        first = df.columns[0]
        key_text = clean_text(F.col(first).cast("string")) if dict(df.dtypes)[first] == "string" else F.col(
            first
        ).cast("string")
        trimmed = [F.trim(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        rows = df.select(key_text.alias("natural_key"), F.struct(*trimmed).alias("__row"))
        grouped = (
            rows.where(F.col("natural_key").isNotNull())
            .groupBy("natural_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("__row").alias("versions"))
            .where(F.col("rows") >= 2)
        )
        parts.append(grouped.select(F.lit(name).alias("table_name"), "natural_key", "rows", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str, spec: TableSpec | None = None) -> DataFrame:
    """Rows, nulls, blanks, invalid and distinct values for every column of a raw table, also an empty one."""
    dtypes = dict(df.dtypes)
    kinds = dict(spec.columns) if spec else {}
    often, seldom = [], []
    for position, c in enumerate(df.columns):
        is_text = dtypes[c] == "string"
        blank = (F.col(c).isNotNull() & (F.trim(F.col(c)) == "")) if is_text else F.lit(False)
        invalid = spec.invalid(c) if spec and c in kinds else F.lit(False)
        repeats_seldom = c in kinds and (c == spec.key or kinds[c] == KEEP)
        (seldom if repeats_seldom else often).append(
            F.struct(
                (position * 4 + blank.cast("int") * 2 + F.coalesce(invalid, F.lit(False)).cast("int")).alias("code"),
                F.col(c).cast("string").alias("value"),
            )
        )
    parts = []
    if often:
        parts.append(df.select(F.explode(F.array(*often)).alias("cell")).select("cell.*"))
    if seldom:
        parts.append(spread(df.select(F.explode(F.array(*seldom)).alias("cell")).select("cell.*"), "code", "value"))
    # A value fixes whether it is blank or invalid, so a task keeps one small code and one count per value.
    counted = [cells.groupBy("code", "value").agg(F.count(F.lit(1)).alias("n")) for cells in parts]
    per_value = reduce(DataFrame.unionByName, counted)

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    name = F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.shiftright("code", 2) + 1)
    profile = per_value.groupBy(name.alias("column_name")).agg(
        F.sum("n").alias("rows"),
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(F.col("code").bitwiseAND(2) > 0).alias("blanks"),
        rows_where(F.col("code").bitwiseAND(1) > 0).alias("invalid"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(profile, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "invalid", "distinct_values")],
    )


def profile_tables(tables: Mapping[str, tuple[DataFrame, TableSpec | None]]) -> DataFrame:
    parts = [column_profile(df, name, spec) for name, (df, spec) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejects(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    parts = [reject_reasons(df, spec, name) for name, (df, spec) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_feed_checks(changes: DataFrame, known: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Five counts of change rows failing a check; a row may fail several."""
    cleaned = changes.select(
        *[clean_text(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in changes.dtypes]
    )
    known_ids = known.select(F.col(key).alias("__k"), F.lit(True).alias("__known")).distinct()
    flagged = cleaned.join(known_ids, cleaned[key] == known_ids["__k"], "left")
    base = flagged.agg(
        F.sum(F.col(key).isNull().cast("long")).alias("null_customer"),
        F.sum((F.col(key).isNotNull() & F.col("__known").isNull()).cast("long")).alias("unknown_customer"),
        F.sum(F.col(tracked[0]).isNull().cast("long")).alias("null_city"),
    )
    repeats = (
        cleaned.groupBy(*cleaned.columns)
        .count()
        .agg(F.sum(F.col("count") - 1).alias("exact_repeat"))
    )
    conflicts = (
        cleaned.groupBy(key, "change_date")
        .agg(F.count(F.lit(1)).alias("__n"), F.count_distinct(F.struct(*tracked)).alias("__v"))
        .agg(F.sum(F.when(F.col("__v") >= 2, F.col("__n")).otherwise(0)).alias("conflicting"))
    )
    parts = [
        _stack(base, ("null_customer", "unknown_customer", "null_city")),
        _stack(repeats, ("exact_repeat",)),
        _stack(conflicts, ("conflicting",)),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _stack(one_row: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Turn named columns of a one-row aggregate into (check_name, rows) rows."""
    cells = [
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
        for n in names
    ]
    return one_row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
