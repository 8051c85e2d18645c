"""Tables delivered as lines of comma-separated files, with malformed lines kept whole.

A field that starts with a double quote runs to the next quote that is not doubled, and must end
there; inside, commas are text and two quotes mean one. Any other quote is plain text. Splitting
uses one pattern without backtracking, so a long or broken line costs no more than a good one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import TableStore

BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'


class MalformedLines(ValueError):
    """Delivered lines cannot be read as records."""


def read_lines(
    lines: DataFrame, line: str, fields: Sequence[str], keys: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """One row per line that is not empty: ``keep``, ``reason``, ``bad_line`` and the ``fields``.

    Fields are text as delivered, empty ones null. ``keys`` become 64-bit integers. A malformed line
    has null fields, its text in ``bad_line`` and the first reason that applies: ``bad_quote``,
    ``field_count``, or ``bad_<key>`` where a key is not an optional minus sign and digits.
    """
    whole = F.concat(F.lit(","), F.col(line))  # so that every field follows a comma
    parts = F.regexp_extract_all(whole, F.lit(f",({_FIELD})"), 1)
    texts = F.transform(parts, _unquoted)
    split = lines.where(F.col(line) != "").select(
        *keep, F.col(line).alias("__line"), whole.rlike(rf"\A(?:,{_FIELD})*+\z").alias("__quotes"), texts.alias("__texts")
    )
    values = {f: F.get("__texts", F.lit(i)) for i, f in enumerate(fields)}
    reason = F.when(~F.col("__quotes"), BAD_QUOTE).when(F.size("__texts") != len(fields), FIELD_COUNT)
    for key in keys:
        number = F.when(values[key].rlike(r"\A-?[0-9]+\z"), values[key].try_cast("long"))
        reason = reason.when(number.isNull(), f"bad_{key}")
        values[key] = number
    judged = split.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return judged.select(
        *keep, "reason", F.when(~good, F.col("__line")).alias("bad_line"),
        *[F.when(good, value).alias(name) for name, value in values.items()],
    )


def _unquoted(field: Column) -> Column:
    inside = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inside).otherwise(field), F.lit(""))


def load_lines(store: TableStore, read: DataFrame, name: str, quarantine: bool = False) -> DataFrame:
    """Store what :func:`read_lines` found: good rows in bronze ``name``, the others in ``name_rejects``.

    Without ``quarantine`` a malformed line raises :class:`MalformedLines` before anything is written.
    Returns all stored rows.
    """
    bad = F.col("reason").isNotNull()
    if not quarantine:
        first = read.where(bad).select("reason", "bad_line").first()
        if first is not None:
            raise MalformedLines(f"{name}: {first.reason} in line {first.bad_line!r}")
    good = store.publish(read.where(~bad).drop("reason", "bad_line"), "bronze", name)
    rejected = store.publish(read.where(bad), "bronze", f"{name}_rejects")
    return rejected.unionByName(good, allowMissingColumns=True).select(*read.columns)
