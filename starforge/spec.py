"""Declarative table specifications.

A :class:`TableSpec` says how a delivered (bronze) table becomes its typed
silver table: the type of every column, the natural key, which columns must be
present, how the survivor among rows of one key is chosen, and which measures
are derived. The cleaning operators read nothing else, so one code path serves
every source of the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.parsing import MONEY_TYPE, clean_text, parse_date, parse_long, parse_money

# Column kinds. "keep" passes an already typed column through unchanged.
TEXT = "text"
DATE = "date"
MONEY = "money"
LONG = "long"
KEEP = "keep"

_PARSERS = {DATE: parse_date, MONEY: parse_money, LONG: parse_long}


@dataclass(frozen=True)
class Measure:
    """A derived column: ``name = left × right`` cast to ``dtype``; null if either is null."""

    name: str
    left: str
    right: str
    dtype: str = MONEY_TYPE

    def expr(self) -> Column:
        return F.try_multiply(F.col(self.left), F.col(self.right)).try_cast(self.dtype)


@dataclass(frozen=True)
class TableSpec:
    """How one source table is typed, keyed and deduplicated."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    required: tuple[str, ...] = ()
    # Survivor order among rows of one key: (column, descending) pairs, nulls
    # last; the remaining columns follow ascending in table order.
    survivor_first: tuple[tuple[str, bool], ...] = ()
    measures: tuple[Measure, ...] = field(default_factory=tuple)
    # Few keys of a large table are delivered more than once.
    few_copies: bool = False
    # Where derived measures sit: after this column (default: at the end).
    measures_after: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def typed(self, column: str) -> Column:
        """The silver value of one column, parsed from its cleaned text."""
        kind = self.kind(column)
        if kind == KEEP:
            return F.col(column)
        text = clean_text(F.col(column))
        parser = _PARSERS.get(kind)
        return parser(text) if parser else text

    def invalid(self, column: str) -> Column:
        """True where cleaned text is present but fails the column's parse rule."""
        kind = self.kind(column)
        if kind not in _PARSERS:
            return F.lit(False)
        text = clean_text(F.col(column))
        return text.isNotNull() & _PARSERS[kind](text).isNull()

    def output_columns(self) -> list[str]:
        names = self.column_names
        measure_names = [m.name for m in self.measures]
        if not measure_names:
            return names
        if self.measures_after is None:
            return names + measure_names
        at = names.index(self.measures_after) + 1
        return names[:at] + measure_names + names[at:]

    def survivor_order(self) -> list[Column]:
        """Sort expressions that put the surviving row of a key first.

        Measures follow from the other columns, so they never decide.
        """
        first = [c for c, _ in self.survivor_first]
        order = [
            F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
            for c, desc in self.survivor_first
        ]
        for name in self.column_names:
            if name != self.key and name not in first:
                order.append(F.col(name).asc_nulls_last())
        return order
