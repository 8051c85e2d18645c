"""Column functions used by the cleaning rules: trimming and strict parsers."""

from starforge.functions.parsing import (
    clean_text,
    is_blank,
    month_start,
    parse_date,
    parse_long,
    parse_money,
)

__all__ = ["clean_text", "is_blank", "month_start", "parse_date", "parse_long", "parse_money"]
