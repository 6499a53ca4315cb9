"""Column expressions shared by the operators (all JVM-side built-ins)."""

from salescast.functions.calendar import (
    MONTH_ABBREVIATIONS,
    month_label,
    period_index,
    shift_month,
    utc_year_month,
    wall_year_month,
)
from salescast.functions.formatting import format_amount, format_fixed
from salescast.functions.numbers import parse_decimal_text, parse_whole_number
from salescast.functions.text import normalize_code, normalize_label, strip_whitespace

__all__ = [
    "MONTH_ABBREVIATIONS",
    "month_label",
    "period_index",
    "shift_month",
    "utc_year_month",
    "wall_year_month",
    "format_amount",
    "format_fixed",
    "parse_decimal_text",
    "parse_whole_number",
    "normalize_code",
    "normalize_label",
    "strip_whitespace",
]
