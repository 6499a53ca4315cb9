"""Strict parsing of numbers written as text.

``try_cast`` to double would accept ``NaN``, ``inf`` and Java suffixes such
as ``12d``; uploads must reject those, so text is matched against a plain
decimal pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.functions.text import strip_whitespace

# Optional sign, digits with an optional fraction (or a point and digits),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole number in decimal digits with an optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text) -> Column:
    """Double value of text that is a plain decimal number after trimming,
    else null.  ``' 12.5 '`` gives 12.5 and ``1e3`` gives 1000; ``NaN``,
    ``inf``, ``12d``, ``1,5`` and ``1 200`` give null."""
    s = strip_whitespace(text)
    value = s.try_cast("double")
    ok = s.rlike(DECIMAL_PATTERN)
    return F.when(ok & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_whole_number(text) -> Column:
    """Integer value of text that is a whole number in decimal digits with an
    optional sign (after trimming), else null."""
    s = strip_whitespace(text)
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("int"))
