"""Display formatting of amounts (point as decimal mark, no grouping)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed(value, digits: int) -> Column:
    """``value`` rounded to ``digits`` decimals and written with a point,
    a leading minus when negative and no thousands separator; null stays
    null.  Adding 0.0 turns a rounded negative zero into zero."""
    rounded = F.round(_col(value), digits) + F.lit(0.0)
    return F.format_string(f"%.{digits}f", rounded)


def format_amount(value, unit: str = "kMAD", digits: int = 1) -> Column:
    """``200`` gives ``200.0 kMAD``."""
    text = format_fixed(value, digits)
    return F.when(_col(value).isNotNull(), F.concat(text, F.lit(" " + unit)))
