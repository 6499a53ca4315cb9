"""Text normalisation for codes and labels that arrive padded or in any case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text) -> Column:
    """Remove white space at both ends, no-break spaces included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def normalize_code(text) -> Column:
    """Trimmed and upper-cased; null when null or blank."""
    s = F.upper(strip_whitespace(text))
    return F.when(s != "", s)


def normalize_label(text) -> Column:
    """Trimmed and lower-cased; null when null or blank."""
    s = F.lower(strip_whitespace(text))
    return F.when(s != "", s)
