"""Calendar arithmetic on integer periods.

A period ``t`` counts months from January of an origin year (``t = 1``).
Calendar fields of timestamps are always taken in UTC, whatever the session
time zone, by going through the epoch day number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French three-letter month names used on labels, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Fév", "Mar", "Avr", "Mai", "Jun",
                       "Jul", "Aoû", "Sep", "Oct", "Nov", "Déc"]

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (time-zone independent)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year_month(ts) -> tuple[Column, Column]:
    """``(year, month)`` of a time-zone aware timestamp, in UTC."""
    d = utc_date(ts)
    return F.year(d), F.month(d)


def wall_year_month(ts) -> tuple[Column, Column]:
    """``(year, month)`` of a ``TIMESTAMP_NTZ`` or date, as written."""
    c = _col(ts)
    return F.year(c), F.month(c)


def period_index(year, month, origin_year: int) -> Column:
    """``t = (year - origin_year) * 12 + month``; January of the origin is 1."""
    return ((_col(year) - F.lit(origin_year)) * 12 + _col(month)).cast("int")


def shift_month(year, month, months) -> tuple[Column, Column]:
    """The calendar ``(year, month)`` that lies ``months`` after ``(year, month)``."""
    step = F.lit(months) if isinstance(months, int) else _col(months)
    idx = _col(year) * 12 + (_col(month) - 1) + step
    return F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int")


def month_label(month, year) -> Column:
    """``Jul 2023``: French month abbreviation, a space and the 4-digit year;
    null when the month is not 1 to 12."""
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.concat(F.get(names, _col(month).cast("int") - 1), F.lit(" "),
                    F.lpad(_col(year).cast("string"), 4, "0"))
