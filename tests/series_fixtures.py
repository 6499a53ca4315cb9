"""Small series built in the tests (made up for the tests, not real sales)."""

from __future__ import annotations

# Seasonal profile (percent of trend) of the synthetic series, January to December.
SEASON = [80, 75, 85, 90, 95, 90, 85, 140, 180, 110, 85, 85]


def synthetic(start_t: int = 1, months: int = 60, key: str | None = None):
    """``(key?, t, year, month, sales)`` rows: trend 1000 + 10 t times the
    seasonal profile, plus 900 at t = 15 and minus 800 at t = 46."""
    rows = []
    for t in range(start_t, start_t + months):
        month = (t - 1) % 12 + 1
        sales = (1000 + 10 * t) * SEASON[month - 1] / 100
        if t == 15:
            sales += 900
        if t == 46:
            sales -= 800
        year = 2021 + (t - 1) // 12
        rows.append(((key,) if key is not None else ()) + (t, year, month, float(sales)))
    return rows


SERIES_SCHEMA = "t int, year int, month int, sales double"
KEYED_SCHEMA = "family string, t int, year int, month int, sales double"
