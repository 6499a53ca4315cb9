"""Window specifications shared by the operators."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_series(keys: list[str]) -> WindowSpec:
    """All rows of one series (whole partition, no order)."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def by_series_month(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "month")
