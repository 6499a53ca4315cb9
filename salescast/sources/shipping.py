"""Shipping Python helper code to executors.

Functions that run inside Python workers (pandas UDFs, ``mapInPandas``)
are pickled with their module's code by value, so executors need only
PySpark, NumPy and pandas - not this package - on their path.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
