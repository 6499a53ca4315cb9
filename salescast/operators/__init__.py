"""Forecasting operators on long monthly tables ``(*keys, t, year, month, sales)``.

Each operator takes the key columns that identify a series; an empty list
means one series.  Row-level operators use windows partitioned by the keys,
so after one ``repartition(*keys)`` a whole chain runs without another
exchange, and null keys form a series of their own.
"""
