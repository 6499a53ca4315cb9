"""Seasonal sales forecasting for many monthly series at once, on Spark.

The package turns sales transactions or uploaded monthly files into
monthly series, repairs outliers, fits three trends (least squares,
moving average, exponential smoothing), scores them, derives
multiplicative seasonal indices and forecasts the next months with
pessimistic and optimistic scenarios.  Every operator is a function from
DataFrame to DataFrame that works on any number of series, identified by
a list of key columns (``keys=[]`` is a single series).

Layout:

* ``functions``  column expressions (calendar, numbers, text, formatting)
* ``sources``    readers and sinks (invoice feed, CSV uploads, workbooks)
* ``operators``  the forecasting operators on long monthly tables
* ``plans``      composed pipelines and the ready-made queries and jobs
* ``streaming``  Structured Streaming versions of the feed roll-ups
"""

__version__ = "0.1.0"
