"""Composed pipelines and the ready-made queries and jobs.

Every query function takes ``(spark, data_dir)``, reads its tables from
``data_dir/<table>.parquet`` and returns a lazy DataFrame.
"""
