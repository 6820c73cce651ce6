"""Named queries: every report and job as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is treated as read-only and holds one Parquet table per input; see :mod:`paycanon.queries.inputs`.
Queries that run a job write to new directories under ``spark.checkpoint.dir``. Time-dependent
queries also accept a ``run_time`` in UTC.

A ``*_SQL`` constant next to a query is an independent reference implementation. It expects a DuckDB
session in UTC with the input tables registered as views. The tests compare the two results.
"""
