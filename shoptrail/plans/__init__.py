"""Runnable jobs. Each takes ``(spark, location)`` and keyword options and returns its result.

A job reads its input tables from ``location``, composes operators and handles any writes.
Outputs without an explicit destination go to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules reproduce the jobs' default results in plain DuckDB SQL as an independent check.
"""
