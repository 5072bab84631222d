"""Predefined queries over a data directory: functions that take ``(spark, sf_dir)`` and return a DataFrame.

`sf_dir` contains the tables in :data:`affinity.sources.tables.SCHEMAS`. Queries that run a job
write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results
in DuckDB SQL as an independent check.
"""
