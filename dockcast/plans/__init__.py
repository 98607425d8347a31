"""Named queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have defaults. A query that
runs a job gives it a new directory under ``spark.checkpoint.dir`` and reports the output written there.
The ``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
