"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries bind the operators and jobs to the tables, the default thresholds and the colour models. Job output
is written to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain simple DuckDB SQL
reference implementations that the tests compare against.
"""
