"""Predefined queries: functions of ``(spark, data_dir)`` that read the inputs in a data directory.

Queries never modify their inputs. A query that maintains a table writes to a copy under
spark.checkpoint.dir, then reads it back and returns the result.

The ``*_SQL`` constant next to each query is its DuckDB reference implementation, with the inputs
as views. It is written for clarity rather than speed, and the tests compare the two.
"""
