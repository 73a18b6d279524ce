"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that persist data write to a new directory under `spark.checkpoint.dir` and read their
results from there; the data directory is read-only. Streams run until they have processed all
available input.
"""
