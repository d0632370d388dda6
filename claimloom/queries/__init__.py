"""Predefined queries over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that run a write job commit to a new directory under ``spark.checkpoint.dir`` and return
the data read back from it. Each ``*_sql`` module defines the equivalent queries in DuckDB SQL; the
tests compare the results.
"""
