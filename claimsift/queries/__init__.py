"""Predefined jobs and reports over a directory of warranty tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is treated as
read-only; all writes go to a new workspace in the cluster's shared directory. Each ``*_sql`` module
provides DuckDB SQL reference queries for its sibling module, which the tests compare against.
"""
