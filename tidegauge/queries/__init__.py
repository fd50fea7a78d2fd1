"""Predefined queries: functions that take `(spark, data_dir)` and run one report or job on a data directory.

Queries that write data use a scratch store in the session's checkpoint directory and return the result read back
from it, so the data directory is never modified. Each query has a matching constant with the suffix `_SQL` that
holds the equivalent DuckDB SQL. The tests compare the two results.
"""
