"""Predefined queries that take a SparkSession and a log archive path and return a DataFrame.

Each query runs a job, report or operator over full archive tables. Jobs write to scratch space,
so queries never modify the archive. The `sql` directory has DuckDB equivalents of most queries.
"""
