"""End-to-end pipelines (plans). Each takes ``(spark, extracts)`` and returns its result.

``extracts`` is a directory of Parquet tables or any :class:`~rolebook.sources.base.Source`. A plan that modifies the
contact table writes to a new table in the shared scratch directory unless given another target, so it can run on any
extract without affecting production. Each ``*_sql`` module holds DuckDB SQL reference queries for the corresponding
plan module; the tests compare their results.
"""
