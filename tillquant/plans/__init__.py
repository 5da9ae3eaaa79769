"""Predefined queries with default settings.

Each query takes a SparkSession and a data directory containing the tables in ``tillquant.sources.tables``, and returns
a DataFrame. Queries that run a job write to a new scratch path in the shared directory. Each module has a companion
``_sql`` module with reference implementations in DuckDB SQL, written for clarity rather than scale; the tests compare
the query results against them.
"""
