"""Whole jobs over the input tables.

Each job is a function ``(spark, folder)`` that reads its tables from
``folder`` and returns a DataFrame.  Module-level ``*_SQL`` constants state
the same result in DuckDB SQL over views named after the tables; the tests
compare each job with its statement.
"""
