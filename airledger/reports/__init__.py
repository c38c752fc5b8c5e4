"""Audits and analyses of the landed tables.

Each report has a DataFrame transformation and a `(spark, data_dir)` entry point that runs it on
the tables in a data directory. Tests compare the results with equivalent DuckDB queries in `sql/`.
"""
