"""Predefined queries over a folder of Parquet tables, each a function taking ``(spark, folder)``.

The tables are listed in :mod:`textlens.sources.tables`. Each ``*_sql`` module holds DuckDB SQL
reference implementations for the corresponding query module, and the tests compare their results.
"""
