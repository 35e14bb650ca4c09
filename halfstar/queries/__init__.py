"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the site's Parquet tables.

Each ``<topic>_sql`` module is an independent DuckDB SQL reference implementation of ``<topic>``. The tests
compare their results.
"""
