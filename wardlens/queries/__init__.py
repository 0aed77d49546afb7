"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

Queries are thin wrappers that apply the library to the directory's tables. Those that write files also accept an
``output`` directory; if omitted, they use a new directory under ``spark.checkpoint.dir`` and log its path. Each module
has a companion ``*_sql`` module with DuckDB reference queries, implemented independently of the rules and operators so
that tests can compare the results.
"""
