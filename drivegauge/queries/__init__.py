"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; ``inputs`` lists the tables in the
directory. Queries that write output use a new subdirectory of ``spark.checkpoint.dir``.

A ``<QUERY>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL,
without any scalability optimizations. The tests validate the query against it.
"""
