"""Built-in queries of the form ``query(spark, data_dir)`` over a folder of exported tables.

The folder layout is defined in :mod:`codeloom.sources.tables`. Its tables are never modified: a
query that maintains stores works on copies in the shared checkpoint folder. ``sql/`` holds DuckDB
reference implementations of many of the queries, which the tests compare results against.
"""
