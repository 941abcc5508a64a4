"""Predefined queries over a directory of raw tables (see :mod:`lexwake.sources.tables`).

Each query is a function of ``(spark, data_dir)`` that runs an operator with its default parameters.
Where the result can be expressed in SQL, a constant next to the function holds a DuckDB reference
query, written for clarity rather than performance. The tests compare each query with its reference.
"""
