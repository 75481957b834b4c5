"""Runnable queries and jobs: each takes a session and an input directory and returns a DataFrame.

Jobs that write also take ``output_dir``, which defaults to a new scratch directory.
The ``*_sql`` modules provide independent DuckDB reference queries for the tests.
"""
