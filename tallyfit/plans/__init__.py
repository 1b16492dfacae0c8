"""Built-in jobs that run on a directory of input tables.

A job is a public function ``job(spark, data_dir)`` that returns a DataFrame; the tables are listed
in :mod:`tallyfit.sources.tables`. Jobs that persist data also accept a ``work_dir``. If it is
omitted, they use scratch space, which lasts until the application ends.

Each module has a companion ``_sql`` module with the DuckDB reference queries used by the tests.
"""
