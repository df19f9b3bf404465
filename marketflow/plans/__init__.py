"""Batch jobs and reports.

Every plan is called as ``plan(spark, source)``, where ``source`` is the landing folder, and returns a DataFrame. Plans
that write also take ``output``, the store folder, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
