"""Predefined jobs over a directory of Parquet tables, described in ``plans.tables``.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``out``, the output directory, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define the corresponding jobs' expected results as brute-force DuckDB queries.
"""
