"""Batch jobs over a directory of Parquet tables.

Every job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write output also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB queries that the tests use as a reference.
"""
