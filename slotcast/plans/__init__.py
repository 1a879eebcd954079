"""Batch jobs. Each takes a Spark session and an input directory, composes operators and returns a DataFrame.

Jobs that write files accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A constant named after a job with an `_SQL` suffix is its DuckDB reference query, and the tests check
the job's output against it.
"""
