"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that persist output also take `work_dir`. Passing the same directory again reuses its completed
outputs. If it is omitted, the job runs from scratch in a new directory under
`spark.checkpoint.dir`.

Each `*_sql` module holds the DuckDB reference queries used to test the corresponding jobs.
"""
