"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

A job only declares its inputs, settings and output tables; the logic lives in the other
packages, whose functions take DataFrames. Batch jobs that write tables accept a ``lake_dir``. If
it is omitted, they create a new lake in the cluster's shared directory.

Where a job can be expressed in SQL, ``sql/<job>.sql`` provides a DuckDB reference query. It is
written for clarity rather than speed, and the tests compare the job's output against it.
"""
