"""Batch jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Jobs that write tables use the `target` directory, which defaults to a new directory in the cluster's shared storage.
Each module has a companion `*_sql` module with equivalent DuckDB queries that the tests use as a reference.
"""
