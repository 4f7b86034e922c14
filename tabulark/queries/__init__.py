"""Predefined jobs on the tables of a lending library.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write output create a new
directory under `spark.checkpoint.dir` on every call. Where a result can be expressed in SQL, the matching ``_sql``
module holds a DuckDB reference query, and the tests compare the two.
"""
