"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Unless a query says otherwise, a gap is the positive number of whole 24-hour periods between a buyer's
consecutive purchases in one category, and strings are compared exactly. Queries that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir` whose path is logged.

Queries that can be expressed in plain SQL have a matching `..._SQL` constant in DuckDB's dialect.
The tests use it as the reference implementation for the Spark code.
"""
