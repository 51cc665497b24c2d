"""Job entry points. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the tables listed in `staylens.schema.INPUT_TABLES`. Jobs that write output
also take a `destination`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that read the model build it from `data_dir` first; pass None as `data_dir` to use the model
already published at the destination.

Where a result can be expressed in SQL, a `*_SQL` constant next to the function holds a DuckDB
reference query. These favour readability over speed, and the tests compare job output against them.
"""
