"""Entry points for every job and report. Each is called as `query(spark, source)` and returns a DataFrame.

`source` is read-only: either a folder containing each table as `<name>.parquet`, or a `Tables` instance.
Queries that depend on the run date take `settings`. Queries that write use a new scratch folder and read
their result back from it; those given a `home` persist their tables there across runs instead.
"""
