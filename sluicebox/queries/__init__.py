"""Expose every job and report as a function of `(spark, data_dir)`.

`data_dir` is an export of the shop's data, with one Parquet table per feed (see `export`). Queries
that write create a new warehouse under `spark.checkpoint.dir` and return the results read back
from it. The export itself is never modified.

Reports and models are read-only, so their `data_dir` may also be a warehouse (see `layers`).
"""
