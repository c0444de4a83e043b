"""Predefined queries over a directory of tables. Each takes `(spark, data_dir)` and returns a flat DataFrame.

`data_dir` is a warehouse or a directory of `<table>.parquet`, and is never modified: queries that run a job
use an isolated warehouse in the cluster's scratch space. Geometry is serialised as text. For custom
time windows or persistent output, call the jobs in `roadlag.plans` and `roadlag.streaming`.
"""

from datetime import date

# Default service date for single-day queries.
STUDY_DATE = date(2017, 12, 13)
