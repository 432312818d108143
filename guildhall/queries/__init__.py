"""Entry points for every job and analysis: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is a warehouse root or a directory of plain `<table>.parquet` files, and is never modified. Queries
that write use a branch in the shared scratch directory, so they act as dry runs of their jobs.

Each `<area>_sql` module contains the reference DuckDB SQL for the queries in `<area>`. The tests compare the two.
"""
