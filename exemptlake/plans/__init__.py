"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

``data_dir`` is a warehouse or any directory with tables named like ``filings.parquet``. It is never
modified: a query that runs a job does so on a branch in the session's shared directory and returns
the job's output from there.
"""
