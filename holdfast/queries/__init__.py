"""Every job with its default settings, exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables described in :mod:`holdfast.sources.tables`. Queries write any output
to the session's scratch folder; use :mod:`holdfast.plans` to choose the output path. Each ``*_sql`` module
reimplements the corresponding queries in DuckDB SQL, as an independent reference for the tests.
"""
