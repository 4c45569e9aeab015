"""Ready-made jobs.

Each ``*_job`` function takes ``(spark, folder)``, reads the raw tables
stored as ``<folder>/<table>.parquet`` and returns the result as a lazy
DataFrame. Where DuckDB SQL can state a result exactly, the module holds it
as a ``*_SQL`` constant next to the job, written over the raw tables under
their own names; the test suite runs both and compares.
"""
