"""End-to-end jobs and reports.

Every report is a function ``f(spark, base_dir) -> DataFrame`` over the source
tables stored as ``<base_dir>/<table>.parquet``.  Jobs that write tables take a
target location as well.  Where a report's result can be stated in SQL, the SQL
sits beside it as a constant ending in ``_SQL``: it runs on DuckDB over the same
tables and serves as an independent check of the Spark plan.
"""
