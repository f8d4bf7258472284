"""Named queries over a folder of tables.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (one ``<name>.parquet`` per table) and returns
its result lazily. Where a query's result can be stated in SQL, the module
beside it holds that statement as a constant (DuckDB dialect, over views
named after the tables); the test suite runs both and compares them.
"""
