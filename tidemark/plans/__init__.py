"""The named queries.

Each query is a function ``(spark, tables_dir, **parameters) -> DataFrame`` that
reads the raw tables it needs from ``tables_dir`` and returns its result.
Queries that also write tables take an output folder; when none is given they
write under the session's shared checkpoint folder.  Where a query's result can
be stated in plain SQL, the SQL is kept beside it as a module constant ending in
``_SQL`` and is run against DuckDB by the tests.
"""
