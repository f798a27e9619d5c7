"""Named queries over a folder of tables (``<folder>/<table>.parquet``), with standard parameters.

Each query is a function ``(spark, folder) -> DataFrame``. Queries that also
write files or logs do so under a fresh folder in the session's shared work
folder (``spark.checkpoint.dir``). Where a query's result can be stated in
SQL, the module holds that SQL as a constant (``<NAME>_SQL``) over views named
like the tables; the tests compare both.
"""
