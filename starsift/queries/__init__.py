"""All jobs and reports, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` contains one ``<table>.parquet`` file or directory for each table in
``starsift.schemas`` that the query reads. It is treated as read-only: jobs write their output to a
new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB equivalent in an adjacent ``<QUERY>_SQL``
constant. The tests compare each query's result against this independent reference implementation.
"""
