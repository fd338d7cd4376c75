"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written
data. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL; the tests compare
their results.
"""
