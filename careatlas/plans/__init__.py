"""Batch jobs: each reads named tables, composes operators and returns a DataFrame.

Every job takes ``(spark, data)``, where ``data`` is a folder of tables or a ``Catalog``. Jobs that
write results also take ``output``, the destination folder. If it is omitted, they write to a new
folder under the cluster's shared checkpoint folder and log its path.

The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent reference for the tests.
"""
