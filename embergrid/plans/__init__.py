"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the six input tables. Queries that persist data write to a new directory in
the cluster's shared storage and return the result read back from it. The ``.sql`` file next to a
query is an independent DuckDB reference implementation; see :mod:`embergrid.plans.statements`.
"""
