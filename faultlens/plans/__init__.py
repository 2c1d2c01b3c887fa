"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``faultlens.sources.inputs``. Queries that maintain
a table write it to a new scratch directory, then read it back and return it. The ``*_sql`` modules
provide DuckDB SQL reference queries, which the tests compare with the Spark results.
"""
