"""Predefined pipelines over a directory of exported tables, each a function ``(spark, data_dir) -> DataFrame``.

Plans that write output create a new store in the shared directory and return the data read back from it.
Most plans have an equivalent DuckDB SQL query, which the tests use as the reference result.
"""
