"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that run a job use a new scratch
directory and return the job's output. Each query module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
