"""Predefined queries over a data directory. Each is a function of (spark, data_dir).

Each query module has a `_sql` counterpart with equivalent DuckDB SQL, which the tests use as a
reference. Queries that write intermediate tables use a scratch directory.
"""
