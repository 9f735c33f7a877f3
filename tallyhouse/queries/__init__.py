"""Predefined queries over an archive of exports and feeds.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame with monetary columns as doubles.
Queries that write tables use a fresh temporary warehouse. Each module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
