"""Predefined queries over a directory of name data.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. If a query
can be expressed in SQL, the module's `<NAME>_SQL` constant holds the DuckDB equivalent, which reads
the tables as views. The tests use it as an independent reference implementation.
"""
