"""Predefined queries over a directory of the standard tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that save results
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
module has a matching ``*_sql`` module with DuckDB reference queries used by the tests.
"""
