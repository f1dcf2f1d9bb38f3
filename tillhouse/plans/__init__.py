"""Predefined pipelines that run on a directory of the shop's raw tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that publish tables also accept ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Reports accept ``lake_dir``, the ``out_dir`` of
the lakehouse plans, to read the stored tables instead of recomputing them from bronze. Each module has a matching
``_sql`` module with a reference implementation in plain DuckDB SQL, which the tests compare the plans against.
"""
