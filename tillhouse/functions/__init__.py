"""Reusable Spark SQL expressions.

Each helper takes and returns SQL expression strings, so it can be used in ``where``, ``selectExpr``, ``spark.sql``
and ``columns.named``. All helpers use only built-in functions that run inside the JVM.
"""
