"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent check.
"""
