"""Batch jobs, one module per subject area.

A job is a function that takes ``(spark, data_dir)``, reads the Parquet tables in that directory and returns its result.
Each module lists its jobs in ``JOBS``. Jobs that write data also accept an output directory, which defaults to a
temporary directory under ``spark.checkpoint.dir``.
"""
