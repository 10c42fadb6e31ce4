"""Runnable jobs: each takes ``(spark, source_dir)``, reads the marketplace tables stored as
``<source_dir>/<table>.parquet``, runs one step of the warehouse and returns its result.

Jobs that write tables write them under a new folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``), so runs never overwrite each other.
"""
