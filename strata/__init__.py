"""strata: a PySpark library that turns raw marketplace exports into a dimensional warehouse.

Layers:
  * ``strata.functions``  column expressions: safe parsing, missing-value tokens, keys, measures
  * ``strata.operators``  DataFrame -> DataFrame building blocks (projections, joins, windows,
    ordered scans, aggregates, quality checks)
  * ``strata.sources``    CSV ingest with lineage and a snapshot-publishing table store
  * ``strata.plans``      the table builders (clean tables, customer history, product
    dimension, sales fact, incremental merges, reports) and their runnable jobs
  * ``strata.streaming``  the incremental customer merge as a Structured Streaming query
"""

__version__ = "0.1.0"
