"""cadenza: catalog analytics and content-based track recommendation on Spark.

The package is organised by layer:

* ``cadenza.functions`` - Column expressions (text cleaning, labels, decades,
  vector distances, metadata fields). Pure built-ins, so they stay inside
  whole-stage code generation.
* ``cadenza.sources`` - reading and writing tables, parsing raw CSV delivery
  lines, and keyed upserts into stored tables.
* ``cadenza.operators`` - DataFrame-in, DataFrame-out building blocks
  (current catalog, profiling, analytics, feature scaling, PCA, clustering,
  exact nearest-neighbour joins, recommendation, metadata).
* ``cadenza.plans`` - end-to-end jobs. Each takes ``(spark, base_dir)``, where
  ``base_dir`` holds one ``<table>.parquet`` per input table, and returns a
  DataFrame.
* ``cadenza.streaming`` - Structured Streaming jobs for continuous ingest,
  request serving, metadata upserts and demand counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
