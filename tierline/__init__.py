"""tierline: customer, order and workforce analytics as Spark DataFrame jobs.

The library is a set of composable ``DataFrame -> DataFrame`` transformations
plus batch and streaming jobs built on them:

* ``tierline.sources``   -- readers for the input tables, CSV/JSON/Parquet files
  and catalog tables, and sinks that write tables and files.
* ``tierline.functions`` -- column expressions (tier rules, buckets, strict
  parsers, exact half-up means) that stay inside Spark's code generation.
* ``tierline.operators`` -- relational building blocks: deterministic top-k,
  top row per group, null profiles, distributed percent rank and exact
  quantiles.
* ``tierline.plans``     -- the business computations: warehouse customer
  report, retail ETL, spend analysis, spend segmentation, workforce queries
  and the order-feed ingest and merge.
* ``tierline.streaming`` -- Structured Streaming jobs over landing order lines.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session", "schemas"]
