"""strata: layered (bronze, silver, gold) order, workbook and user data on Spark.

The package turns raw order loads, landed workbooks and users API responses into
cleaned silver tables and aggregated gold KPIs, gates each layer on data-quality
rules, reads the bronze commit history as of any snapshot, and audits engine
access requests against ordered allow rules.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  column expressions (white-space stripping, case mapping, stamps)
* ``operators``  reusable relational building blocks (latest row per key,
  size-checked broadcast, per-snapshot interval sweeps, rule reports)
* ``sources``    readers for the raw tables, workbooks, JSON payloads and batches
* ``plans``      the silver/gold models, history, quality and access logic as
  pure ``DataFrame -> DataFrame`` functions
* ``warehouse``  the layered table store with its bronze commit log
* ``jobs``       runnable entry points taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming variants of the ingestion and audit jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "warehouse", "jobs", "streaming"]
