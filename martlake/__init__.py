"""martlake: a Spark-native real-time e-commerce warehouse.

The package turns an online shop's raw feeds (app logs, order inserts, the
source database's dimension snapshots and its change-capture streams) into
typed tables, dimensions, wide order facts and report aggregates.  Every job is
a composition of DataFrame operations so that Catalyst can push filters and
prune columns down to the Parquet scans, and every streaming job is a
Structured Streaming query that restarts from its own checkpoint.

Layout:

* ``functions``  column expressions (time parts, money, JSON fields, text)
* ``sources``    table and stream readers
* ``sinks``      replay-safe writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs over a folder of tables, ``(spark, tables_dir)``
* ``streaming``  Structured Streaming forms of the jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
