"""kahu: road-crash analytics on Apache Spark.

The package ingests crash and restaurant records from CSV landing folders and
message streams, validates them strictly or leniently, builds a star schema,
answers severity, location, time, weather, road and vehicle reports, and trains
and applies a crash-severity classifier. Every job is a DataFrame-to-DataFrame
transformation built from Spark's own operators, so one definition serves both
batch tables and Structured Streaming.

Sub-packages:

- ``functions``: column expressions (number rules, CSV field splitting, JSON
  notification payloads, the derived severity label).
- ``sources``: reading the landed tables and writing the managed tables.
- ``operators``: the jobs themselves (ingest, star schema, reports, quality
  checks, approximate summaries, road graph, restaurants, severity model).
- ``streaming``: the continuous loaders, announcer and streaming aggregates.
- ``plans``: runnable jobs of the form ``job(spark, data_dir) -> DataFrame``
  over a folder holding the landed tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
