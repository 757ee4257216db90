"""sensorfeed: air-temperature ingestion and analytics on Apache Spark.

The package turns polled JSON snapshots into per-reading messages, loads
message topics into a typed readings table with checkpointed recovery, and
runs analytics over the stored readings, the landed topic and the station
metadata carried inside the snapshots.  Every transform is an ordinary
``DataFrame -> DataFrame`` function so the same code serves batch tables and
Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
