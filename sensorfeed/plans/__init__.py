"""End-to-end jobs: snapshots to topic, topic to table, and their recovery paths."""
