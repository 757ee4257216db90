"""Reading the landed input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfeed import schemas
from sensorfeed.sources.topic import MAX_FILES_PER_TRIGGER


class LandedTables:
    """The input tables under one folder (``<folder>/<name>.parquet``).

    Reads are lazy: selecting columns and filtering afterwards prunes the
    Parquet scan and pushes the filters into it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed_endpoints(self) -> DataFrame:
        return self.table("feed_endpoints")

    def poll_responses(self) -> DataFrame:
        return self.table("poll_responses")

    def topic_messages(self) -> DataFrame:
        return self.table("topic_messages")

    def offset_commits(self) -> DataFrame:
        return self.table("offset_commits")

    def stored_readings(self) -> DataFrame:
        return self.table("stored_readings")

    def stream(self, name: str, schema, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
        """A landed table read as a stream of its files (new files arrive as new batches).

        The table may be one file or a folder of files: a path with a pattern is
        listed like any other, where the plain path of a single file would be refused.
        """
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def topic_stream(self, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
        """The landed topic read as a stream: a file stand-in for a Kafka subscription."""
        return self.stream("topic_messages", schemas.TOPIC_SCHEMA, max_files_per_trigger)
