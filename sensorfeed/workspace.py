"""Where jobs put the tables, streams and checkpoints they create.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``,
or, where that is unset, a folder of the session's warehouse.  Each run takes
a fresh sub-folder, so nothing a job writes can collide with an earlier run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, registered for ``checkpoint()`` too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/sensorfeed-runs/{label}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder is there, in whatever file system its path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back: a durable cut of its lineage."""
    return _write(df, new_run_dir(df.sparkSession, label))


@contextmanager
def _without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of tables written meanwhile go as soon as the table is there: nothing reads them again."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    with _without_shuffle_files(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables for one piece of work, all removed at its end: ``with Scratch(spark) as scratch: scratch.written(df, "counts")``.

    Shuffle files go as soon as the table made from them is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []
        self._tables: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Remove the tables written so far."""
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")
        while self._folders:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def written(self, df: DataFrame, label: str) -> DataFrame:
        """Like the function ``written``, but the table is there only until the work ends."""
        folder = new_run_dir(self._spark, label)
        self._folders.append(folder)
        return _write(df, folder)

    def bucketed(self, parts: Iterable[DataFrame], label: str, column: str, buckets: int) -> DataFrame:
        """All ``parts``, written one after the other to one table in buckets of ``column``; grouping by it moves no rows."""
        folder, name = new_run_dir(self._spark, label), f"{label}_{uuid.uuid4().hex}"
        self._folders.append(folder)
        for df in parts:
            if name not in self._tables:
                columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
                self._spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression 'zstd') "
                                f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{folder}'")
                self._tables.append(name)
            with _without_shuffle_files(self._spark):
                df.write.insertInto(name)
        return self._spark.table(name)
