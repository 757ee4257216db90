"""Places of rows in the order of a whole table, found without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfeed.workspace import written


def in_order(rows: DataFrame, keys: list[Column], label: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the order of ``keys``, written to the shared folder.

    Ranges of keys are sorted apart from each other, and each range starts to count where the ones before it end.  ``keys``
    should tell rows apart, so that no value fills a range alone.  Nulls come first and text goes by its bytes.
    """
    sorted_ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    stored = written(sorted_ranges.withColumns({"_range": F.spark_partition_id(), "place": number}), label)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range, as many as there were tasks
    starts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = stored.join(F.broadcast(starts), "_range").withColumn("place", F.col("place") + F.col("_start"))
    return placed.drop("_range", "_start")
