"""The most frequent entries of a table of counts, without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_PER_DOUBLING = 16


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``: as many as fit into ``most`` when rows of almost equal ``n`` stay together."""
    step = F.floor(F.log2("n") * STEPS_PER_DOUBLING)
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("rows")).collect()
    total, lowest = 0, None
    for row in sorted(sizes, key=lambda r: -r["step"]):
        total += row["rows"]
        if total > most:
            break
        lowest = row["step"]
    return counts.where(F.lit(False) if lowest is None else step >= lowest)
