"""Row filtering that keeps expensive derived columns computed once.

Catalyst pushes a filter below the projection that computes its columns and
substitutes the expressions into the condition.  For a JSON parse or a chain
of array functions that means evaluating them twice (or more, when the
condition references several derived columns).  Expressing the filter as a
generator, ``inline(if(cond, array(struct(row)), null))``, keeps the
projection where it is: generator outputs cannot be pushed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, computing derived columns once."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(row))))
