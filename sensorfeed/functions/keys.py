"""Identifiers: canonical station keys and random row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case 8-4-4-4-12 hex text of a version-4 UUID (variant digit 8, 9, a or b).
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def station_key(station_id: Column) -> Column:
    """Station id with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(station_id))


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (Spark's built-in ``uuid()``)."""
    return F.expr("uuid()")
