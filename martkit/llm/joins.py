"""Joins that broadcast a table only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small(frame: DataFrame, size: int, most: int) -> DataFrame:
    """The frame marked for broadcast if its size, in rows or bytes, is ``most`` or less; otherwise as it is, to be shuffled."""
    return F.broadcast(frame) if size <= most else frame
