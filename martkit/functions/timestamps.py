"""ISO-8601 timestamp parsing as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a date, optionally 'T' or a space and a time with an optional fraction,
# then an optional 'Z' or +hh:mm / -hh:mm offset. Compact and week-date forms are refused.
ISO_TIMESTAMP = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?"
                 r"(Z|[+-]\d{2}:\d{2})?$")

EPOCH = "1970-01-01 00:00:00"


def parse_iso_timestamp(col: Column) -> Column:
    """ISO-8601 text to a timestamp instant; text with no offset is read as UTC.

    Text of any other shape, or an impossible date such as February 30, gives NULL.
    """
    date = F.regexp_extract(col, ISO_TIMESTAMP, 1)
    time = F.regexp_extract(col, ISO_TIMESTAMP, 2)
    zone = F.regexp_extract(col, ISO_TIMESTAMP, 3)
    normalised = F.concat(date, F.lit("T"),
                          F.when(time == "", F.lit("00:00:00")).otherwise(time),
                          F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(col.rlike(ISO_TIMESTAMP), normalised.try_cast("timestamp"))


def parse_iso_or_epoch(col: Column) -> Column:
    """As :func:`parse_iso_timestamp`, but a NULL input becomes 1970-01-01 00:00:00 UTC."""
    epoch = F.lit(EPOCH + "Z").cast("timestamp")
    return F.when(col.isNull(), epoch).otherwise(parse_iso_timestamp(col))
