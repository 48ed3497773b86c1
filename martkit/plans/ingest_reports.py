"""Ingest jobs that fit source data onto fixed tables: flexible ingest and conforming.

Each function takes a session and the folder holding the source tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.operators.conform import conform
from martkit.operators.overflow import fit_to_target
from martkit.plans.profile_reports import parsed_profiles
from martkit.sources import profiles as P
from martkit.sources.tables import SourceTables

# The fixed table the flexible ingest fills: identity, promoted attributes, aliases and overflow.
FLEXIBLE_TARGET = T.StructType([
    T.StructField("external_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("last_order_date", T.TimestampType()),
    T.StructField("user_aliases", T.StringType()),
    T.StructField("data_json", T.StringType()),
])

# Diner addresses as the mart stores them: coordinates as numbers.
ADDRESS_TABLE = T.StructType([
    T.StructField("diner_id", T.LongType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Profiles as a downstream table keeps them: event members reordered, narrower numeric types.
NESTED_PROFILE_TABLE = T.StructType([
    T.StructField("external_id", T.StringType()),
    T.StructField("custom_events", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("last", T.StringType()),
        T.StructField("first", T.StringType()),
    ]))),
    T.StructField("random_bucket", T.IntegerType()),
    T.StructField("total_revenue", T.DecimalType(12, 2)),
])


def flexible_ingest(spark: SparkSession, folder: str, target: T.StructType = FLEXIBLE_TARGET) -> DataFrame:
    """Every JSON object record of the export fitted onto ``target`` with a JSON overflow."""
    objects = P.json_objects(SourceTables(spark, folder).profile_lines, keep=())
    return fit_to_target(objects, target)


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Diner addresses conformed to the stored address table; unparseable coordinates become NULL."""
    return conform(SourceTables(spark, folder).diner_last_address, ADDRESS_TABLE)


def conform_nested_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed profiles conformed to a table whose struct members are ordered and typed differently."""
    return conform(parsed_profiles(spark, folder, keep=()), NESTED_PROFILE_TABLE, on_extra="drop")
