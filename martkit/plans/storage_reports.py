"""Reports over a listing of the object store that holds versioned table runs.

A run folder is ``<run root>/run_id=<id>/...``. These reports read the listing as a table, so they
scale with the number of objects and never list storage from the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.sources.tables import SourceTables

# A well-formed run id: YYYYMMDD_HHMM.
VALID_RUN_ID = r"^[0-9]{8}_[0-9]{4}$"
SUCCESS_MARKER = "_SUCCESS"
DEFAULT_KEEP = 7


def run_root(key: Column) -> Column:
    """The part of an object key before '/run_id='; NULL for keys outside any run folder."""
    return F.when(key.contains("/run_id="), F.substring_index(key, "/run_id=", 1))


def run_id(key: Column) -> Column:
    """The text after 'run_id=' up to the next '/'; NULL outside any run folder."""
    return F.when(key.contains("/run_id="), F.regexp_extract(key, r"/run_id=([^/]*)", 1))


def is_success_marker(key: Column) -> Column:
    return F.substring_index(key, "/", -1) == SUCCESS_MARKER


def run_objects(listing: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Objects inside run folders, with ``run_root``, ``run_id`` and ``valid_id``."""
    key = F.col(key_col)
    return (listing.withColumn("run_root", run_root(key)).withColumn("run_id", run_id(key))
            .where(F.col("run_root").isNotNull())
            .withColumn("valid_id", F.col("run_id").rlike(VALID_RUN_ID)))


def summarise_runs(listing: DataFrame) -> DataFrame:
    """One row per run folder: data files, bytes, latest change, completion marker, id validity."""
    objs = run_objects(listing)
    marker = is_success_marker(F.col("object_key"))
    return (objs.groupBy("run_root", "run_id")
            .agg(F.count(F.when(~marker, 1)).alias("n_files"),
                 F.sum("size_bytes").cast("bigint").alias("n_bytes"),
                 F.max("last_modified").alias("last_modified"),
                 F.max(marker).alias("has_success"))
            .withColumn("valid_id", F.col("run_id").rlike(VALID_RUN_ID)))


def latest_runs(listing: DataFrame) -> DataFrame:
    """Per run root with a valid run: the newest valid id, valid-run count, completion of the newest."""
    runs = summarise_runs(listing).where("valid_id")
    return (runs.groupBy("run_root")
            .agg(F.max("run_id").alias("latest_run_id"),
                 F.count(F.lit(1)).alias("n_valid_runs"),
                 F.max_by("has_success", "run_id").alias("latest_has_success")))


def expired_objects(listing: DataFrame, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Objects of valid runs ranked beyond the ``keep`` newest of their root, by descending id text.

    Ranking runs on the per-run summary (one row per run), so the window never sees raw objects.
    Invalid ids and objects outside run folders are never listed.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    runs = run_objects(listing).where("valid_id").select("run_root", "run_id").distinct()
    ranked = runs.withColumn("rank", F.row_number().over(
        Window.partitionBy("run_root").orderBy(F.col("run_id").desc())))
    expired = ranked.where(F.col("rank") > keep).select("run_root", "run_id")
    return (run_objects(listing).join(expired, ["run_root", "run_id"], "left_semi")
            .select("object_key", "run_root", "run_id"))


def run_folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each run folder in the storage listing, summarised."""
    return summarise_runs(SourceTables(spark, folder).storage_objects).select(
        "run_root", "run_id", "n_files", "n_bytes", "last_modified", "has_success", "valid_id")


def latest_run_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each table root's newest valid run and whether it completed."""
    return latest_runs(SourceTables(spark, folder).storage_objects)


def run_retention_plan(spark: SparkSession, folder: str, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Objects to delete so that each table root keeps its ``keep`` newest valid runs."""
    return expired_objects(SourceTables(spark, folder).storage_objects, keep)
