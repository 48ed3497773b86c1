"""Publishing jobs: ingest and publish profiles, publish reach pairs and other mart tables.

Each job takes a session and the folder holding the source tables. Without an explicit ``root``
the job stores its table under a new folder of the cluster's shared checkpoint folder and names it
uniquely, so repeated runs never collide; production callers pass their own root and table name.
Jobs return the live table read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans import reach, reach_reports
from martkit.plans.ingest_reports import ADDRESS_TABLE, FLEXIBLE_TARGET
from martkit.operators.conform import conform
from martkit.operators.overflow import fit_to_target
from martkit.session import checkpoint_root
from martkit.snapshots import publish as S
from martkit.snapshots.changes import run_changes
from martkit.sources import profiles as P
from martkit.sources.tables import SourceTables

# Run id of the close of the 2025 reporting period, the default of the reporting jobs.
REPORT_RUN_ID = "20260101_0000"
# The profile staging table keeps two runs and is written as 200 files.
PROFILE_KEEP = 2
PROFILE_FILES = 200
DEFAULT_KEEP = 7


def fresh_location(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new storage root under the checkpoint folder and a matching unique database name."""
    suffix = uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{purpose}-{suffix}", f"mart_{suffix}"


def labelled_profiles(lines: DataFrame) -> DataFrame:
    """Parsed profile records in the stored layout: the 27 layout fields, then ``brand``."""
    recs = P.with_brand(P.parse_profile_lines(lines))
    return recs.select(*P.PROFILE_TABLE.fieldNames())


def profile_view(df: DataFrame) -> DataFrame:
    """The compact view of a profile table: summary columns and brand."""
    return df.select(*P.profile_summary_columns(df), "brand")


def publish_profiles(lines: DataFrame, name: str, root: str, run_id: str | None = None,
                     overwrite: bool = False, keep: int = PROFILE_KEEP, files: int = PROFILE_FILES) -> str:
    """Parse, label and publish one export as a run of the profile staging table."""
    return S.publish(labelled_profiles(lines), name, root, run_id=run_id, files=files, keep=keep,
                     overwrite=overwrite, schema=P.PROFILE_TABLE)


def publish_profile_files(spark: SparkSession, paths: str | list[str], name: str, root: str, run_id: str | None = None,
                          overwrite: bool = False, keep: int = PROFILE_KEEP, files: int = PROFILE_FILES) -> str:
    """Parse, label and publish export files (JSON Lines) as a run of the profile staging table."""
    return publish_profiles(P.read_profile_lines(spark, paths), name, root, run_id, overwrite, keep, files)


def profile_ingest(spark: SparkSession, folder: str, run_id: str = REPORT_RUN_ID,
                   root: str | None = None, name: str | None = None) -> DataFrame:
    """Ingest the whole export as one run of the profile staging table; the live table's view."""
    if root is None:
        root, db = fresh_location(spark, "user_profile_stg")
        name = name or f"{db}.user_profile_stg"
    name = name or "crm_stage.user_profile_stg"
    publish_profiles(SourceTables(spark, folder).profile_lines, name, root, run_id)
    return profile_view(spark.table(name))


def snapshot_publish(spark: SparkSession, folder: str, run_id: str = REPORT_RUN_ID,
                     root: str | None = None, name: str | None = None) -> DataFrame:
    """Publish the conformed diner addresses as a run of 10 files; the live table read back."""
    if root is None:
        root, db = fresh_location(spark, "diner_address")
        name = name or f"{db}.diner_address"
    name = name or "crm.diner_address"
    addresses = conform(SourceTables(spark, folder).diner_last_address, ADDRESS_TABLE)
    S.publish(addresses, name, root, run_id=run_id, files=10, keep=DEFAULT_KEEP)
    return spark.table(name)


def snapshot_partitioned(spark: SparkSession, folder: str, run_id: str = REPORT_RUN_ID,
                         root: str | None = None, name: str | None = None) -> DataFrame:
    """Publish the order aggregates partitioned by brand; the live table read back."""
    if root is None:
        root, db = fresh_location(spark, "diner_order_agg")
        name = name or f"{db}.diner_order_agg"
    name = name or "crm.diner_order_agg"
    S.publish(SourceTables(spark, folder).diner_order_agg, name, root, run_id=run_id,
              partition_by=["brand"], keep=DEFAULT_KEEP)
    return spark.table(name)


def delivery_reach_publish(spark: SparkSession, folder: str, run_id: str = REPORT_RUN_ID,
                           root: str | None = None, name: str | None = None) -> DataFrame:
    """Compute delivery reach and publish the pairs for downstream marketing jobs."""
    if root is None:
        root, db = fresh_location(spark, "delivery_diner")
        name = name or f"{db}.delivery_diner"
    name = name or "crm.delivery_diner"
    pairs = reach_reports.delivery_reach(spark, folder)
    S.publish(pairs, name, root, run_id=run_id, keep=DEFAULT_KEEP, files=S.TASK_FILES)
    return spark.table(name)


def by_export_date(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """The lines of dated export files with ``_run``, the run id ``YYYYMMDD_0000`` of their date, and all run ids.

    The ids are an aggregate over the path column alone (one value per export date).
    """
    dated = P.with_export_date(lines).where(F.col("dt").isNotNull()).withColumn("_run", F.date_format("dt", "yyyyMMdd'_0000'"))
    return dated, sorted(r["_run"] for r in dated.select("_run").distinct().collect())


def replay_profile_exports(lines: DataFrame, name: str, root: str, history: str,
                           keep: int = DEFAULT_KEEP) -> list[str]:
    """Publish each export date of the profile lines as its own run ``YYYYMMDD_0000``, oldest first.

    Every date is parsed and published; retention then removes all but the ``keep`` newest runs. The
    runs are written together by :func:`martkit.snapshots.publish.publish_runs`.
    """
    dated, runs = by_export_date(lines)
    rows = P.with_brand(P.parse_profile_lines(dated, keep=("source_path", "_run")))
    return S.publish_runs(rows.select(*P.PROFILE_TABLE.fieldNames(), "_run"), name, root, runs, run_column="_run",
                          history=history, keep=keep, overwrite=True, schema=P.PROFILE_TABLE)


def publish_profile_history(lines: DataFrame, name: str, root: str, history: str) -> list[str]:
    """Publish each export date's records as a run of the profile history and expire none.

    Beside the layout's fields each record keeps its place in the export: dt, line_id and record_pos.
    """
    dated, runs = by_export_date(lines)
    rows = P.parse_profile_lines(dated, keep=("line_id", "dt", "_run"), with_position=True)
    return S.publish_runs(rows, name, root, runs, run_column="_run", history=history, keep=None, overwrite=True)


def profile_as_of(spark: SparkSession, folder: str, as_of: str = "2025-06-30", root: str | None = None,
                  name: str | None = None) -> DataFrame:
    """One profile per external id as it was on a date, from the history of all exports.

    The filter on run ids keeps later exports from being read.
    """
    if root is None:
        root, db = fresh_location(spark, "user_profile_record")
        name = name or f"{db}.user_profile_record"
    name = name or "crm_stage.user_profile_record"
    publish_profile_history(SourceTables(spark, folder).profile_lines, name, root, f"{name}_history")
    known = S.history(spark, name).where(F.col(S.RUN_COLUMN) <= as_of.replace("-", "") + "_0000").drop(S.RUN_COLUMN)
    found = P.latest_per_key(known)
    return found.select("external_id", "dt", "line_id", *P.profile_summary_columns(found)[1:])


def load_export_days(lines: DataFrame, name: str, root: str, history: str, target: T.StructType = FLEXIBLE_TARGET) -> list[str]:
    """Fit each export date's records onto the fixed ``target`` and add them to its history table.

    Every date is a batch with a layout of its own and a run of the table, so dates can be loaded in any
    order, together or apart, and a date that is loaded again replaces its rows.
    """
    dated, runs = by_export_date(lines)
    fitted = fit_to_target(P.json_objects(dated, keep=("dt",)), target, batch="dt")
    return S.publish_runs(fitted.withColumn("_run", F.date_format("dt", "yyyyMMdd'_0000'")), name, root, runs, run_column="_run",
                          history=history, keep=None, overwrite=True)


def reach_pairs_changes(spark: SparkSession, folder: str, earlier: str = "2025-01-01 00:00:00",
                        later: str = reach_reports.REPORT_AS_OF, root: str | None = None, name: str | None = None) -> DataFrame:
    """Delivery pairs added and removed between the reach of two dates, both published as runs with history.

    The earlier run knows only the orders before its date.
    """
    if root is None:
        root, db = fresh_location(spark, "reach_pairs")
        name = name or f"{db}.reach_pairs"
    name = name or "crm.reach_pairs"
    runs = []
    for as_of in (earlier, later):
        tables = SourceTables(spark, folder)
        if as_of == earlier:
            tables.diner_order_agg = tables.diner_order_agg.where(F.col("last_order_date_ct") < reach.as_of_literal(as_of))
        runs.append(dt.datetime.fromisoformat(as_of).strftime("%Y%m%d_%H%M"))
        S.publish(reach.delivery_reach(tables, as_of), name, root, history=f"{name}_history", run_id=runs[-1], keep=None,
                  files=S.TASK_FILES)
    return run_changes(spark, name, *runs, by=["diner_id"])


def snapshot_replay_runs(spark: SparkSession, folder: str, root: str | None = None,
                         name: str | None = None) -> DataFrame:
    """Backfill the profile history one export date per run; (run_id, n_rows) of the kept runs."""
    if root is None:
        root, db = fresh_location(spark, "user_profile_hist")
        name = name or f"{db}.user_profile"
    name = name or "crm_stage.user_profile"
    replay_profile_exports(SourceTables(spark, folder).profile_lines, name, root, history=f"{name}_history")
    return S.rows_per_run(spark, name)


def upsert_current(updates: DataFrame, name: str, root: str, key: str = "external_id",
                   order: tuple[str, ...] = ("dt", "line_id", "record_pos"), run_id: str | None = None) -> str:
    """Upsert records into a current-state table: per key, the record last in ``order`` wins.

    The current table and the updates are reduced together with a partial ``max_by`` aggregate
    and the result is published as a new run, so readers switch to the merged table in one step.
    ``record_pos`` only orders records of one line within the updates and isn't stored; on equal
    terms an update wins over the current record.
    """
    spark = updates.sparkSession
    merged = P.latest_per_key(updates, key, order).drop("record_pos")
    if S.describe(spark, name) is not None:
        stored = [c for c in order if c != "record_pos"]
        both = spark.table(name).withColumn("_new", F.lit(0)).unionByName(merged.withColumn("_new", F.lit(1)))
        checkpoint_root(spark)
        merged = P.latest_per_key(both, key, (*stored, "_new")).drop("_new").checkpoint()  # it reads the table it replaces
    return S.publish(merged, name, root, run_id=run_id, keep=DEFAULT_KEEP,
                     overwrite=True)


def profile_latest_merge_table(spark: SparkSession, folder: str, root: str | None = None,
                               name: str | None = None) -> DataFrame:
    """Upsert every export's records into the current-profile table; the table's compact view."""
    if root is None:
        root, db = fresh_location(spark, "current_profile")
        name = name or f"{db}.current_profile"
    name = name or "crm.current_profile"
    recs = P.parse_profile_lines(SourceTables(spark, folder).profile_lines, keep=("line_id", "source_path"),
                                 with_position=True)
    dated = P.with_export_date(recs).drop("source_path")
    updates = dated.select("external_id", "dt", "line_id", "record_pos",
                           *[c for c in P.PROFILE_FIELDS if c != "external_id"])
    upsert_current(updates, name, root, run_id=REPORT_RUN_ID)
    cur = spark.table(name)
    return cur.select("external_id", "dt", "line_id", *P.profile_summary_columns(cur)[1:])
