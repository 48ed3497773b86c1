"""Versioned Parquet tables: immutable runs, a live name switched in one step, history, retention.

Layout. Every attempt to publish a run writes a folder of its own, ``<root>/run_id=<id>/<attempt>/``
(with ``<column>=<value>/`` sub-folders when the table is partitioned). One catalog table, partitioned by
``run_id`` and then the caller's partition columns, holds all runs: it is the history table when the caller names one, and a
private ``<table>__runs`` table otherwise. The catalog points each partition to its attempt's folder, so
files that failed or expired attempts left in storage never show in a table. The live name is a view
pinned to one run, so switching readers to a new run is a single ``CREATE OR REPLACE VIEW``; a run's data
is written once and never copied into history.

Run ids look like ``YYYYMMDD_HHMM`` and default to the current UTC minute. Publishing an id that the
catalog holds is an error unless ``overwrite=True``. A run is entered in the catalog only when all its
files are written, by one statement that fails if the id has been entered meanwhile: of several jobs
publishing the same id at once, one wins and the others are refused. Retention keeps the ``keep`` newest
runs by descending id text, counted as runs (not partitions), and never removes the live run.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.conform import conform
from martkit.snapshots import storage

RUN_ID_PATTERN = re.compile(r"^[0-9]{8}_[0-9]{4}$")
RUN_COLUMN = "run_id"
# View properties recording where a live name's runs are kept.
PROP_LIVE_RUN = "martkit.live_run_id"
PROP_RUNS_TABLE = "martkit.runs_table"
PROP_ROOT = "martkit.root"
PROP_PARTITIONS = "martkit.partition_by"


# Attempts written by this process, by table root and run id, and run folders it made for them: the only
# folders that it deletes from storage.
_made: dict[tuple[str, str], list[str]] = {}
_made_run_folders: set[str] = set()
# Partitions entered or removed by one statement.
BATCH = 500
# File count that leaves the rows in the tasks that made them: each task writes its own, without a shuffle.
TASK_FILES = 0


class RunExistsError(RuntimeError):
    """The run id has been published before and overwriting was not allowed."""


@dataclass(frozen=True)
class VersionedTable:
    """Where a versioned table lives: live view name, storage root and the table holding its runs."""
    name: str
    root: str
    runs_table: str
    partition_by: tuple[str, ...] = ()


def new_run_id(now: dt.datetime | None = None) -> str:
    """The run id of the current UTC minute."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M")


def _quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _split_name(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def _ensure_database(spark: SparkSession, name: str) -> None:
    db, _ = _split_name(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _partitions(spark: SparkSession, table: str, run_id: str) -> list[tuple[tuple[str, str], ...]]:
    """The full partition specs of one run, values unescaped (catalog metadata, not data)."""
    rows = spark.sql(f"SHOW PARTITIONS {_quote_name(table)} PARTITION (`{RUN_COLUMN}` = {_sql_string(run_id)})").collect()
    parts = [[part.partition("=") for part in row[0].split("/")] for row in rows]
    return [tuple((unquote(key), unquote(value)) for key, _, value in spec) for spec in parts]


def _partition_sql(spec: tuple[tuple[str, str], ...]) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {_sql_string(v)}" for k, v in spec) + ")"


def describe(spark: SparkSession, name: str) -> VersionedTable | None:
    """The versioned table behind a live name, read from the view's properties; None if unknown."""
    if not spark.catalog.tableExists(name):
        return None
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote_name(name)}").collect()}
    if PROP_RUNS_TABLE not in props:
        return None
    parts = tuple(p for p in props.get(PROP_PARTITIONS, "").split(",") if p)
    return VersionedTable(name, props[PROP_ROOT], props[PROP_RUNS_TABLE], parts)


def live_run_id(spark: SparkSession, name: str) -> str | None:
    """The run the live name currently shows."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote_name(name)}").collect()
    return next((r["value"] for r in rows if r["key"] == PROP_LIVE_RUN), None)


def _create_runs_table(spark: SparkSession, vt: VersionedTable, schema: T.StructType) -> None:
    missing = [c for c in vt.partition_by if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"partition columns not in the table: {missing}")
    _ensure_database(spark, vt.runs_table)
    columns = T.StructType([f for f in schema.fields if f.name != RUN_COLUMN]
                           + [T.StructField(RUN_COLUMN, T.StringType())])
    partitions = ", ".join(f"`{c}`" for c in (RUN_COLUMN, *vt.partition_by))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote_name(vt.runs_table)} ({_column_ddl(columns)}) "
              f"USING parquet PARTITIONED BY ({partitions}) LOCATION {_sql_string(vt.root)}")
    if vt.partition_by:  # its partitions are the run ids alone, so that one statement claims an id
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote_name(_ids_table(vt))} (`n` int, `{RUN_COLUMN}` string) "
                  f"USING parquet PARTITIONED BY (`{RUN_COLUMN}`) LOCATION {_sql_string(vt.root + '/_ids')}")


def _ids_table(vt: VersionedTable) -> str:
    """The table whose partitions are exactly the run ids."""
    return f"{vt.runs_table}__ids" if vt.partition_by else vt.runs_table


def table_columns(spark: SparkSession, vt: VersionedTable) -> T.StructType:
    """The live columns: the runs table without ``run_id``."""
    return T.StructType([f for f in spark.table(vt.runs_table).schema.fields if f.name != RUN_COLUMN])


def _switch_live(spark: SparkSession, vt: VersionedTable, run_id: str, source_sql: str | None = None) -> None:
    """Point the live name at one run (or at staged files) in a single statement."""
    cols = ", ".join(f"`{f.name}`" for f in table_columns(spark, vt).fields)
    source = source_sql or (f"SELECT {cols} FROM {_quote_name(vt.runs_table)} "
                            f"WHERE `{RUN_COLUMN}` = {_sql_string(run_id)}")
    props = {PROP_LIVE_RUN: run_id, PROP_RUNS_TABLE: vt.runs_table, PROP_ROOT: vt.root,
             PROP_PARTITIONS: ",".join(vt.partition_by)}
    prop_sql = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items())
    _ensure_database(spark, vt.name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_name(vt.name)} TBLPROPERTIES ({prop_sql}) AS {source}")


def _run_exists(spark: SparkSession, vt: VersionedTable, run_id: str) -> bool:
    return bool(_partitions(spark, _ids_table(vt), run_id))


def _write(spark: SparkSession, vt: VersionedTable, df: DataFrame, run_id: str) -> str:
    """Write an attempt to a folder of its own and return it."""
    run_folder = f"{vt.root}/{RUN_COLUMN}={run_id}"
    folder = f"{run_folder}/{uuid.uuid4().hex[:12]}"
    if not storage.exists(spark, run_folder):
        _made_run_folders.add(run_folder)
    remember(vt, run_id, folder)
    writer = df.write.partitionBy(*vt.partition_by) if vt.partition_by else df.write
    writer.parquet(folder)
    return folder


def partition_folders(spark: SparkSession, vt: VersionedTable, run_id: str, folder: str) -> dict[tuple[tuple[str, str], ...], str]:
    """The partition specs of a written run and their folders."""
    found = {((RUN_COLUMN, run_id),): folder}
    for column in vt.partition_by:
        found = {(*spec, (column, unquote(name.partition("=")[2]))): f"{path}/{name}" for spec, path in found.items()
                 for name in storage.child_folders(spark, path) if name.startswith(f"{quote(column, safe='')}=") or name.startswith(f"{column}=")}
    return found


def _add(spark: SparkSession, table: str, leaves: dict[tuple[tuple[str, str], ...], str]) -> None:
    clauses = [f"{_partition_sql(spec)} LOCATION {_sql_string(path)}" for spec, path in leaves.items()]
    for at in range(0, len(clauses), BATCH):
        spark.sql(f"ALTER TABLE {_quote_name(table)} ADD {' '.join(clauses[at:at + BATCH])}")


def _drop(spark: SparkSession, table: str, specs: list[tuple[tuple[str, str], ...]]) -> None:
    clauses = [_partition_sql(spec) for spec in specs]
    for at in range(0, len(clauses), BATCH):
        spark.sql(f"ALTER TABLE {_quote_name(table)} DROP IF EXISTS {', '.join(clauses[at:at + BATCH])}")


def _enter(spark: SparkSession, vt: VersionedTable, run_id: str, folder: str) -> None:
    """Enter a written run in the catalog; refused if the id has been entered in the meantime."""
    leaves = partition_folders(spark, vt, run_id, folder)
    try:
        if vt.partition_by:
            _add(spark, _ids_table(vt), {((RUN_COLUMN, run_id),): f"{vt.root}/_ids/{run_id}"})
        _add(spark, vt.runs_table, leaves)
    except AnalysisException as error:
        if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
            raise
        _forget(spark, vt, run_id, [folder])
        raise RunExistsError(f"run {run_id} of {vt.name} was published by another job at the same time") from error


def _replace(spark: SparkSession, vt: VersionedTable, run_id: str, folder: str) -> None:
    """Point an existing run to a new folder.

    An unpartitioned run moves in one statement. For a partitioned live run, the live name shows the new
    files through a table of their own until every partition has moved.
    """
    old, new = _partitions(spark, vt.runs_table, run_id), partition_folders(spark, vt, run_id, folder)
    staged = None
    if vt.partition_by and live_run_id(spark, vt.name) == run_id:
        staged = f"{vt.runs_table}__{uuid.uuid4().hex[:12]}"
        columns = table_columns(spark, vt)
        spark.sql(f"CREATE TABLE {_quote_name(staged)} ({_column_ddl(columns)}) USING parquet PARTITIONED BY "
                  f"({', '.join(f'`{c}`' for c in vt.partition_by)}) LOCATION {_sql_string(folder)}")
        _add(spark, staged, {spec[1:]: path for spec, path in new.items()})
        _switch_live(spark, vt, run_id, f"SELECT {', '.join(f'`{c}`' for c in columns.names)} FROM {_quote_name(staged)}")
    for spec in [s for s in old if s in new]:
        spark.sql(f"ALTER TABLE {_quote_name(vt.runs_table)} {_partition_sql(spec)} SET LOCATION {_sql_string(new[spec])}")
    _add(spark, vt.runs_table, {spec: path for spec, path in new.items() if spec not in old})
    _drop(spark, vt.runs_table, [spec for spec in old if spec not in new])
    if staged:
        _switch_live(spark, vt, run_id)
        spark.sql(f"DROP TABLE {_quote_name(staged)}")  # only the name: the files are the run's
    _forget(spark, vt, run_id, [f for f in _made.get((vt.root, run_id), []) if f != folder])


def remember(vt: VersionedTable, run_id: str, folder: str) -> None:
    """Note that this process writes a run's folder, so that it may delete it later."""
    _made.setdefault((vt.root, run_id), []).append(folder)


def move_partition(spark: SparkSession, vt: VersionedTable, spec: tuple[tuple[str, str], ...], folder: str) -> str:
    """Point one partition of the runs table to another folder in one statement; the folder it had."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_name(vt.runs_table)} {_partition_sql(spec)}").collect()
    old = next(row["data_type"] for row in rows if row["col_name"] == "Location")
    spark.sql(f"ALTER TABLE {_quote_name(vt.runs_table)} {_partition_sql(spec)} SET LOCATION {_sql_string(folder)}")
    return old


def forget_folder(spark: SparkSession, vt: VersionedTable, run_id: str, folder: str) -> bool:
    """Delete an attempt's folder, or a part of one, that no table points to, if this process wrote it."""
    within = lambda attempt: f"{storage.qualified(spark, folder)}/".startswith(f"{storage.qualified(spark, attempt)}/")
    attempt = next((a for a in _made.get((vt.root, run_id), []) if within(a)), None)
    if attempt is None:
        return False
    storage.delete_folder(spark, folder)
    if not storage.child_folders(spark, attempt):
        _forget(spark, vt, run_id, [attempt])
    return True


def _forget(spark: SparkSession, vt: VersionedTable, run_id: str, folders: list[str]) -> None:
    """Delete attempts that this process wrote and no table points to any more.

    The run's own folder goes too if this process made it and no other attempt is left in it.
    """
    own, run_folder = _made.get((vt.root, run_id), []), f"{vt.root}/{RUN_COLUMN}={run_id}"
    for folder in [f for f in folders if f in own]:
        storage.delete_folder(spark, folder)
        own.remove(folder)
    if run_folder in _made_run_folders and not storage.child_folders(spark, run_folder):
        storage.delete_folder(spark, run_folder)
        _made_run_folders.discard(run_folder)


def _shape(df: DataFrame, vt: VersionedTable, files: int | None) -> DataFrame:
    """Fix the file layout of a run: a set file count, adaptive sizing by rebalancing, or the tasks' own files.

    A set count deals the rows out in turn, so every file gets its share, whatever the columns hold.
    """
    if files == TASK_FILES:
        return df
    if vt.partition_by:
        return df.hint("rebalance", *vt.partition_by)
    if not files:
        return df.hint("rebalance")
    return df.repartition(files)


def publish(df: DataFrame, name: str, root: str, *, history: str | None = None,
            partition_by: tuple[str, ...] | list[str] = (), run_id: str | None = None, files: int | None = 10,
            keep: int | None = 7, overwrite: bool = False, schema: T.StructType | None = None,
            on_extra: str = "error", on_missing: str = "error") -> str:
    """Publish ``df`` as a new run of the versioned table ``name`` stored under ``root``.

    Creates the databases and the runs table when missing (from ``schema``, else from ``df``),
    conforms ``df`` to the table's columns by name, writes the run as ``files`` files (with
    ``files=None``, or for a partitioned table, the rows are rebalanced so adaptive execution sizes
    the files and splits a skewed partition value; with ``files=TASK_FILES`` they aren't moved), switches the live name to it and expires old
    runs down to ``keep``. Returns the run id.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    if not RUN_ID_PATTERN.match(run_id):
        raise ValueError(f"run id {run_id!r} is not of the form YYYYMMDD_HHMM")
    root = storage.qualified(spark, root.rstrip("/"))
    runs_table = history or f"{name}__runs"
    vt = VersionedTable(name, root, runs_table, tuple(partition_by))
    _ensure_database(spark, name)
    if not spark.catalog.tableExists(runs_table):
        _create_runs_table(spark, vt, schema or df.schema)
    conformed = conform(df, table_columns(spark, vt), on_extra=on_extra, on_missing=on_missing)

    exists = _run_exists(spark, vt, run_id)
    if exists and not overwrite:
        raise RunExistsError(f"run {run_id} of {name} exists; pass overwrite=True to replace it")
    folder = _write(spark, vt, _shape(conformed, vt, files), run_id)
    if exists:
        _replace(spark, vt, run_id, folder)
    else:
        _enter(spark, vt, run_id, folder)
    _switch_live(spark, vt, run_id)
    if keep is not None:
        expire(spark, name, keep)
    return run_id


def publish_runs(df: DataFrame, name: str, root: str, run_ids_to_publish: list[str], *,
                 run_column: str = RUN_COLUMN, history: str | None = None,
                 partition_by: tuple[str, ...] | list[str] = (), keep: int | None = 7, overwrite: bool = False,
                 schema: T.StructType | None = None, on_extra: str = "error", on_missing: str = "error") -> list[str]:
    """Publish several runs in one job, as if each were published in ascending id order.

    ``df`` carries each row's run id in ``run_column``. The end state equals publishing the runs
    one by one with retention ``keep``: the live name shows the largest new run, and only the
    ``keep`` newest runs (plus the live one) remain. All new runs are written by one job to
    ``<root>/runs-<token>/run_id=<id>/``, so the cost is one pass over the input instead of one job per
    run, and earlier runs aren't touched. Runs that exist are published again one by one. Returns the run ids.
    """
    if keep is not None and keep < 1:
        raise ValueError("keep must be at least 1")
    spark = df.sparkSession
    new_ids = sorted(set(run_ids_to_publish))
    if not new_ids:
        return []
    bad = [r for r in new_ids if not RUN_ID_PATTERN.match(r)]
    if bad:
        raise ValueError(f"run ids not of the form YYYYMMDD_HHMM: {bad}")
    root = storage.qualified(spark, root.rstrip("/"))
    vt = VersionedTable(name, root, history or f"{name}__runs", tuple(partition_by))
    _ensure_database(spark, name)
    data_schema = schema or T.StructType([f for f in df.schema.fields if f.name != run_column])
    if not spark.catalog.tableExists(vt.runs_table):
        _create_runs_table(spark, vt, data_schema)
    repeated = [r for r in new_ids if _run_exists(spark, vt, r)]
    if repeated and not overwrite:
        raise RunExistsError(f"runs {repeated} of {name} exist; pass overwrite=True to replace them")
    live = new_ids[-1]
    for run_id in repeated:
        publish(df.where(F.col(run_column) == run_id).drop(run_column), name, root, history=history, partition_by=partition_by,
                run_id=run_id, keep=None, overwrite=True, schema=schema, on_extra=on_extra, on_missing=on_missing)

    columns = table_columns(spark, vt)
    rows = conform(df.withColumnRenamed(run_column, "_run"),
                   T.StructType(list(columns.fields) + [T.StructField("_run", T.StringType())]),
                   on_extra=on_extra, on_missing=on_missing)
    fresh = [r for r in new_ids if r not in repeated]
    shaped = (rows.where(F.col("_run").isin(fresh)).withColumnRenamed("_run", RUN_COLUMN)
              .hint("rebalance", RUN_COLUMN, *vt.partition_by))
    batch = f"{root}/runs-{uuid.uuid4().hex[:12]}"
    shaped.write.partitionBy(RUN_COLUMN, *vt.partition_by).parquet(batch)
    written = set(storage.child_folders(spark, batch))
    for run_id in fresh:
        if f"{RUN_COLUMN}={run_id}" in written:  # a run without rows leaves no folder
            remember(vt, run_id, f"{batch}/{RUN_COLUMN}={run_id}")
            _enter(spark, vt, run_id, f"{batch}/{RUN_COLUMN}={run_id}")
    _switch_live(spark, vt, live)
    if keep is not None:
        expire(spark, name, keep)
    return new_ids


def run_ids(spark: SparkSession, vt: VersionedTable) -> list[str]:
    """Valid run ids that the catalog knows; folders of runs that were never finished don't count."""
    ids = [unquote(row[0].partition("=")[2]) for row in spark.sql(f"SHOW PARTITIONS {_quote_name(_ids_table(vt))}").collect()]
    return sorted(i for i in ids if RUN_ID_PATTERN.match(i))


def expire(spark: SparkSession, name: str, keep: int, dry_run: bool = False) -> list[str]:
    """Remove all but the ``keep`` newest runs (by descending id text) of a versioned table.

    The live run always survives. Expired runs lose their catalog partitions, and their ids count as
    unused. Folders that this process wrote are deleted; those of earlier processes are left to the
    storage's own lifecycle rules and show in no table. Returns the removed ids.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    vt = describe(spark, name)
    if vt is None:
        raise ValueError(f"{name} is not a versioned table")
    live = live_run_id(spark, name)
    newest_first = sorted(run_ids(spark, vt), reverse=True)
    expired = [r for r in newest_first[keep:] if r != live]
    if dry_run:
        return expired
    for run_id in expired:
        _drop(spark, vt.runs_table, _partitions(spark, vt.runs_table, run_id))
        if vt.partition_by:
            _drop(spark, _ids_table(vt), [((RUN_COLUMN, run_id),)])
        _forget(spark, vt, run_id, list(_made.get((vt.root, run_id), [])))
    return expired


def read_run(spark: SparkSession, name: str, run_id: str) -> DataFrame:
    """One run of a versioned table; the filter on ``run_id`` prunes to that run's folders."""
    vt = describe(spark, name)
    if vt is None:
        raise ValueError(f"{name} is not a versioned table")
    return spark.table(vt.runs_table).where(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)


def history(spark: SparkSession, name: str) -> DataFrame:
    """All kept runs of a versioned table, with ``run_id``."""
    vt = describe(spark, name)
    if vt is None:
        raise ValueError(f"{name} is not a versioned table")
    return spark.table(vt.runs_table)


def rows_per_run(spark: SparkSession, name: str) -> DataFrame:
    """(run_id, n_rows) for every kept run."""
    return history(spark, name).groupBy(RUN_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))
