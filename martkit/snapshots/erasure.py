"""Erasing persons from every run of a versioned table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import saved
from martkit.snapshots import publish as S
from martkit.snapshots import storage

#: What the catalog calls the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def erase(persons: DataFrame, name: str, key: str) -> DataFrame:
    """Remove all records whose ``key`` equals one of ``persons``, from every run of the table ``name``.

    Only partitions that hold such records are rewritten, each to a new folder, all by one job; every
    partition then moves to its new folder in one statement. A job that stops midway leaves each
    partition either as it was or erased, and running it again finishes the work. Records with a null key
    and all run ids stay, the live run too.

    One row per run: run_id, n_kept, n_erased, left_behind. Old folders that this process wrote are
    deleted; ``left_behind`` lists the others. No table reads them any more, but they still hold the
    erased records until the storage's owner deletes them.
    """
    spark = persons.sparkSession
    vt = S.describe(spark, name)
    if vt is None:
        raise ValueError(f"{name} is not a versioned table")
    gone = saved(persons.select(F.col(key).alias("_gone")).where("_gone IS NOT NULL").distinct())
    columns = [S.RUN_COLUMN, *vt.partition_by]
    table = spark.table(vt.runs_table)
    counts = (table.select(key, *columns).join(gone, F.col(key) == F.col("_gone"), "left").groupBy(*columns)
              .agg(F.count("*").alias("n"), F.count("_gone").alias("n_gone"))).collect()  # one row a partition
    touched = [row for row in counts if row["n_gone"]]
    left = _rewrite(spark, vt, gone, key, touched) if touched else {}
    totals = {run_id: [0, 0] for run_id in S.run_ids(spark, vt)}
    for row in counts:
        totals[row[S.RUN_COLUMN]][0] += row["n"] - row["n_gone"]
        totals[row[S.RUN_COLUMN]][1] += row["n_gone"]
    return spark.createDataFrame([(run_id, *n, left.get(run_id, [])) for run_id, n in totals.items()],
                                 "run_id string, n_kept bigint, n_erased bigint, left_behind array<string>")


def _rewrite(spark: SparkSession, vt: S.VersionedTable, gone: DataFrame, key: str, touched: list) -> dict[str, list[str]]:
    """Write the touched partitions anew without the persons and move them; the folders that remain, by run."""
    columns = [S.RUN_COLUMN, *vt.partition_by]
    table = spark.table(vt.runs_table)
    rows = table.where(F.col(S.RUN_COLUMN).isin(sorted({row[S.RUN_COLUMN] for row in touched})))
    if vt.partition_by:
        wanted = spark.createDataFrame([tuple(row[c] for c in columns) for row in touched], table.select(*columns).schema)
        wanted = F.broadcast(wanted.toDF(*[f"_{c}" for c in columns]))  # one row a partition
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        rows = rows.join(wanted, same, "left_semi")
    batch = f"{vt.root}/runs-{uuid.uuid4().hex[:12]}"
    rows.join(gone, F.col(key) == F.col("_gone"), "left_anti").hint("rebalance", *columns).write.partitionBy(*columns).parquet(batch)

    left: dict[str, list[str]] = {}
    for run_id in sorted({row[S.RUN_COLUMN] for row in touched}):
        folder = f"{batch}/{S.RUN_COLUMN}={run_id}"
        written = S.partition_folders(spark, vt, run_id, folder) if storage.exists(spark, folder) else {}
        S.remember(vt, run_id, folder)
        for number, row in enumerate([row for row in touched if row[S.RUN_COLUMN] == run_id]):
            spec = tuple((c, NULL_PARTITION if row[c] is None else str(row[c])) for c in columns)
            if spec not in written:  # nobody is left in this partition
                written[spec] = f"{folder}/_empty-{number}"
                storage.make_folder(spark, written[spec])
            old = S.move_partition(spark, vt, spec, written[spec])
            if not S.forget_folder(spark, vt, run_id, old):
                left.setdefault(run_id, []).append(old)
    return left
