"""Each diner email's latest order time, kept current as order aggregates stream in.

A streaming aggregation keeps ``max(last_order_date_ct)`` per email in the state store; with no
watermark, late and out-of-order rows of any age still update their email. Every micro-batch emits
only the emails it changed ("update" mode), and :func:`upsert_serving` merges them into a serving
table split into hash buckets of the email.

A merge writes the touched buckets to a new folder ``version=N`` of the serving table and changes no
other file. Spark's ``_SUCCESS`` marker, written last, makes the version count, so readers see all of
a merge or nothing of it. A bucket's rows are those of the newest finished version that has it. The
merge takes the maximum, so replaying a micro-batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.snapshots import storage

SERVING_BUCKETS = 64
SERVING_SCHEMA = "email string, last_order_date timestamp_ntz"


def latest_order_updates(orders: DataFrame) -> DataFrame:
    """Per email (NULL emails as one group), the latest non-NULL order time seen so far."""
    return (orders.groupBy(F.col("diner_email").alias("email"))
            .agg(F.max("last_order_date_ct").alias("last_order_date")))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("email")), F.lit(buckets)).cast("int")


def _bucket_versions(spark: SparkSession, serving: str) -> dict[int, int]:
    """The newest finished version of each bucket."""
    newest = {}
    for version in sorted(_versions(spark, serving)):
        folder = f"{serving}/version={version}"
        if storage.exists(spark, f"{folder}/_SUCCESS"):
            newest |= {int(name[7:]): version for name in storage.child_folders(spark, folder) if name.startswith("bucket=")}
    return newest


def _versions(spark: SparkSession, serving: str) -> list[int]:
    """All versions, unfinished ones too."""
    return [int(name[8:]) for name in storage.child_folders(spark, serving) if name.startswith("version=")]


def _read_buckets(spark: SparkSession, serving: str, versions: dict[int, int]) -> DataFrame:
    folders = [f"{serving}/version={version}/bucket={bucket}" for bucket, version in versions.items()]
    if not folders:
        return spark.createDataFrame([], SERVING_SCHEMA)
    return spark.read.schema(SERVING_SCHEMA).parquet(*folders)


def upsert_serving(changes: DataFrame, serving: str, buckets: int = SERVING_BUCKETS) -> int | None:
    """Merge changed (email, last_order_date) rows into the serving table; the version it wrote.

    ``buckets`` must stay the same for a table; choose it so that a bucket makes one file of good size.
    Only the buckets of changed emails are read and written. Without changes there is no new version.
    """
    spark = changes.sparkSession
    # The micro-batch is read twice (touched buckets, merge); keep it instead of recomputing it.
    changed = changes.select("email", "last_order_date").persist()
    try:
        touched = {row.bucket for row in changed.select(_bucket(buckets).alias("bucket")).distinct().collect()}
        if not touched:
            return None
        known = {b: v for b, v in _bucket_versions(spark, serving).items() if b in touched}
        version = max(_versions(spark, serving), default=0) + 1
        merged = (_read_buckets(spark, serving, known).union(changed)
                  .groupBy("email").agg(F.max("last_order_date").alias("last_order_date"))
                  .withColumn("bucket", _bucket(buckets)))
        # Merged by email, so a bucket's merge is shared by all tasks; only its one file is written by one.
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{serving}/version={version}")
        return version
    finally:
        changed.unpersist()


def start_last_order_stream(spark: SparkSession, source: str, schema: T.StructType, serving: str,
                            checkpoint: str, files_per_batch: int = 1, drain: bool = True,
                            buckets: int = SERVING_BUCKETS) -> StreamingQuery:
    """Start the stream over Parquet files of order aggregates arriving under ``source``.

    A version that this run wrote is removed one micro-batch after its last bucket was replaced, which
    leaves readers time to finish. Versions of earlier runs stay until someone removes them.
    """
    written, replaced = set(), set()

    def merge(batch: DataFrame, _batch_id: int) -> None:
        written.add(upsert_serving(batch, serving, buckets))
        for version in replaced:
            storage.delete_folder(spark, f"{serving}/version={version}")
        written.difference_update(replaced, [None])
        replaced.clear()
        replaced.update(written.difference(_bucket_versions(spark, serving).values()))

    orders = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
              .parquet(source))
    writer = (latest_order_updates(orders).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_serving(spark: SparkSession, serving: str) -> DataFrame:
    """The serving table: one row per email with its latest order time."""
    return _read_buckets(spark, serving, _bucket_versions(spark, serving))
