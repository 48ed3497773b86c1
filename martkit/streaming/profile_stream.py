"""Continuous profile ingest: JSON Lines files landing in a folder, appended to a staging table.

The stream reads new files as text, parses every line exactly as the batch ingest does
(:func:`martkit.sources.profiles.parse_profile_lines`), labels the brand from the file's path and
appends to a Parquet staging table. The file source and the file sink both keep their progress in
the checkpoint folder, so after a stop the stream resumes with the first unprocessed file and a
file is never appended twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.sources import profiles as P


def _default_source_path(file_path: Column) -> Column:
    return F.url_decode(file_path)


def profile_stream(spark: SparkSession, landing: str, files_per_batch: int = 100,
                   source_path: Callable[[Column], Column] = _default_source_path) -> DataFrame:
    """Streaming DataFrame of labelled profile records from the files arriving under ``landing``.

    ``source_path`` maps the file's URI to the path recorded with each record (by default the
    decoded URI). Files are taken oldest first, at most ``files_per_batch`` per micro-batch.
    """
    lines = (spark.readStream.format("text")
             .option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(files_per_batch))
             .load(landing)
             .select(F.col("value").alias("line"), source_path(F.col("_metadata.file_path")).alias("source_path")))
    records = P.with_brand(P.parse_profile_lines(lines))
    return records.select(*P.PROFILE_TABLE.fieldNames(), "source_path")


def start_profile_ingest(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                         files_per_batch: int = 100, drain: bool = True,
                         source_path: Callable[[Column], Column] = _default_source_path) -> StreamingQuery:
    """Start appending labelled records to the Parquet staging table at ``staging``.

    With ``drain`` the query processes everything available and stops (an ``availableNow``
    trigger, suited to scheduled runs); otherwise it keeps polling for new files.
    """
    writer = (profile_stream(spark, landing, files_per_batch, source_path).writeStream
              .format("parquet").option("path", staging).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()
