"""Folder operations on the table storage, through Hadoop's FileSystem API.

The same code works for local paths, HDFS and object stores, since Spark's own Hadoop
configuration resolves the scheme. Only a handful of folders are touched per publish or expiry,
so these calls run on the driver; no data passes through them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create an empty folder."""
    fs, p = _fs(spark, path)
    return bool(fs.mkdirs(p))


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder and everything below it."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as the catalog stores locations."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))
