"""Small file-system helpers over the Hadoop FileSystem of the session.

They go through Hadoop's API, so they work the same on local disk, HDFS or an
object store. Only listing, existence checks and the reading of small text
files such as queries are offered; all data moves through DataFrame readers
and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a DataFrame write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Text of one small UTF-8 file, read by the calling process alone; None for a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.getFileStatus(hpath).isFile():
        return None
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
