"""File helpers: emptiness checks on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching the glob ``pattern`` that Spark has written completely."""
    fs, p = _fs_path(spark, f"{pattern}/_SUCCESS")
    return [found.getPath().getParent().toString() for found in fs.globStatus(p) or []]


def is_empty_or_missing(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return True
    if not fs.getFileStatus(p).isDirectory():
        return False
    return len(fs.listStatus(p)) == 0
