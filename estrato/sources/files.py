"""Folders and marker files through Hadoop's FileSystem, so that they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that file system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hadoop_path = filesystem(spark, path)
    return fs.exists(hadoop_path)


def child(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a folder holds ``name``."""
    return path_exists(spark, f"{folder.rstrip('/')}/{name}")


def list_folder(spark: SparkSession, path: str) -> list:
    """The file statuses in a folder; none if it is missing."""
    fs, hadoop_path = filesystem(spark, path)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it is missing."""
    fs, hadoop_path = filesystem(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path).close()
