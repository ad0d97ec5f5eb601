"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one store, making the target's folder if it is missing."""
    fs, jsource = _fs_and_path(spark, source)
    _, jtarget = _fs_and_path(spark, target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jsource, jtarget):
        raise OSError(f"could not move {source} to {target}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging copies)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
