"""Small helpers over Hadoop's FileSystem, so that completion markers and
table versions work the same on local disk, HDFS or object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, size and time of change of every file at or under ``path``, in order."""
    fs, hpath = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        state = files.next()
        found.append(f"{state.getPath()} {state.getLen()} {state.getModificationTime()}")
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; fails if there is one of that name."""
    fs, hpath = _fs_and_path(spark, path)
    draft = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    if fs.exists(hpath) or not fs.rename(_fs_and_path(spark, draft)[1], hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """TRUE when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
