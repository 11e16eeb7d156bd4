"""Small file operations on the cluster file system (HDFS, object stores, local).

Used for run manifests and commit markers next to Parquet tables. Goes
through Hadoop's ``FileSystem`` of the session, so the same code works for
every scheme Spark can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; never replaces an existing one.

    Written to a side file of its own and renamed into place, so readers see
    the whole file or nothing, and a side file that a stopped writer left
    behind is in nobody's way.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    _, tmp = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.inprogress")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def fingerprint(spark: SparkSession, paths: list[str]) -> list[list]:
    """``[path, length, modification time]`` of each input file, sorted."""
    out = []
    for path in sorted(paths):
        fs, p = _fs_path(spark, path)
        status = fs.getFileStatus(p)
        out.append([path, int(status.getLen()), int(status.getModificationTime())])
    return out
