"""Session-level helpers: where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder is whatever the session names in
``spark.checkpoint.dir`` (for example an HDFS or object-store path). Only a
local-mode session without that setting gets a fresh temporary folder, so
tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopflake.sources import storage


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, run folders and stream state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set and the session runs in local mode, creates a temporary
    folder and registers it as the checkpoint folder; on a cluster an unset
    folder is an error, because machine-local paths are not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="shopflake-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    Later steps then read one fixed copy: it survives lost executors and its
    rows and file splits don't change between reads. ``options`` are the writer's.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def python_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run inside hand rows to Python workers in Arrow batches of about ``size`` bytes.

    Spark builds a batch outside its heap, several times over. With large rows,
    the usual batches take hundreds of MB of each executor. The session's own
    setting returns afterwards, so jobs that start later don't have the limit.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables.

    A table is either a single ``name.parquet`` file/folder or a ``name``
    folder; the first that exists in the session's file systems wins.
    """
    plain, with_suffix = f"{folder.rstrip('/')}/{name}", f"{folder.rstrip('/')}/{name}.parquet"
    spark = SparkSession.active()
    if not storage.exists(spark, with_suffix) and storage.exists(spark, plain):
        return plain
    return with_suffix
