"""Exactly-once "current value per key" output for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the groups
whose value changed. :func:`upsert_sink` appends those rows, tagged with the
batch id, to a Parquet folder; :func:`current_rows` reads the folder back and
keeps, per key, the row of the latest batch.

Why this is exactly-once without deletes: after a crash Spark re-runs the
last uncommitted batch with the same id, the same state and the same input,
so it appends rows identical to those already written for that id, and
picking any row of the latest batch gives the same answer. Keys are compared
null-safely, so a NULL key (for example rows without a date) is a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflake.sources import storage

BATCH = "_batch_id"


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str],
                 schema: StructType) -> DataFrame:
    """Latest row per key among everything appended to ``path``.

    A partial aggregate (``max`` of a struct led by the batch id) picks the
    latest row, so a key updated in many batches costs one row per task
    before the shuffle.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("__latest"))
    return latest.select(*[F.col(f.name).cast(f.dataType) if f.name in keys
                           else F.col(f"__latest.{f.name}").cast(f.dataType)
                           for f in schema.fields])
