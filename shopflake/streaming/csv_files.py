"""Load CSV export files as they arrive, surviving restarts.

Each micro-batch holds whole files (one file never spans batches). Every
file in the batch is checked on its own exactly as the batch loader does:
header skipped, rejected whole if any record breaks the staging schema.
Accepted records are appended to the raw table with their file, first line
and batch id; rejected files go to a quarantine table with their first
fault. The streaming checkpoint remembers which input files were processed;
if a batch is replayed after a crash its rows are appended again under the
same batch id, and :func:`raw_table` keeps each (file, line) once, from the
first batch that loaded the file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflake import schemas
from shopflake.operators.keys import materialise
from shopflake.sources import csv_text, storage

BATCH = "_batch_id"


def csv_batch_loader(raw_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: parse, check each file, append accepted and rejected."""
    def load(lines: DataFrame, batch_id: int) -> None:
        checked = materialise(csv_text.typed_records(lines))
        rejected = csv_text.rejected_files(checked)
        tag = F.lit(batch_id).cast("long").alias(BATCH)
        accepted = csv_text.accepted_rows(checked, rejected, keep=("file_name", "line_no"))
        accepted.select(tag, "*").write.mode("append").parquet(raw_path)
        rejected.select(tag, "*").write.mode("append").parquet(quarantine_path)
    return load


def raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The loaded raw lines: each accepted record once, 50 typed columns."""
    if not storage.exists(spark, raw_path):
        return spark.createDataFrame([], schemas.RAW_SCHEMA)
    rows = spark.read.parquet(raw_path)
    # a file's rows come from the first batch that loaded it; within it each
    # record once (a replayed batch wrote identical rows)
    firsts = rows.groupBy("file_name").agg(F.min(BATCH).alias("__first"))
    kept = rows.join(firsts, "file_name").where(F.col(BATCH) == F.col("__first"))
    return kept.dropDuplicates(["file_name", "line_no"]).select(*schemas.RAW_COLUMN_NAMES)


def start_csv_stream(lines: DataFrame, folder: str,
                     every: str | None = None) -> StreamingQuery:
    """Start loading the ``lines`` stream into ``folder``.

    With ``every`` (for example ``"1 minute"``) the query keeps running and
    picks up new files at that interval; without it, it processes the files
    available now and stops.
    """
    writer = (lines.writeStream.foreachBatch(
        csv_batch_loader(f"{folder}/raw", f"{folder}/rejected"))
        .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_csv_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Load all available files of the ``lines`` stream, then return the raw table."""
    start_csv_stream(lines, folder).awaitTermination()
    return raw_table(spark, f"{folder}/raw")
