"""Read stored tables as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflake.schemas import struct
from shopflake.sources import storage
from shopflake.sources.tables import DECLARED


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they appear.

    Any file in the folder ``name.parquet`` or ``name``, whichever exists, is
    picked up, later ones by later micro-batches. If ``name.parquet`` is a
    single file, it is the stream. The declared schema is used, so no file is
    opened to infer it.
    """
    reader = spark.readStream.schema(struct(DECLARED[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for path in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        if storage.is_folder(spark, path):
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
