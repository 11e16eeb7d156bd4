"""Raw sale lines kept by export file, for files that are sent again after corrections.

A *delivery* is one whole CSV file with a number; a later delivery of the same file replaces an earlier
one. A :class:`RawStore` is a folder to which loads are added::

    root/loads/<load>/rows       records of each file's latest accepted delivery in the load
    root/loads/<load>/accepted   one row per accepted delivery: file_name, delivery, records
    root/loads/<load>/rejected   one row per rejected delivery with its first fault
    root/loads/<load>/_done      written last; loads without it are never read

Readers take, for each file, the accepted delivery with the greatest number over all loads. So a file's
rows are replaced in one step, when ``_done`` appears, whatever order deliveries arrive in, and loading
one again changes nothing. Nothing that was written is changed or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.keys import materialise
from shopflake.sources import csv_text, storage

ROWS = schemas.struct([("file_name", "string"), ("delivery", "bigint"), *[(c, t) for c, t, _ in schemas.RAW_COLUMNS]])


def _parsed(lines: DataFrame) -> DataFrame:
    """The records of ``lines(file_name, delivery, line_no, line)``, each delivery read as a file of its own."""
    apart = lines.select(F.struct("file_name", "delivery").alias("file_name"), "line_no", "line")
    return materialise(csv_text.typed_records(apart))


def _split(df: DataFrame, *others: str | Column) -> DataFrame:
    return df.select("file_name.file_name", "file_name.delivery", *others)


class RawStore:
    """The raw table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._loads = spark, f"{root.rstrip('/')}/loads"

    def load(self, lines: DataFrame) -> DataFrame:
        """Add the deliveries in ``lines``; returns the rejected ones.

        ``file_name, delivery, faulty_records, first_line, first_column, first_reason`` for each delivery
        that holds a record which breaks the staging schema. Such a delivery changes nothing.
        """
        folder = f"{self._loads}/{uuid.uuid4().hex}"
        checked = _parsed(lines)
        _split(csv_text.rejected_files(checked), "faulty_records", "first_line", "first_column",
               "first_reason").write.parquet(f"{folder}/rejected")
        rejected = self._spark.read.parquet(f"{folder}/rejected")
        counts = _split(checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")), "records")
        # a delivery of only a header has no records, but still replaces its file
        seen = lines.select("file_name", "delivery").distinct().join(counts, ["file_name", "delivery"], "left")
        seen.join(rejected, ["file_name", "delivery"], "left_anti").select(
            "file_name", "delivery", F.coalesce("records", F.lit(0)).alias("records")).write.parquet(f"{folder}/accepted")
        latest = _latest(self._spark.read.parquet(f"{folder}/accepted"), "delivery")
        _split(checked, *schemas.RAW_COLUMN_NAMES).join(latest, ["file_name", "delivery"], "left_semi").write.parquet(
            f"{folder}/rows")
        storage.create_text(self._spark, f"{folder}/_done", json.dumps({}))
        return rejected

    def _read(self, table: str, schema: str) -> DataFrame:
        """``table`` of all finished loads, with the ``load`` that each row comes from."""
        done = [f"{self._loads}/{name}" for name in storage.list_dirs(self._spark, self._loads)
                if storage.exists(self._spark, f"{self._loads}/{name}/_done")]
        if not done:
            return self._spark.createDataFrame([], schema).withColumn("load", F.lit(""))
        return self._spark.read.schema(schema).parquet(*[f"{f}/{table}" for f in done]).withColumn(
            "load", F.regexp_extract("_metadata.file_path", "/loads/([0-9a-f]+)/", 1))

    def current(self) -> DataFrame:
        """The raw table: ``file_name, delivery`` and the staging columns, a row for each record."""
        accepted = self._read("accepted", "file_name string, delivery bigint, records bigint")
        # of loads that hold the same delivery, one counts
        latest = _latest(accepted, "delivery", "load")
        rows = self._read("rows", schemas.ddl([(f.name, f.dataType.simpleString()) for f in ROWS]))
        return rows.join(latest, ["file_name", "delivery", "load"], "left_semi").select(ROWS.names)


def _latest(accepted: DataFrame, *by: str) -> DataFrame:
    return accepted.groupBy("file_name").agg(F.max(F.struct(*by)).alias("last")).select("file_name", "last.*")


def record_changes(lines: DataFrame) -> DataFrame:
    """What each accepted delivery changed against the accepted one before it.

    One row per distinct record that the two hold in different numbers, with ``copies_before`` and
    ``copies_after``: a corrected record shows once in its old and once in its new form. Records are
    equal if all their values are, NULL being a value like others. First deliveries aren't listed.
    """
    checked = _parsed(lines)
    rejected = csv_text.rejected_files(checked).select("file_name")
    seen = lines.select(F.struct("file_name", "delivery").alias("file_name")).distinct().join(
        rejected, "file_name", "left_anti").select("file_name.*")
    order = F.array_sort(F.collect_set("delivery"))
    steps = materialise(seen.groupBy("file_name").agg(order.alias("all")).select(
        "file_name", F.explode(F.arrays_zip(F.slice("all", 2, F.size("all")).alias("after"),
                                            F.slice("all", 1, F.size("all") - 1).alias("before"))).alias("step"))
        .select("file_name", F.col("step.after").alias("delivery"), F.col("step.before").alias("previous_delivery")))
    records = _split(checked, F.struct(*schemas.RAW_COLUMN_NAMES).alias("record")).groupBy(
        "file_name", "delivery", "record").agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(0).cast("bigint")
    after = records.join(steps, ["file_name", "delivery"]).select(
        "file_name", "delivery", "previous_delivery", "record", none.alias("before"), F.col("copies").alias("after"))
    before = records.withColumnRenamed("delivery", "previous_delivery").join(
        steps, ["file_name", "previous_delivery"]).select(
        "file_name", "delivery", "previous_delivery", "record", F.col("copies").alias("before"), none.alias("after"))
    return after.unionByName(before).groupBy("file_name", "delivery", "previous_delivery", "record").agg(
        F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after")).where(
        "copies_before <> copies_after").select(
        "file_name", "delivery", "previous_delivery", "copies_before", "copies_after",
        *[f"record.{c}" for c in ("id", "sale_date", "sale_customer_id", "sale_product_id", "sale_total_price")])
