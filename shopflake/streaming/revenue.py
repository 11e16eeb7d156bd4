"""Revenue kept current while sale rows stream in.

Both jobs are stateful streaming aggregations without a watermark: a late
row updates its month or day however old it is, so state is kept for every
group ever seen. That state is one row per month (bounded by the calendar)
or per (day, store) (the size of the output itself). The state store lives
in the checkpoint folder; on large deployments configure the RocksDB state
store provider so it is kept off the JVM heap.

Output goes through :mod:`shopflake.streaming.upsert_log`, so a restart from
the checkpoint neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflake.functions.money import revenue
from shopflake.schemas import struct
from shopflake.streaming.upsert_log import current_rows, upsert_sink

MONTHLY_SCHEMA = struct([("year", "int"), ("month", "int"), ("total_revenue", "decimal(20,2)"),
                         ("orders_cnt", "bigint")])
DAILY_STORE_SCHEMA = struct([("sale_date", "date"), ("store_id", "bigint"), ("lines", "bigint"),
                             ("total_revenue", "decimal(20,2)")])


def monthly_revenue_updates(sales: DataFrame) -> DataFrame:
    """Streaming aggregate: revenue and rows per (year, month); NULL dates one group."""
    return sales.groupBy(F.year("sale_date").cast("int").alias("year"),
                         F.month("sale_date").cast("int").alias("month")).agg(
        revenue().alias("total_revenue"), F.count(F.lit(1)).cast("bigint").alias("orders_cnt"))


def daily_store_revenue_updates(sales: DataFrame) -> DataFrame:
    """Streaming aggregate: rows and revenue per (day, store); undated rows ignored."""
    return sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), revenue().alias("total_revenue"))


def start_upserts(updates: DataFrame, output: str, checkpoint: str,
                  every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``updates`` in update mode into the upsert log at ``output``.

    With ``every`` (for example ``"1 minute"``) the query keeps running at
    that interval; without it, it processes what is available now and stops.
    Read the current table with :func:`current_rows` at any time.
    """
    writer = (updates.writeStream.outputMode("update").foreachBatch(upsert_sink(output))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_monthly_revenue(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Process all available sale rows, then return the current monthly table."""
    start_upserts(monthly_revenue_updates(sales), f"{folder}/output",
                  f"{folder}/checkpoint").awaitTermination()
    return current_rows(spark, f"{folder}/output", ["year", "month"], MONTHLY_SCHEMA)


def run_daily_store_revenue(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Process all available sale rows, then return the current (day, store) table."""
    start_upserts(daily_store_revenue_updates(sales), f"{folder}/output",
                  f"{folder}/checkpoint").awaitTermination()
    return current_rows(spark, f"{folder}/output", ["sale_date", "store_id"],
                        DAILY_STORE_SCHEMA)
