"""Streams over several micro-batches and a restart equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from shopflake.plans import marts
from shopflake.sources.tables import read_table
from shopflake.streaming import csv_files, revenue


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` Parquet folders under ``folder/name``."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(
            os.path.join(folder, name, f"part-{i}"))


def test_monthly_revenue_stream_survives_restart(spark, scratch_dir):
    fact = read_table(spark, data_dir("odd"), "sales_fact")
    source = os.path.join(scratch_dir, "source")
    parts = 4
    pieces = [fact.where(F.pmod(F.xxhash64(*fact.columns), F.lit(parts)) == i) for i in range(parts)]
    out = os.path.join(scratch_dir, "monthly")

    def stream():
        return (spark.readStream.schema(fact.schema).option("maxFilesPerTrigger", 1)
                .parquet(os.path.join(source, "*")))

    # the first two files arrive, the job runs and stops
    for i in (0, 1):
        pieces[i].coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
    revenue.run_monthly_revenue(spark, stream(), out)
    # the rest arrives; the restarted job continues from its checkpoint
    for i in (2, 3):
        pieces[i].coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
    result = revenue.run_monthly_revenue(spark, stream(), out)
    assert _rows(result) == _rows(marts.time_monthly_yearly_trends(fact))


def test_daily_store_stream_equals_batch(spark, scratch_dir):
    fact = read_table(spark, data_dir("odd"), "sales_fact")
    source = os.path.join(scratch_dir, "source")
    _split_into_files(fact, source, "sales_fact", 3)
    sales = (spark.readStream.schema(fact.schema).option("maxFilesPerTrigger", 1)
             .parquet(os.path.join(source, "sales_fact", "*")))
    got = revenue.run_daily_store_revenue(spark, sales, os.path.join(scratch_dir, "daily"))
    want = fact.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").cast("decimal(20,2)"))
    assert _rows(got) == _rows(want)


def test_csv_stream_loads_each_accepted_record_once(spark, scratch_dir):
    from shopflake.sources import csv_text
    lines = read_table(spark, data_dir("sf0.01"), "raw_csv_lines")
    source = os.path.join(scratch_dir, "lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(
            os.path.join(source, f"file-{i:02d}"))
    stream = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 3)
              .parquet(os.path.join(source, "*")))
    folder = os.path.join(scratch_dir, "csv")
    got = csv_files.run_csv_stream(spark, stream, folder)
    # running again after everything is processed adds nothing
    again = csv_files.run_csv_stream(spark, (spark.readStream.schema(lines.schema)
                                             .parquet(os.path.join(source, "*"))), folder)
    want = csv_text.load_raw_lines(lines)
    assert _rows(got) == _rows(want) == _rows(again)
    rejected = spark.read.parquet(os.path.join(folder, "rejected"))
    assert rejected.select("file_name").distinct().count() == 3


def test_raw_lines_stream_turns_each_line_into_one_fact_row_across_restarts(spark, scratch_dir):
    from shopflake.plans import pipeline, warehouse
    from shopflake.streaming import fact as fact_stream
    raw = read_table(spark, data_dir("odd"), "mock_data")
    source = os.path.join(scratch_dir, "lines")
    parts = 3
    pieces = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(parts)) == i) for i in range(parts)]
    folder = os.path.join(scratch_dir, "fact")

    def stream():
        return (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
                .parquet(os.path.join(source, "*")))

    for i in (0, 1):
        pieces[i].coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
    fact_stream.run_lines_to_fact(spark, stream(), folder)
    pieces[2].coalesce(1).write.parquet(os.path.join(source, "part-2"))
    fact = fact_stream.run_lines_to_fact(spark, stream(), folder)

    cols = ["sale_date", "customer_id", "seller_id", "product_id", "quantity", "total_price"]
    full = warehouse.build_snowflake(raw).tables["sales_fact"]
    assert _rows(fact.select(cols)) == _rows(full.select(cols))
    assert fact.select("sale_id").distinct().count() == fact.count()
    tables = fact_stream.incremental.snowflake_of(fact_stream.latest_state(spark, folder))
    pipeline.check_snowflake(tables)


def test_running_monthly_stream_picks_up_new_files(spark, scratch_dir):
    from shopflake.streaming.upsert_log import current_rows
    fact = read_table(spark, data_dir("odd"), "sales_fact")
    source = os.path.join(scratch_dir, "arriving")
    first = fact.where(F.col("sale_id") % 2 == 0)
    first.coalesce(1).write.parquet(os.path.join(source, "part-0"))
    sales = spark.readStream.schema(fact.schema).parquet(os.path.join(source, "*"))
    out = os.path.join(scratch_dir, "running")
    query = revenue.start_upserts(revenue.monthly_revenue_updates(sales), out + "/output",
                                  out + "/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        early = current_rows(spark, out + "/output", ["year", "month"], revenue.MONTHLY_SCHEMA)
        assert _rows(early) == _rows(marts.time_monthly_yearly_trends(first))
        fact.where(F.col("sale_id") % 2 == 1).coalesce(1).write.parquet(
            os.path.join(source, "part-1"))
        query.processAllAvailable()
    finally:
        query.stop()
    final = current_rows(spark, out + "/output", ["year", "month"], revenue.MONTHLY_SCHEMA)
    assert _rows(final) == _rows(marts.time_monthly_yearly_trends(fact))
