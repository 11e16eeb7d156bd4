"""Write pipelines: published runs, integrity checks, resuming after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflake import schemas
from shopflake.plans import pipeline
from shopflake.session import table_path
from shopflake.sources.tables import read_table


class Stop(Exception):
    """Stands in for a job killed part-way."""


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_normalize_publishes_checked_tables(spark, folder, scratch_dir):
    counts = _counts(pipeline.normalize_to_snowflake(
        spark, table_path(folder, "mock_data"), scratch_dir))
    assert list(counts) == schemas.SNOWFLAKE_ORDER
    assert counts["sales_fact"] == read_table(spark, folder, "mock_data").count()
    run = pipeline.current_run(spark, scratch_dir)
    assert {t: run.read(t).count() for t in schemas.SNOWFLAKE_ORDER} == counts


def test_resume_after_stop_equals_a_clean_run(spark, folder, scratch_dir):
    raw_path = table_path(folder, "mock_data")
    clean = _counts(pipeline.normalize_to_snowflake(spark, raw_path, scratch_dir + "/clean"))

    def stop_after_store(table):
        if table == "dim_store":
            raise Stop(table)

    root = scratch_dir + "/stopped"
    with pytest.raises(Stop):
        pipeline.normalize_to_snowflake(spark, raw_path, root, on_table_written=stop_after_store)
    with pytest.raises(FileNotFoundError):
        pipeline.current_run(spark, root)
    written = []
    resumed = _counts(pipeline.normalize_to_snowflake(spark, raw_path, root,
                                                      on_table_written=written.append))
    assert resumed == clean
    # tables finished before the stop are reused; only the rest is written again
    assert "sales_fact" in written and set(written) <= {"dim_supplier", "sales_fact"}
    run = pipeline.current_run(spark, root)
    fact = run.read("sales_fact")
    # every referenced store and supplier exists in the finishing run
    for col, table in (("store_id", "dim_store"), ("supplier_id", "dim_supplier")):
        dim = run.read(table)
        assert fact.where(F.col(col).isNotNull()).join(
            dim, col, "left_anti").count() == 0


def test_publish_marts_writes_sorted_declared_marts(spark, folder, scratch_dir):
    from shopflake.sources.tables import read_snowflake
    counts = _counts(pipeline.publish_report_marts(spark, read_snowflake(spark, folder),
                                                   scratch_dir))
    assert list(counts) == [f"report_{m}" for m in schemas.MARTS]
    assert counts["report_quality_rating_sales_corr"] == 1
    assert counts["report_product_top10_sold"] <= 10
    run = pipeline.current_run(spark, scratch_dir)
    stored = run.read("report_time_monthly_yearly_trends")
    assert [f.name for f in stored.schema.fields] == schemas.MARTS[
        "time_monthly_yearly_trends"][0]


def test_end_to_end_counts(spark, folder, scratch_dir):
    lines = read_table(spark, folder, "raw_csv_lines")
    counts = _counts(pipeline.warehouse_end_to_end(spark, lines, scratch_dir))
    assert len(counts) == 29
    assert counts["mock_data"] == counts["sales_fact"]


def test_integrity_failure_blocks_publishing(spark, folder, scratch_dir):
    tables = {t: read_table(spark, folder, t) for t in schemas.SNOWFLAKE_ORDER}
    broken = dict(tables)
    broken["dim_country"] = tables["dim_country"].unionByName(tables["dim_country"].limit(30))
    run = pipeline.Run.start(spark, scratch_dir, {"of": "broken"})
    for _ in range(2):  # a resumed run checks again
        with pytest.raises(pipeline.IntegrityError, match="listed in ") as error:
            pipeline.check_snowflake(broken, run)
        listed = spark.read.parquet(str(error.value).rpartition("listed in ")[2])
        assert listed.where("problem like 'duplicate dim_country%'").count() >= 30


def test_second_end_to_end_run_yields_the_same_tables(spark, folder, scratch_dir):
    lines = read_table(spark, folder, "raw_csv_lines")
    pipeline.warehouse_end_to_end(spark, lines, scratch_dir + "/first").collect()
    pipeline.warehouse_end_to_end(spark, lines, scratch_dir + "/second").collect()
    first = pipeline.current_run(spark, scratch_dir + "/first")
    second = pipeline.current_run(spark, scratch_dir + "/second")
    for table in ["mock_data", *schemas.SNOWFLAKE_ORDER, "report_store_top5_revenue"]:
        a = sorted(str(tuple(r)) for r in first.read(table).collect())
        b = sorted(str(tuple(r)) for r in second.read(table).collect())
        assert a == b, table
