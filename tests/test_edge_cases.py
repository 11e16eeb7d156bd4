"""Inputs that once gave wrong or missing rows: folders, restarts, constants, no rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shopflake import jobs, schemas
from shopflake.functions.stats import safe_corr
from shopflake.plans import analytics
from shopflake.sources import csv_text, storage
from shopflake.sources.tables import read_tables


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The sample tables, written by Spark as folders of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("sales_fact", "raw_csv_lines", "mock_data"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [jobs.stream_monthly_revenue, jobs.stream_daily_store_revenue,
                                 jobs.stream_csv_files_to_raw])
def test_streams_read_tables_stored_as_folders(spark, sf0001, folders, job):
    def rows(folder):
        return sorted(map(str, job(spark, folder).collect()))

    assert rows(folders) == rows(sf0001) != []


def test_a_left_behind_side_file_blocks_no_writer(spark, scratch_dir):
    path = os.path.join(scratch_dir, "marker")
    with open(f"{path}.inprogress", "w", encoding="utf-8") as f:
        f.write("half")
    storage.create_text(spark, path, "whole")
    assert storage.read_text(spark, path) == "whole"
    with pytest.raises(FileExistsError):
        storage.create_text(spark, path, "again")


@pytest.mark.parametrize(("value", "parts"), [(4.7, 7), (3.3, 5)])
def test_a_constant_column_has_no_correlation(spark, value, parts):
    points = spark.range(1000).select(F.lit(value).alias("x"), F.rand(1).alias("y"))
    got = points.repartition(parts).agg(safe_corr(F.col("x"), F.col("y")), safe_corr(
        F.col("y"), F.col("y"))).first()
    assert got[0] is None and abs(got[1] - 1) < 1e-9


def test_no_sales_still_have_a_total(spark, sf0001):
    t = read_tables(spark, sf0001, schemas.SNOWFLAKE_ORDER)
    none = t["sales_fact"].limit(0)
    rolled = analytics.revenue_rollup_country_city(
        none, t["dim_store"], t["dim_city"], t["dim_country"]).collect()
    assert [tuple(r) for r in rolled] == [("total", None, None, None)]
    cubed = analytics.revenue_cube_category_year(none, t["dim_product"], t["dim_category"]).collect()
    assert [tuple(r) for r in cubed] == [(None, None, True, True, None, 0)]


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch_dir):
    header, record = ",".join(schemas.RAW_COLUMN_NAMES), "1" + "," * (len(schemas.RAW_COLUMN_NAMES) - 1)
    for k in range(2):
        os.makedirs(f"{scratch_dir}/{k}")
        with open(f"{scratch_dir}/{k}/export.csv", "w", encoding="utf-8") as f:
            f.write(f"{header}\n" + f"{record}\n" * 5)
    lines = csv_text.read_text_lines(spark, [f"{scratch_dir}/0", f"{scratch_dir}/1"])
    assert csv_text.load_raw_lines(lines).count() == 10


def test_text_behind_a_closing_quote_is_kept(spark):
    fields = [""] * len(schemas.RAW_COLUMN_NAMES)
    fields[:3] = ["1", '"a ""b"" c"def', '"x"']
    lines = spark.createDataFrame(
        [("f", 1, ",".join(schemas.RAW_COLUMN_NAMES)), ("f", 2, ",".join(fields))],
        "file_name string, line_no bigint, line string")
    row = csv_text.load_raw_lines(lines).first()
    assert row[1:3] == ('a "b" cdef', "x")


def test_previews_number_each_mart_and_show_all_extreme_ratings(spark, sf0001):
    shown = {}
    for r in jobs.mart_inspection_previews(spark, sf0001).collect():
        shown.setdefault(r.mart, []).append(r)
    for name, rows in shown.items():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)), name
    ratings = [json.loads(r.row)["rating"] for r in shown["quality_extreme_ratings"]]
    whole = jobs.quality_extreme_ratings(spark, sf0001)
    assert len(ratings) == whole.count() and len(set(ratings)) <= 2
