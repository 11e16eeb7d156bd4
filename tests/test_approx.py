"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflake import jobs
from shopflake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_by_country_within_ten_percent(spark, folder):
    path = data_dir(folder)
    approx = {r.country_name: r.customers_cnt
              for r in jobs.approx_customers_by_country(spark, path).collect()}
    exact = {r.country_name: r.customers_cnt
             for r in jobs.customer_distribution_by_country(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v, (k, approx[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers_by_month_within_ten_percent(spark, folder):
    path = data_dir(folder)
    fact = read_table(spark, path, "sales_fact").where(F.col("sale_date").isNotNull())
    exact = {(r.y, r.m): (r.lines, r.customers) for r in fact.groupBy(
        F.year("sale_date").alias("y"), F.month("sale_date").alias("m")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_id").alias("customers"))
        .collect()}
    got = {(r.year, r.month): (r.lines, r.customers)
           for r in jobs.approx_active_customers_by_month(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, customers) in exact.items():
        assert got[k][0] == lines
        assert abs(got[k][1] - customers) <= 0.1 * customers, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, folder):
    path = data_dir(folder)
    fact = read_table(spark, path, "sales_fact").where(
        F.col("sale_date").isNotNull() & F.col("total_price").isNotNull())
    totals = {}
    for r in fact.select(F.year("sale_date").alias("y"), F.month("sale_date").alias("m"),
                         "total_price").collect():
        totals.setdefault((r.y, r.m), []).append(r.total_price)
    got = {(r.year, r.month): r for r in
           jobs.approx_sale_total_percentiles_by_month(spark, path).collect()}
    assert got.keys() == totals.keys()
    for key, values in totals.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.lines == n
        slack = math.ceil(0.01 * n)
        for p, value in ((0.5, row.median_total), (0.9, row.p90_total)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(i - target) for i in positions) <= slack, (key, p)
