from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflake import jobs, schemas
from shopflake.operators.running import running
from shopflake.plans import pipeline
from shopflake.sources.tables import read_table


def test_running_values_match_a_plain_loop(spark):
    rows = [(k * 7919 % 1000, None if k % 10 == 0 else k % 13) for k in range(1000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    got = running(df, [F.col("id")], {"s": ("sum", "v"), "m": ("max", "v")}).collect()
    total = most = None
    for r in sorted(got):
        assert (r.s, r.m) == (total, most)
        if r.v is not None:
            total, most = (total or 0) + r.v, max(most or 0, r.v)


def test_forecasts_beat_the_month_before_and_ignore_the_future(spark, sf001):
    fact = read_table(spark, sf001, "sales_fact")
    found = {(r.product_id, r.month): r for r in jobs.forecast_product_units(spark, sf001).collect()}
    units = {(r.product_id, r.m): r.u or 0 for r in fact.groupBy(
        "product_id", F.trunc("sale_date", "month").alias("m")).agg(F.sum("quantity").alias("u"))
        .collect()}
    error = naive = 0
    for (product, month), r in found.items():
        before = month.replace(month=month.month - 1) if month.month > 1 else month.replace(
            year=month.year - 1, month=12)
        assert r.units == units.get((product, month), 0) and r.forecast >= 0
        error += (r.forecast - r.units) ** 2
        naive += (units.get((product, before), 0) - r.units) ** 2
    assert error <= 0.75 * naive


def test_lines_that_do_not_fit_are_named_and_not_normalised(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "partner_sale_lines")
    found = jobs.typed_table_schema_violations(spark, sf001).collect()
    limits = {name: (typ, limit) for name, typ, limit in schemas.RAW_COLUMNS}
    most = {"int": 2**31 - 1, "decimal(3,2)": Decimal("9.99"), "decimal(10,2)": Decimal("99999999.99")}
    expected = set()
    for r in lines.collect():
        for name, (typ, limit) in limits.items():
            value = r[name]
            if value is not None and (len(value) > limit if limit and typ == "string"
                                      else typ in most and abs(value) > most[typ]):
                expected.add((r.line_id, name, "too_long" if typ == "string" else "overflow"))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    run = pipeline.Run.start(spark, scratch_dir, {"of": "partner"})
    with pytest.raises(pipeline.IntegrityError):
        pipeline.stage_typed_lines(lines, "line_id", run)
    good = lines.join(spark.createDataFrame(found).select("line_id"), "line_id", "left_anti")
    assert pipeline.stage_typed_lines(good, "line_id", run).schema == schemas.RAW_SCHEMA
