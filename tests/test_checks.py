"""Integrity checks find planted faults and nothing on clean tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.checks import (duplicate_keys, null_counts, orphan_references,
                                        type_violations)
from shopflake.sources.tables import read_table


def test_type_violations_find_long_strings(spark, sf001):
    raw = read_table(spark, sf001, "mock_data")
    assert type_violations(raw, schemas.RAW_COLUMNS, "mock_data").count() == 0
    # made-up faulty row: a postal code over its 20-character limit
    bad = raw.limit(1).withColumn("customer_postal_code", F.lit("x" * 21))
    found = type_violations(bad, schemas.RAW_COLUMNS, "mock_data").collect()
    assert [(r.column_name, r.reason, r.rows) for r in found] == [
        ("customer_postal_code", "too_long", 1)]


def test_type_violations_find_decimal_overflow(spark):
    df = spark.createDataFrame([(Decimal("12.50"),), (Decimal("123.45"),)],
                               "product_rating decimal(10,2)")
    found = type_violations(df, [("product_rating", "decimal(3,2)", None)], "t").collect()
    assert [(r.reason, r.rows) for r in found] == [("overflow", 2)]


def test_planted_key_null_and_reference_faults(spark, sf001):
    country = read_table(spark, sf001, "dim_country")
    city = read_table(spark, sf001, "dim_city")
    assert duplicate_keys(country, ["country_id"], "dim_country").count() == 0
    doubled = country.unionByName(country.limit(2))
    assert duplicate_keys(doubled, ["country_id"], "dim_country").count() == 2
    with_null = country.unionByName(country.limit(1).withColumn("country_name", F.lit(None)))
    rows = null_counts(with_null, ["country_id", "country_name"], "dim_country").collect()
    assert [(r.column_name, r.rows) for r in rows] == [("country_name", 1)]
    orphan = city.limit(1).withColumn("country_id", F.lit(10 ** 9))
    found = orphan_references(city.unionByName(orphan), "country_id", country, "country_id",
                              "dim_city").collect()
    assert [(r.missing_id, r.rows) for r in found] == [(10 ** 9, 1)]
