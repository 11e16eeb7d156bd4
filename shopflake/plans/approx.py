"""Approximate reports for very large fact tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
percentiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
merged map-side: every task ships one fixed-size sketch per group instead of
the distinct values, so the shuffle does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflake.operators.lookups import resolve

# Relative standard deviation of the distinct-count sketches: about 1%, so an
# estimate is rarely off by more than a few percent.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def approx_customers_by_country(fact: DataFrame, customer: DataFrame,
                                country: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country (NULL included).

    Sale rows are reduced to the distinct customers before these are labelled
    with their country; the distinct count is then a sketch per country.
    """
    places = resolve(customer.select("customer_id", "country_id"), country,
                     [("country_id", "country_id")], ["country_name"])
    labelled = resolve(fact.select("customer_id").distinct(),
                       places.select("customer_id", "country_name"),
                       [("customer_id", "customer_id")], ["country_name"])
    return labelled.groupBy("country_name").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers_cnt"))


def approx_active_customers_by_month(fact: DataFrame) -> DataFrame:
    """Per calendar month: exact sale rows and estimated distinct customers."""
    dated = fact.where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.year("sale_date").cast("int").alias("year"),
                         F.month("sale_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers"))


def approx_sale_total_percentiles_by_month(fact: DataFrame) -> DataFrame:
    """Per calendar month: estimated median and 90th percentile of sale totals."""
    rows = fact.where(F.col("sale_date").isNotNull() & F.col("total_price").isNotNull())
    per = rows.groupBy(F.year("sale_date").cast("int").alias("year"),
                       F.month("sale_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("total_price", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q"))
    return per.select("year", "month", "lines",
                      F.col("q")[0].cast("decimal(10,2)").alias("median_total"),
                      F.col("q")[1].cast("decimal(10,2)").alias("p90_total"))
