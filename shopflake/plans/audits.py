"""Warehouse audits: row counts, key, NULL and reference violations, reconciliation.

These are the checks the pipeline runs before publishing, exposed as
queries so they can also be run on any stored warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.checks import duplicate_keys, null_counts, orphan_references
from shopflake.plans import marts


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every given table, repeated rows included.

    The counts of all tables are unioned into one plan, so they run as one job.
    """
    return _union([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
          .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def snowflake_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, for every primary key and unique rule."""
    frames = []
    for name in schemas.SNOWFLAKE_ORDER:
        rules = [[schemas.primary_key(name)]] + schemas.UNIQUE_RULES.get(name, [])
        frames += [duplicate_keys(tables[name], cols, name) for cols in rules]
    return _union(frames)


def snowflake_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in primary keys and the country, city and pet type names."""
    return _union([
        null_counts(tables[name], [schemas.primary_key(name)] + schemas.NOT_NULL_RULES.get(name, []),
                    name)
        for name in schemas.SNOWFLAKE_ORDER
    ])


def snowflake_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference values pointing to no row of the referenced table (NULL passes)."""
    return _union([
        orphan_references(tables[child], column, tables[parent], schemas.primary_key(parent), child)
        for child, column, parent in schemas.REFERENCES
    ])


REVENUE_BREAKDOWNS = ["product_revenue_by_category", "time_monthly_yearly_trends",
                      "time_revenue_by_year", "store_sales_by_city_country",
                      "supplier_sales_by_country"]


def mart_revenue_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Each revenue breakdown mart's total against the fact's total revenue.

    The fact total is a scalar subquery evaluated once and compared with each
    mart's sum; ``matches`` treats two NULLs as equal.
    """
    fact_total = tables["sales_fact"].select(
        F.sum("total_price").cast("decimal(20,2)")).scalar()
    sums = _union([
        marts.compute_mart(name, tables).agg(
            F.sum("total_revenue").cast("decimal(20,2)").alias("mart_revenue"))
        .select(F.lit(name).alias("mart"), "mart_revenue")
        for name in REVENUE_BREAKDOWNS
    ])
    return sums.select("mart", "mart_revenue", fact_total.alias("fact_revenue")).withColumn(
        "matches", F.col("mart_revenue").eqNullSafe(F.col("fact_revenue")))
