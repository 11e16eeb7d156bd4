"""Data-quality reports on the raw sale lines.

They show why normalisation needs its rules: lines repeat, entity attributes
disagree between lines of one id (so the survivor choice matters), natural
keys have missing parts, category pairs are half empty, and totals are not
price times quantity (so revenue must come from totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflake import schemas


def raw_duplicate_line_counts(raw: DataFrame) -> DataFrame:
    """Lines, distinct lines (all 50 columns equal, NULL = NULL) and repeats.

    Grouping on all columns combines exact copies map-side; the second
    aggregate is global and tiny.
    """
    groups = raw.groupBy(*schemas.RAW_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("n"))
    out = groups.agg(F.sum("n").cast("bigint").alias("lines"),
                     F.count(F.lit(1)).cast("bigint").alias("distinct_lines"))
    return out.select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      "distinct_lines",
                      (F.coalesce("lines", F.lit(0)) - F.col("distinct_lines"))
                      .cast("bigint").alias("repeated_lines"))


def customer_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Customer ids whose lines disagree on email, first or last name, or country."""
    per_id = raw.where(F.col("sale_customer_id").isNotNull()).groupBy("sale_customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_email").alias("emails"),
        F.count_distinct("customer_first_name").alias("first_names"),
        F.count_distinct("customer_last_name").alias("last_names"),
        F.count_distinct("customer_country").alias("countries"))
    conflict = ((F.col("emails") > 1) | (F.col("first_names") > 1) | (F.col("last_names") > 1)
                | (F.col("countries") > 1))
    return per_id.where(conflict).select(
        "sale_customer_id", *[F.col(c).cast("bigint") for c in
                              ("lines", "emails", "first_names", "last_names", "countries")])


def product_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Product ids whose lines disagree on name, price or category pair."""
    pair = F.when(F.col("product_category").isNotNull() | F.col("pet_category").isNotNull(),
                  F.struct("product_category", "pet_category"))
    per_id = raw.where(F.col("sale_product_id").isNotNull()).groupBy("sale_product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_name").alias("names"),
        F.count_distinct("product_price").alias("prices"),
        F.count_distinct(pair).alias("category_pairs"))
    conflict = (F.col("names") > 1) | (F.col("prices") > 1) | (F.col("category_pairs") > 1)
    return per_id.where(conflict).select(
        "sale_product_id", *[F.col(c).cast("bigint") for c in
                             ("lines", "names", "prices", "category_pairs")])


def unresolved_store_supplier_lines(raw: DataFrame) -> DataFrame:
    """Lines and revenue whose store or supplier key has a missing part (two rows)."""
    def incomplete(prefix: str):
        return (F.col(f"{prefix}_name").isNull() | F.col(f"{prefix}_city").isNull()
                | F.col(f"{prefix}_country").isNull())

    sums = raw.agg(*[
        agg for prefix in ("store", "supplier") for agg in (
            F.count(F.when(incomplete(prefix), F.lit(1))).alias(f"{prefix}_lines"),
            F.sum(F.when(incomplete(prefix), F.col("sale_total_price")))
             .cast("decimal(20,2)").alias(f"{prefix}_revenue"))
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("entity"), F.col(f"{p}_lines").cast("bigint").alias("lines"),
                 F.col(f"{p}_revenue").alias("revenue"))
        for p in ("store", "supplier")]))
    return sums.select(rows.alias("r")).select("r.entity", "r.lines", "r.revenue")


def category_pairs_never_matched(raw: DataFrame) -> DataFrame:
    """Category pairs with exactly one side NULL, and how many lines carry them."""
    half = F.col("product_category").isNull() != F.col("pet_category").isNull()
    return raw.where(half).groupBy("product_category", "pet_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def raw_price_total_mismatch(raw: DataFrame) -> DataFrame:
    """Products whose line totals differ from price x quantity, exactly compared."""
    checked = raw.where(F.col("sale_product_id").isNotNull() & F.col("product_price").isNotNull()
                        & F.col("sale_quantity").isNotNull()
                        & F.col("sale_total_price").isNotNull())
    diff = F.abs(F.col("sale_total_price") - F.col("product_price") * F.col("sale_quantity"))
    per_id = checked.withColumn("diff", diff).groupBy("sale_product_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("diff") != 0, F.lit(1))).alias("mismatched"),
        F.max(F.when(F.col("diff") != 0, F.col("diff"))).alias("max_abs_diff"))
    return per_id.where(F.col("mismatched") > 0).select(
        "sale_product_id", F.col("checked").cast("bigint"), F.col("mismatched").cast("bigint"),
        F.col("max_abs_diff").cast("decimal(20,2)"))
