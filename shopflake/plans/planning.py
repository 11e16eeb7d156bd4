"""Reports for planning: late data, product classes, cohorts, price changes and unit forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake.functions.money import revenue
from shopflake.operators.running import running

#: Months of past sales behind a forecast, and the year that is forecast.
HISTORY_MONTHS = 12
FORECAST_YEAR = 2024


def late_sale_lines(fact: DataFrame) -> DataFrame:
    """Sale lines dated before a line that was loaded earlier, with the days they are late.

    The greatest number of days is how long a stream has to wait to lose no line.
    """
    dates = fact.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.max("sale_date").alias("latest"))
    seen = running(dates, [F.col("sale_id")], {"latest_before": ("max", "latest")})
    late = fact.select("sale_id", "sale_date").join(seen.drop("latest"), "sale_id").where(
        F.col("sale_date") < F.col("latest_before"))
    return late.select("sale_id", "sale_date", "latest_before",
                       F.date_diff("latest_before", "sale_date").alias("days_late"))


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Products by revenue: A up to the first 80 % of all of it, B up to 95 %, C the rest."""
    products = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        revenue().alias("total_revenue"))
    earning = products.where("total_revenue > 0").withColumn("one", F.lit(1).cast("long"))
    total = earning.agg(F.sum("total_revenue").alias("all_revenue"))
    ranked = running(earning, [F.col("total_revenue").desc(), F.col("product_id")],
                     {"above": ("sum", "one"), "revenue_above": ("sum", "total_revenue")})
    above = F.coalesce("revenue_above", F.lit(0).cast("decimal(30,2)"))
    share = F.col("all_revenue").cast("decimal(30,2)")
    classed = ranked.join(F.broadcast(total)).select(
        "product_id", "total_revenue",
        (F.coalesce("above", F.lit(0)) + 1).cast("long").alias("revenue_rank"),
        F.when(above * 100 < share * 80, "A").when(above * 100 < share * 95, "B").otherwise("C")
        .alias("abc_class"))
    others = products.where("total_revenue is null or total_revenue <= 0").select(
        "product_id", "total_revenue", F.lit(None).cast("long"), F.lit("C"))
    return classed.union(others)


def supplier_price_drift(fact: DataFrame) -> DataFrame:
    """What was paid per unit of each supplier's products in each quarter, and the quarter before it.

    That is the latest earlier quarter in which the pair was sold; a ``price_ratio`` of 1.05 means 5 % dearer.
    """
    sold = fact.where("supplier_id is not null and product_id is not null and sale_date is not null "
                      "and total_price is not null and quantity > 0")
    quarters = sold.groupBy("supplier_id", "product_id", F.trunc("sale_date", "quarter").alias("quarter")).agg(
        F.sum("quantity").cast("bigint").alias("units"), revenue().cast("double").alias("paid"))
    before = Window.partitionBy("supplier_id", "product_id").orderBy("quarter")
    priced = quarters.withColumn("mean_price", F.col("paid") / F.col("units")).drop("paid")
    return priced.withColumn("prev_quarter", F.lag("quarter").over(before)).withColumn(
        "prev_price", F.lag("mean_price").over(before)).withColumn(
        "price_ratio", F.try_divide("mean_price", "prev_price"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month in which customers first bought: how many still buy, and for how much."""
    monthly = fact.where("customer_id is not null and sale_date is not null").groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("month")).agg(revenue().alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), revenue("spent").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def forecast_product_units(fact: DataFrame) -> DataFrame:
    """Expected and real units per product and month of ``FORECAST_YEAR``.

    The forecast is the mean of the product's units over the last ``HISTORY_MONTHS`` months, or
    over those since its first sale if they are fewer. Months without a sale count as 0.
    """
    sold = fact.where("product_id is not null and sale_date is not null").groupBy(
        "product_id", F.trunc("sale_date", "month").alias("sold_in")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("sold"))
    target = F.explode(F.sequence(F.lit(0), F.lit(HISTORY_MONTHS)))
    spread = sold.select("*", target.alias("ahead")).withColumn(
        "month", F.add_months("sold_in", F.col("ahead")))
    known = spread.groupBy("product_id", "month").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("sold"))).alias("units"),
        F.sum(F.when(F.col("ahead") > 0, F.col("sold"))).alias("past"))
    year = F.sequence(F.to_date(F.lit(f"{FORECAST_YEAR}-01-01")),
                      F.to_date(F.lit(f"{FORECAST_YEAR}-12-01")), F.expr("interval 1 month"))
    rows = sold.groupBy("product_id").agg(F.min("sold_in").alias("first")).select(
        "*", F.explode(year).alias("month")).where("month > first")
    months = F.least(F.months_between("month", "first"), F.lit(HISTORY_MONTHS))
    return rows.join(known, ["product_id", "month"], "left").select(
        "product_id", "month", F.coalesce("units", F.lit(0).cast("long")).alias("units"),
        F.greatest(F.coalesce(F.col("past") / months, F.lit(0.0)), F.lit(0.0)).alias("forecast"))
