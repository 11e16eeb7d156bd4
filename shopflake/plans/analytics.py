"""Analytical reports over the warehouse beyond the eighteen marts.

Customer behaviour (purchase summary, gaps between purchase days), rankings
(sellers overall, customers per country, products per category), calendar
views (daily revenue with gaps filled, month-on-month growth, running totals
per year), multi-level totals (rollup, cube, pivot), store shares, expired
products still sold, repeated fact lines and the flat enriched fact.

As with the marts, the fact is aggregated by the grouping ids first and only
then joined to dimensions; per-group windows only run over pre-aggregated
rows whose group size is bounded (days per customer, months per year,
stores per country and month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake.functions.money import MONEY, revenue
from shopflake.operators.lookups import attach, resolve
from shopflake.operators.ranking import global_rank_desc
from shopflake.operators.topk import top_k_per_group

YEARS = list(range(2019, 2025))


def _month_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def _category_of_products(product: DataFrame, category: DataFrame) -> DataFrame:
    """``product_id, product_category, pet_category`` (NULL where a link is missing)."""
    return attach(product.select("product_id", "category_id"), category, "category_id",
                  ["product_category", "pet_category"]).select(
        "product_id", "product_category", "pet_category")


def _country_of_customers(customer: DataFrame, country: DataFrame) -> DataFrame:
    return attach(customer.select("customer_id", "country_id"), country, "country_id",
                  ["country_name"]).select("customer_id", "country_name")


def _place_of_stores(store: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """``store_id, city_name, country_name``; a missing link makes what follows NULL."""
    with_city = attach(store.select("store_id", "city_id"), city, "city_id",
                       ["city_name", "country_id"])
    return attach(with_city, country, "country_id", ["country_name"]).select(
        "store_id", "city_name", "country_name")


# --- customers -------------------------------------------------------------------------

def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    """Per non-null customer id: first/last sale, rows, active days, spend, products."""
    out = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("sale_date").cast("bigint").alias("active_days"),
        revenue().alias("total_spent"),
        F.count_distinct("product_id").cast("bigint").alias("products"))
    return out


def customer_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive purchase days.

    Sales are first reduced to distinct (customer, day) pairs, so the window
    per customer holds at most one row per calendar day of the sales period.
    """
    days = fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "customer_id", "sale_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count("gap").cast("bigint").alias("gaps"),
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"),
        F.max("gap").cast("int").alias("max_gap_days"))
    return per.where(F.col("gaps") >= 1).select(
        "customer_id", "gaps",
        (F.datediff("last", "first").cast("double") / F.col("gaps").cast("double"))
        .alias("avg_gap_days"),
        "max_gap_days")


def top3_customers_per_country(fact: DataFrame, customer: DataFrame,
                               country: DataFrame) -> DataFrame:
    """The three biggest spenders per customer country, ties sharing a rank."""
    spend = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        revenue().alias("total_spent"))
    placed = attach(spend, _country_of_customers(customer, country), "customer_id",
                    ["country_name"])
    ranked = top_k_per_group(placed, ["country_name"], "total_spent", 3)
    return ranked.select("country_name", "customer_id", "total_spent",
                         F.col("rank").cast("int").alias("rank"))


def pet_type_revenue(fact: DataFrame, customer: DataFrame, pet_type: DataFrame) -> DataFrame:
    """Buying customers and revenue per customer pet type (NULL type included)."""
    per_customer = fact.groupBy("customer_id").agg(F.sum("total_price").alias("rev"))
    typed = attach(attach(per_customer, customer, "customer_id", ["pet_type_id"]),
                   pet_type, "pet_type_id", ["pet_type_name"])
    return typed.groupBy("pet_type_name").agg(
        F.count("customer_id").cast("bigint").alias("customers"),
        revenue("rev").alias("total_revenue"))


# --- sellers ------------------------------------------------------------------------

def seller_revenue_ranking(fact: DataFrame, seller: DataFrame, country: DataFrame) -> DataFrame:
    """Revenue, rows and global revenue rank of every seller id (NULL id one row)."""
    per_seller = fact.groupBy("seller_id").agg(
        revenue().alias("total_revenue"), F.count(F.lit(1)).cast("bigint").alias("orders_cnt"))
    named = attach(attach(per_seller, seller, "seller_id", ["first_name", "last_name",
                                                            "country_id"]),
                   country, "country_id", ["country_name"])
    ranked = global_rank_desc(named, "total_revenue", "revenue_rank")
    return ranked.select("seller_id", "first_name", "last_name", "country_name",
                         "total_revenue", "orders_cnt", "revenue_rank")


# --- products ------------------------------------------------------------------------

def sales_after_expiry(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Products sold strictly after their expiry date: rows, units and revenue.

    Sales are pre-aggregated per (product, day) before the product join.
    """
    per_day = fact.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
        F.sum("total_price").alias("r"))
    dated = per_day.join(product.select("product_id", F.col("name").alias("product_name"),
                                        "expiry_date"), "product_id", "inner")
    late = dated.where(F.col("sale_date") > F.col("expiry_date"))
    return late.groupBy("product_id", "product_name", "expiry_date").agg(
        F.sum("n").cast("bigint").alias("lines"), F.sum("q").cast("bigint").alias("units"),
        F.sum("r").cast(MONEY).alias("revenue"))


def top5_products_per_category(fact: DataFrame, product: DataFrame,
                               category: DataFrame) -> DataFrame:
    """The five best-selling products by units per category pair, ties sharing a rank."""
    units = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    paired = attach(units, _category_of_products(product, category), "product_id",
                    ["product_category", "pet_category"])
    ranked = top_k_per_group(paired, ["product_category", "pet_category"], "units", 5)
    return ranked.select("product_category", "pet_category", "product_id", "units",
                         F.col("rank").cast("int").alias("rank"))


# --- calendar views ------------------------------------------------------------------

def daily_revenue_calendar(fact: DataFrame) -> DataFrame:
    """Every day from the first to the last sale date, empty days as zero.

    The calendar is generated from the two date bounds (scalar subqueries);
    its size is the length of the sales period, not the number of sales.
    """
    dated = fact.where(F.col("sale_date").isNotNull())
    daily = dated.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("rev"))
    first = dated.select(F.min("sale_date")).scalar()
    last = dated.select(F.max("sale_date")).scalar()
    calendar = daily.sparkSession.range(1).select(
        F.explode(F.sequence(first, last)).alias("sale_date"))
    joined = calendar.join(daily, "sale_date", "left")
    return joined.select(
        "sale_date", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("total_revenue"))


def _monthly(fact: DataFrame) -> DataFrame:
    return _month_key(fact.where(F.col("sale_date").isNotNull())).groupBy("year", "month").agg(
        revenue().alias("total_revenue"))


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and change.

    The previous month is found by joining each month to the month whose
    index (year * 12 + month) is one less, so a missing month gives NULL.
    """
    monthly = _monthly(fact).withColumn("idx", F.col("year") * 12 + F.col("month"))
    prev = monthly.select((F.col("idx") + 1).alias("idx"), F.col("total_revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "idx", "left")
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast("double")
    growth = F.when(F.col("prev_revenue") != 0, change / F.col("prev_revenue").cast("double"))
    return joined.select(F.col("year").cast("int"), F.col("month").cast("int"), "total_revenue",
                         F.col("prev_revenue").cast(MONEY), growth.alias("growth"))


def revenue_running_total_by_year(fact: DataFrame) -> DataFrame:
    """Revenue per month with the running total since the start of its year."""
    monthly = _monthly(fact).withColumnRenamed("total_revenue", "month_revenue")
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(F.col("year").cast("int"), F.col("month").cast("int"), "month_revenue",
                          F.sum("month_revenue").over(w).cast(MONEY).alias("running_revenue"))


# --- multi-level totals ---------------------------------------------------------------

def _and_empty_row(rows: DataFrame) -> DataFrame:
    """``rows`` with ``real`` = 1 and one row of NULLs with 0, so even no rows have a total."""
    empty = rows.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.lit(0).alias("real"))
    return rows.withColumn("real", F.lit(1)).unionByName(empty)


def revenue_rollup_country_city(fact: DataFrame, store: DataFrame, city: DataFrame,
                                country: DataFrame) -> DataFrame:
    """Store revenue by (country, city), per country and in total, with a level label."""
    per_store = fact.groupBy("store_id").agg(F.sum("total_price").alias("rev"))
    placed = attach(per_store, _place_of_stores(store, city, country), "store_id",
                    ["city_name", "country_name"])
    rolled = _and_empty_row(placed).rollup("country_name", "city_name").agg(
        revenue("rev").alias("total_revenue"), F.grouping_id().alias("gid"),
        F.sum("real").alias("real")).where("real > 0 or gid = 3")
    level = (F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "country_name", "city_name", "total_revenue")


def revenue_cube_category_year(fact: DataFrame, product: DataFrame,
                               category: DataFrame) -> DataFrame:
    """Revenue and rows for every (category, year), all subtotals and the grand total."""
    per = fact.groupBy("product_id", F.year("sale_date").alias("year")).agg(
        F.sum("total_price").alias("rev"), F.count(F.lit(1)).alias("n"))
    labelled = attach(per, _category_of_products(product, category), "product_id",
                      ["product_category"])
    cubed = _and_empty_row(labelled).cube("product_category", "year").agg(
        revenue("rev").alias("total_revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders_cnt"),
        F.grouping("product_category").alias("gc"), F.grouping("year").alias("gy"),
        F.sum("real").alias("real")).where("real > 0 or gc + gy = 2")
    return cubed.select("product_category", F.col("year").cast("int"),
                        (F.col("gc") == 1).alias("cat_all"), (F.col("gy") == 1).alias("year_all"),
                        "total_revenue", "orders_cnt")


def category_revenue_pivot_by_year(fact: DataFrame, product: DataFrame,
                                   category: DataFrame) -> DataFrame:
    """One row per product category with its revenue per year 2019-2024 as columns."""
    per = fact.groupBy("product_id", F.year("sale_date").alias("year")).agg(
        F.sum("total_price").alias("rev"))
    labelled = attach(per, _category_of_products(product, category), "product_id",
                      ["product_category"])
    return labelled.groupBy("product_category").agg(*[
        F.sum(F.when(F.col("year") == y, F.col("rev"))).cast(MONEY).alias(f"y{y}")
        for y in YEARS])


# --- stores -----------------------------------------------------------------------------

def store_monthly_revenue_share(fact: DataFrame, store: DataFrame, city: DataFrame,
                                country: DataFrame) -> DataFrame:
    """Each store's share of its country's store revenue per calendar month."""
    per = _month_key(fact.where(F.col("sale_date").isNotNull() & F.col("store_id").isNotNull()))
    per = per.groupBy("year", "month", "store_id").agg(revenue().alias("store_revenue"))
    placed = attach(per, _place_of_stores(store, city, country), "store_id", ["country_name"])
    w = Window.partitionBy("year", "month", "country_name")
    with_total = placed.withColumn("country_revenue", F.sum("store_revenue").over(w).cast(MONEY))
    share = F.when(F.col("country_revenue") != 0,
                   F.col("store_revenue").cast("double") / F.col("country_revenue").cast("double"))
    return with_total.select(F.col("year").cast("int"), F.col("month").cast("int"),
                             "country_name", "store_id", "store_revenue", "country_revenue",
                             share.alias("share"))


# --- fact-level views ----------------------------------------------------------------

def repeated_sale_lines(fact: DataFrame) -> DataFrame:
    """Groups of fact rows equal in everything but the sale id (NULL = NULL)."""
    cols = ["sale_date", "customer_id", "seller_id", "supplier_id", "store_id", "product_id",
            "quantity", "total_price"]
    groups = fact.groupBy(*cols).agg(F.min("sale_id").alias("first_sale_id"),
                                     F.count(F.lit(1)).cast("bigint").alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "first_sale_id", "copies", "sale_date", "customer_id", "product_id", "quantity",
        "total_price")


def sales_enriched_wide(fact: DataFrame, product: DataFrame, category: DataFrame,
                        customer: DataFrame, country: DataFrame, store: DataFrame,
                        city: DataFrame, supplier: DataFrame) -> DataFrame:
    """One flat row per sale with every dimension attribute resolved.

    Each dimension is first joined with its own lookups (small to small);
    the fact then meets four ready dimensions. NULL ids are salted by the
    sale id so they spread over reducers when a join is not broadcast.
    """
    prod = attach(product.select("product_id", F.col("name").alias("product_name"),
                                 F.col("price").alias("product_price"),
                                 F.col("rating").alias("product_rating"), "category_id"),
                  category, "category_id", ["product_category", "pet_category"])
    cust = attach(customer.select("customer_id", "first_name", "last_name", "country_id"),
                  country, "country_id", ["country_name"]).withColumnRenamed(
        "country_name", "customer_country")

    def site(df: DataFrame, key: str, prefix: str) -> DataFrame:
        with_city = attach(df.select(key, F.col("name").alias(f"{prefix}_name"), "city_id"),
                           city, "city_id", ["city_name", "country_id"])
        with_country = attach(with_city, country, "country_id", ["country_name"])
        return with_country.select(key, f"{prefix}_name",
                                   F.col("city_name").alias(f"{prefix}_city"),
                                   F.col("country_name").alias(f"{prefix}_country"))

    salt = F.col("sale_id")
    out = fact
    out = resolve(out, prod, [("product_id", "product_id")],
                  ["product_name", "product_price", "product_rating", "product_category",
                   "pet_category"], salt_from=salt)
    out = resolve(out, cust, [("customer_id", "customer_id")],
                  ["first_name", "last_name", "customer_country"], salt_from=salt)
    out = resolve(out, site(store, "store_id", "store"), [("store_id", "store_id")],
                  ["store_name", "store_city", "store_country"], salt_from=salt)
    out = resolve(out, site(supplier, "supplier_id", "supplier"), [("supplier_id", "supplier_id")],
                  ["supplier_name", "supplier_city", "supplier_country"], salt_from=salt)
    return out.select(
        "sale_id", "sale_date", "quantity", "total_price", "product_id", "product_name",
        "product_price", "product_rating", "product_category", "pet_category", "customer_id",
        "first_name", "last_name", "customer_country", "store_id", "store_name", "store_city",
        "store_country", "supplier_id", "supplier_name", "supplier_city", "supplier_country")


# --- added reports ------------------------------------------------------------------------

def seller_monthly_revenue(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Revenue and sale rows per seller and calendar month, for commission reports.

    Rows with a NULL date are left out; a NULL seller id is its own group.
    The fact is aggregated per (seller, month) before the seller names join.
    """
    per = _month_key(fact.where(F.col("sale_date").isNotNull())).groupBy(
        "seller_id", "year", "month").agg(
        revenue().alias("total_revenue"), F.count(F.lit(1)).cast("bigint").alias("orders_cnt"))
    named = attach(per, seller, "seller_id", ["first_name", "last_name"])
    return named.select("seller_id", "first_name", "last_name", F.col("year").cast("int"),
                        F.col("month").cast("int"), "total_revenue", "orders_cnt")


def store_weekday_revenue(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue and sale rows per store and day of week (1 = Sunday .. 7 = Saturday).

    Rows with a NULL date are left out; a NULL store id is its own group.
    """
    per = fact.where(F.col("sale_date").isNotNull()).groupBy(
        "store_id", F.dayofweek("sale_date").cast("int").alias("weekday")).agg(
        revenue().alias("total_revenue"), F.count(F.lit(1)).cast("bigint").alias("orders_cnt"))
    named = attach(per, store, "store_id", ["name"]).withColumnRenamed("name", "store_name")
    return named.select("store_id", "store_name", "weekday", "total_revenue", "orders_cnt")


def customer_repeat_rate_by_month(fact: DataFrame) -> DataFrame:
    """Per calendar month: buying customers and how many had bought in an earlier month.

    Sales are reduced to distinct (customer, month) pairs; each customer's
    first month is their minimum month, joined back on the customer id.
    Rows with a NULL date or customer are left out.
    """
    pairs = fact.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("idx")
    ).distinct()
    first = pairs.groupBy("customer_id").agg(F.min("idx").alias("first_idx"))
    per = pairs.join(first, "customer_id").groupBy("idx").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("first_idx") < F.col("idx"), F.lit(1))).cast("bigint")
        .alias("returning"))
    rate = F.col("returning").cast("double") / F.col("customers").cast("double")
    return per.select((F.floor(F.col("idx") / 12)).cast("int").alias("year"),
                      (F.col("idx") % 12 + 1).cast("int").alias("month"),
                      "customers", "returning", rate.alias("repeat_rate"))


def supplier_product_mix(fact: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct products sold and revenue per supplier and product category pair.

    Built from (supplier, product) aggregates, so the product join sees one
    row per pair. NULL supplier ids and unresolved categories are groups.
    """
    pairs = fact.groupBy("supplier_id", "product_id").agg(F.sum("total_price").alias("rev"))
    labelled = attach(pairs, _category_of_products(product, category), "product_id",
                      ["product_category", "pet_category"])
    return labelled.groupBy("supplier_id", "product_category", "pet_category").agg(
        F.count("product_id").cast("bigint").alias("products"),
        revenue("rev").alias("total_revenue"))
