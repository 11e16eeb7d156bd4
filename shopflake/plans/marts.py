"""The eighteen report marts and the enriched inputs they share.

Every mart starts from ``sales_fact``, so only entities with sales appear,
and a NULL or unknown id forms its own (NULL-attribute) group. Attributes
always come from the dimensions, never from raw lines.

Plan shape: the fact is first aggregated by the entity id (partial
aggregation runs map-side, so a house account holding a large share of all
lines costs one row per task), and only the per-entity result is joined to
the dimensions. Dimension keys are unique, so aggregating before joining
gives the same result as joining first. Top-k marts cut to k rows before the
join, so the join touches k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.functions.money import ratio_half_up, revenue
from shopflake.functions.stats import safe_corr
from shopflake.operators.lookups import attach, attach_to_few
from shopflake.operators.topk import top_k
from shopflake.operators.keys import materialise, number_rows
from shopflake.plans.rollups import Rollups


def conform(df: DataFrame, mart: str) -> DataFrame:
    """Cast a mart to its declared column types, in declared column order."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.mart_schema(mart).fields])


# --- shared per-entity inputs --------------------------------------------------------
#
# Each mart takes the fact either as a DataFrame or as :class:`Rollups`; it
# only reads the per-grain aggregate it needs, so a publishing job can hand
# every mart the same rollups computed in one pass over the fact.

def product_quality_base(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Per sold product (NULL id one row): name, rating, reviews, units, revenue."""
    per_product = Rollups.of(fact).product
    out = attach(per_product, product, "product_id", ["name", "rating", "reviews"])
    return out.select("product_id", F.col("name").alias("product_name"), "rating", "reviews",
                      F.col("qty").alias("total_quantity_sold"),
                      F.col("rev").alias("total_revenue"))


def _sold_products(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Distinct sold product ids with name, rating (double) and reviews."""
    ids = Rollups.of(fact).product.select("product_id")
    out = attach(ids, product, "product_id", ["name", "rating", "reviews"])
    return out.select("product_id", F.col("name").alias("product_name"),
                      F.col("rating").cast("double").alias("rating"), "reviews")


def _city_country(store_or_supplier: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """``(id, city_name, country_name)`` of stores or suppliers via their city."""
    key = store_or_supplier.columns[0]
    with_city = attach(store_or_supplier.select(key, "city_id"), city, "city_id",
                       ["city_name", "country_id"])
    with_country = attach(with_city, country, "country_id", ["country_name"])
    return with_country.select(key, "city_name", "country_name")


# --- product marts ------------------------------------------------------------------

def product_top10_sold(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Ten products with the most units sold (ties by id), with revenue."""
    per_product = Rollups.of(fact).product.select(
        "product_id", F.col("qty").alias("total_quantity"), F.col("rev").alias("total_revenue"))
    best = top_k(per_product, "total_quantity", 10, ["product_id"])
    out = attach_to_few(best, product, "product_id", ["name"]).withColumnRenamed(
        "name", "product_name")
    return conform(out, "product_top10_sold")


def product_revenue_by_category(fact: DataFrame | Rollups, product: DataFrame,
                                category: DataFrame) -> DataFrame:
    """Revenue per (product category, pet category) of the sold product."""
    per_product = Rollups.of(fact).product.select("product_id", "rev")
    with_cat = attach(per_product, product, "product_id", ["category_id"])
    with_pair = attach(with_cat, category, "category_id", ["product_category", "pet_category"])
    out = with_pair.groupBy("product_category", "pet_category").agg(
        revenue("rev").alias("total_revenue"))
    return conform(out, "product_revenue_by_category")


def product_rating_reviews(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Every sold product with its rating (as a double) and review count.

    The rating is constant per product, so its mean over sale rows is the
    dimension value itself; taking it directly avoids floating-point drift.
    """
    sold = _sold_products(fact, product)
    out = sold.select("product_id", "product_name", F.col("rating").alias("avg_rating"),
                      F.col("reviews").alias("reviews_count"))
    return conform(out, "product_rating_reviews")


# --- customer marts ----------------------------------------------------------------

def customer_top10_total_spent(fact: DataFrame | Rollups, customer: DataFrame) -> DataFrame:
    per_customer = Rollups.of(fact).customer.select("customer_id",
                                                    F.col("rev").alias("total_spent"))
    best = top_k(per_customer, "total_spent", 10, ["customer_id"])
    out = attach_to_few(best, customer, "customer_id", ["first_name", "last_name"])
    return conform(out, "customer_top10_total_spent")


def customer_distribution_by_country(fact: DataFrame | Rollups, customer: DataFrame,
                                     country: DataFrame) -> DataFrame:
    """Distinct buying customers per customer country (NULL country included).

    The customer rollup holds each buying customer once, so the join and the
    final count see one row per customer instead of one per sale.
    """
    buyers = Rollups.of(fact).customer.select("customer_id")
    with_country = attach(attach(buyers, customer, "customer_id", ["country_id"]),
                          country, "country_id", ["country_name"])
    out = with_country.groupBy("country_name").agg(
        F.count("customer_id").alias("customers_cnt"))
    return conform(out, "customer_distribution_by_country")


def customer_avg_check(fact: DataFrame | Rollups, customer: DataFrame) -> DataFrame:
    """Revenue / sale rows per customer, half up to cents; NULL-total rows count."""
    per_customer = Rollups.of(fact).customer.withColumn(
        "avg_check", ratio_half_up(F.col("rev"), F.col("n"), 2))
    out = attach(per_customer, customer, "customer_id", ["first_name", "last_name"])
    return conform(out, "customer_avg_check")


# --- time marts ----------------------------------------------------------------------

def time_monthly_yearly_trends(fact: DataFrame | Rollups) -> DataFrame:
    out = Rollups.of(fact).month.select("year", "month", F.col("rev").alias("total_revenue"),
                                        F.col("n").alias("orders_cnt"))
    return conform(out, "time_monthly_yearly_trends")


def time_revenue_by_year(fact: DataFrame | Rollups) -> DataFrame:
    out = Rollups.of(fact).month.groupBy("year").agg(revenue("rev").alias("total_revenue"))
    return conform(out, "time_revenue_by_year")


def time_avg_order_by_month(fact: DataFrame | Rollups) -> DataFrame:
    """Mean non-null sale total per month, half up to 6 places, as a double."""
    out = Rollups.of(fact).month.select(
        "year", "month",
        ratio_half_up(F.col("rev"), F.col("n_priced"), 6).cast("double").alias("avg_order_value"))
    return conform(out, "time_avg_order_by_month")


# --- store marts -----------------------------------------------------------------------

def store_top5_revenue(fact: DataFrame | Rollups, store: DataFrame) -> DataFrame:
    per_store = Rollups.of(fact).store.select("store_id", F.col("rev").alias("total_revenue"))
    best = top_k(per_store, "total_revenue", 5, ["store_id"])
    out = attach_to_few(best, store, "store_id", ["name"]).withColumnRenamed(
        "name", "store_name")
    return conform(out, "store_top5_revenue")


def store_sales_by_city_country(fact: DataFrame | Rollups, store: DataFrame, city: DataFrame,
                                country: DataFrame) -> DataFrame:
    per_store = Rollups.of(fact).store.select("store_id", "rev")
    places = _city_country(store, city, country)
    out = attach(per_store, places, "store_id", ["city_name", "country_name"]).groupBy(
        "city_name", "country_name").agg(revenue("rev").alias("total_revenue"))
    return conform(out, "store_sales_by_city_country")


def store_avg_check(fact: DataFrame | Rollups, store: DataFrame) -> DataFrame:
    per_store = Rollups.of(fact).store.withColumn(
        "avg_check", ratio_half_up(F.col("rev"), F.col("n"), 2))
    out = attach(per_store, store, "store_id", ["name"]).withColumnRenamed("name", "store_name")
    return conform(out, "store_avg_check")


# --- supplier marts --------------------------------------------------------------------

def supplier_top5_revenue(fact: DataFrame | Rollups, supplier: DataFrame) -> DataFrame:
    per_supplier = Rollups.of(fact).supplier.select("supplier_id",
                                                    F.col("rev").alias("total_revenue"))
    best = top_k(per_supplier, "total_revenue", 5, ["supplier_id"])
    out = attach_to_few(best, supplier, "supplier_id", ["name"]).withColumnRenamed(
        "name", "supplier_name")
    return conform(out, "supplier_top5_revenue")


def supplier_avg_product_price(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Mean catalogue price over each supplier's sale rows (one value per row).

    Rows are counted per (supplier, product) in the rollup, so the product
    join sees one row per pair; the weighted mean is exact decimal arithmetic.
    """
    pairs = Rollups.of(fact).supplier_product.select("supplier_id", "product_id", "n")
    priced = attach(pairs, product, "product_id", ["price"])
    weighted = priced.groupBy("supplier_id").agg(
        F.sum(F.col("price") * F.col("n")).alias("amount"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).alias("rows"))
    out = weighted.select("supplier_id", ratio_half_up(F.col("amount"), F.col("rows"), 6)
                          .cast("double").alias("avg_product_price"))
    return conform(out, "supplier_avg_product_price")


def supplier_sales_by_country(fact: DataFrame | Rollups, supplier: DataFrame, city: DataFrame,
                              country: DataFrame) -> DataFrame:
    per_supplier = Rollups.of(fact).supplier.select("supplier_id", "rev")
    places = _city_country(supplier, city, country)
    out = attach(per_supplier, places, "supplier_id", ["country_name"]).groupBy(
        "country_name").agg(revenue("rev").alias("total_revenue"))
    return conform(out, "supplier_sales_by_country")


# --- product quality marts -------------------------------------------------------------

def quality_extreme_ratings(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Sold products at the highest (``max_rating``) or lowest (``min_rating``) rating.

    The bounds are scalar subqueries over the sold products, evaluated once
    and inlined as values; no product is compared with another.
    """
    sold = _sold_products(fact, product)
    hi = sold.select(F.max("rating")).scalar()
    lo = sold.select(F.min("rating")).scalar()
    group = (F.when(F.col("rating") == hi, F.lit("max_rating"))
             .when(F.col("rating") == lo, F.lit("min_rating")))
    out = sold.withColumn("rating_group", group).where(F.col("rating_group").isNotNull())
    return conform(out, "quality_extreme_ratings")


def quality_rating_sales_corr(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    """Pearson correlation of rating and units sold, one point per sold product."""
    units = Rollups.of(fact).product.select("product_id", F.col("qty").cast("double")
                                            .alias("units"))
    points = attach(units, product, "product_id", ["rating"]).select(
        F.col("rating").cast("double").alias("rating"), "units")
    points = points.where(F.col("rating").isNotNull() & F.col("units").isNotNull())
    out = points.agg(safe_corr(F.col("rating"), F.col("units")).alias("rating_sales_corr"))
    return conform(out, "quality_rating_sales_corr")


def quality_top_reviews(fact: DataFrame | Rollups, product: DataFrame) -> DataFrame:
    sold = _sold_products(fact, product).withColumnRenamed("reviews", "reviews_count")
    out = top_k(sold, "reviews_count", 10, ["product_id"])
    return conform(out, "quality_top_reviews")


# Which warehouse tables each mart reads, in argument order.
MART_INPUTS: dict[str, tuple] = {
    "product_top10_sold": (product_top10_sold, ["sales_fact", "dim_product"]),
    "product_revenue_by_category": (product_revenue_by_category,
                                    ["sales_fact", "dim_product", "dim_category"]),
    "product_rating_reviews": (product_rating_reviews, ["sales_fact", "dim_product"]),
    "customer_top10_total_spent": (customer_top10_total_spent, ["sales_fact", "dim_customer"]),
    "customer_distribution_by_country": (customer_distribution_by_country,
                                         ["sales_fact", "dim_customer", "dim_country"]),
    "customer_avg_check": (customer_avg_check, ["sales_fact", "dim_customer"]),
    "time_monthly_yearly_trends": (time_monthly_yearly_trends, ["sales_fact"]),
    "time_revenue_by_year": (time_revenue_by_year, ["sales_fact"]),
    "time_avg_order_by_month": (time_avg_order_by_month, ["sales_fact"]),
    "store_top5_revenue": (store_top5_revenue, ["sales_fact", "dim_store"]),
    "store_sales_by_city_country": (store_sales_by_city_country,
                                    ["sales_fact", "dim_store", "dim_city", "dim_country"]),
    "store_avg_check": (store_avg_check, ["sales_fact", "dim_store"]),
    "supplier_top5_revenue": (supplier_top5_revenue, ["sales_fact", "dim_supplier"]),
    "supplier_avg_product_price": (supplier_avg_product_price, ["sales_fact", "dim_product"]),
    "supplier_sales_by_country": (supplier_sales_by_country,
                                  ["sales_fact", "dim_supplier", "dim_city", "dim_country"]),
    "quality_extreme_ratings": (quality_extreme_ratings, ["sales_fact", "dim_product"]),
    "quality_rating_sales_corr": (quality_rating_sales_corr, ["sales_fact", "dim_product"]),
    "quality_top_reviews": (quality_top_reviews, ["sales_fact", "dim_product"]),
}


def compute_mart(name: str, tables: dict[str, DataFrame],
                 rollups: Rollups | None = None) -> DataFrame:
    """Mart ``name`` from a dict of warehouse tables.

    ``rollups`` replaces the fact with precomputed per-grain aggregates.
    """
    fn, inputs = MART_INPUTS[name]
    args = [tables[t] for t in inputs]
    if rollups is not None:
        args[0] = rollups
    return fn(*args)


def compute_marts(tables: dict[str, DataFrame],
                  rollups: Rollups | None = None) -> dict[str, DataFrame]:
    return {name: compute_mart(name, tables, rollups) for name in schemas.MARTS}



def inspection_previews(tables: dict[str, DataFrame]) -> DataFrame:
    """Every mart sorted by its inspection order and cut to its preview length.

    One row per shown mart row: ``mart``, ``position`` (1-based) and ``row``,
    the row as JSON, so marts of different shapes share one result. The fact
    is aggregated once for all marts (one grouping-sets pass, checkpointed).
    """
    shared = materialise(Rollups.shared(tables["sales_fact"]).shared_table)
    rollups = Rollups(tables["sales_fact"], shared)
    frames = []
    for name, (_, key, order, limit) in schemas.MARTS.items():
        df = compute_mart(name, tables, rollups)
        sort = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
                for c, asc in order] + [F.col(c).asc_nulls_last() for c in key or df.columns]
        if limit:
            shown = df.orderBy(*sort).limit(limit).withColumn(
                "__position", F.row_number().over(Window.orderBy(*sort)))
        else:  # shown whole, so numbered without a window over all rows
            shown = number_rows(df.orderBy(*sort), "__position")
        frames.append(shown.select(
            F.lit(name).alias("mart"), F.col("__position").cast("int").alias("position"),
            F.to_json(F.struct(*df.columns)).alias("row")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
