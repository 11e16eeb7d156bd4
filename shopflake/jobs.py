"""Runnable jobs: one function per named query, taking ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``mock_data``,
``raw_csv_lines``, the nine ``dim_*`` tables and ``sales_fact``). Each job
reads only the tables it needs and returns a lazy DataFrame; nothing is
collected to the driver. Jobs that write (normalisation, publishing, the
end-to-end flow) put their output in a fresh run folder under the session's
shared folder (``spark.checkpoint.dir``) and return a report read back from
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflake import schemas
from shopflake.operators import checks
from shopflake.plans import (
    analytics,
    approx,
    audits,
    country_merge,
    deliveries,
    history,
    identities,
    marts,
    pipeline,
    planning,
    raw_quality,
    warehouse,
)
from shopflake.session import new_run_dir, table_path
from shopflake.sources import csv_text
from shopflake.sources.tables import read_snowflake, read_table, read_tables
from shopflake.streaming import csv_files as csv_stream
from shopflake.streaming import fact as fact_stream
from shopflake.streaming import revenue as revenue_streams
from shopflake.streaming.sources import stream_table


def _mart(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        fn, inputs = marts.MART_INPUTS[name]
        tables = read_tables(spark, folder, inputs)
        return fn(*[tables[t] for t in inputs])
    job.__name__ = name
    job.__doc__ = marts.MART_INPUTS[name][0].__doc__
    return job


# --- report marts ---------------------------------------------------------------

product_top10_sold = _mart("product_top10_sold")
product_revenue_by_category = _mart("product_revenue_by_category")
product_rating_reviews = _mart("product_rating_reviews")
customer_top10_total_spent = _mart("customer_top10_total_spent")
customer_distribution_by_country = _mart("customer_distribution_by_country")
customer_avg_check = _mart("customer_avg_check")
time_monthly_yearly_trends = _mart("time_monthly_yearly_trends")
time_revenue_by_year = _mart("time_revenue_by_year")
time_avg_order_by_month = _mart("time_avg_order_by_month")
store_top5_revenue = _mart("store_top5_revenue")
store_sales_by_city_country = _mart("store_sales_by_city_country")
store_avg_check = _mart("store_avg_check")
supplier_top5_revenue = _mart("supplier_top5_revenue")
supplier_avg_product_price = _mart("supplier_avg_product_price")
supplier_sales_by_country = _mart("supplier_sales_by_country")
quality_extreme_ratings = _mart("quality_extreme_ratings")
quality_rating_sales_corr = _mart("quality_rating_sales_corr")
quality_top_reviews = _mart("quality_top_reviews")


def product_quality_base(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["sales_fact", "dim_product"])
    return marts.product_quality_base(t["sales_fact"], t["dim_product"])


# --- snowflake builds from raw lines ---------------------------------------------

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mock_data")


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_dim_country(_raw(spark, folder))


def build_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return warehouse.build_dim_city(raw, warehouse.build_dim_country(raw))


def build_dim_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_dim_pet_type(_raw(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return warehouse.build_dim_customer(raw, warehouse.build_dim_country(raw),
                                        warehouse.build_dim_pet_type(raw))


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return warehouse.build_dim_seller(raw, warehouse.build_dim_country(raw))


def build_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    cities = warehouse.city_members(raw, warehouse.build_dim_country(raw))
    return warehouse.build_dim_supplier(raw, cities)


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    cities = warehouse.city_members(raw, warehouse.build_dim_country(raw))
    return warehouse.build_dim_store(raw, cities)


def build_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_dim_category(_raw(spark, folder))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return warehouse.build_dim_product(raw, warehouse.build_dim_category(raw))


def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    cities = warehouse.city_members(raw, warehouse.build_dim_country(raw))
    return warehouse.build_sales_fact(raw, warehouse.store_members(raw, cities),
                                      warehouse.supplier_members(raw, cities))


# --- customers over time -------------------------------------------------------------

#: People whose last purchase is older than this are forgotten.
KEPT_SINCE = "2023-01-01"


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a customer's details with the period in which it was valid."""
    return history.customer_history(_raw(spark, folder))


def country_revenue_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """What moves do to country reports: revenue by old and by present country of customers."""
    return history.revenue_by_country_then_and_now(_raw(spark, folder))


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The people behind the customer ids, told by shared e-mail addresses and names."""
    return identities.resolve_people(_raw(spark, folder))


def erase_lapsed_people(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines after the personal data of people who stopped buying was erased."""
    run = pipeline.erase_lapsed_people(_raw(spark, folder), KEPT_SINCE, new_run_dir(spark, "erased"))
    return run.read("mock_data")


# --- raw-line quality reports ---------------------------------------------------------

def raw_duplicate_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.raw_duplicate_line_counts(_raw(spark, folder))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.customer_attribute_conflicts(_raw(spark, folder))


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.product_attribute_conflicts(_raw(spark, folder))


def unresolved_store_supplier_lines(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.unresolved_store_supplier_lines(_raw(spark, folder))


def category_pairs_never_matched(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.category_pairs_never_matched(_raw(spark, folder))


def raw_price_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality.raw_price_total_mismatch(_raw(spark, folder))


# --- warehouse audits --------------------------------------------------------------------

def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    names = ["mock_data", "raw_csv_lines", *schemas.SNOWFLAKE_ORDER]
    return audits.row_count_audit(read_tables(spark, folder, names))


def snowflake_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snowflake_key_violations(read_snowflake(spark, folder))


def snowflake_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snowflake_null_violations(read_snowflake(spark, folder))


def snowflake_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snowflake_orphan_references(read_snowflake(spark, folder))


def mart_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mart_revenue_reconciliation(read_snowflake(spark, folder))


# --- analytics ----------------------------------------------------------------------------

def _wh(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    t = read_tables(spark, folder, names)
    return [t[n] for n in names]


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_purchase_summary(*_wh(spark, folder, "sales_fact"))


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_purchase_gaps(*_wh(spark, folder, "sales_fact"))


def seller_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_revenue_ranking(
        *_wh(spark, folder, "sales_fact", "dim_seller", "dim_country"))


def pet_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pet_type_revenue(
        *_wh(spark, folder, "sales_fact", "dim_customer", "dim_pet_type"))


def sales_after_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_after_expiry(*_wh(spark, folder, "sales_fact", "dim_product"))


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_calendar(*_wh(spark, folder, "sales_fact"))


def store_monthly_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_monthly_revenue_share(
        *_wh(spark, folder, "sales_fact", "dim_store", "dim_city", "dim_country"))


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeated_sale_lines(*_wh(spark, folder, "sales_fact"))


def sales_enriched_wide(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_enriched_wide(*_wh(
        spark, folder, "sales_fact", "dim_product", "dim_category", "dim_customer", "dim_country",
        "dim_store", "dim_city", "dim_supplier"))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_growth(*_wh(spark, folder, "sales_fact"))


def revenue_running_total_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_running_total_by_year(*_wh(spark, folder, "sales_fact"))


def revenue_rollup_country_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_rollup_country_city(
        *_wh(spark, folder, "sales_fact", "dim_store", "dim_city", "dim_country"))


def revenue_cube_category_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_cube_category_year(
        *_wh(spark, folder, "sales_fact", "dim_product", "dim_category"))


def category_revenue_pivot_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_revenue_pivot_by_year(
        *_wh(spark, folder, "sales_fact", "dim_product", "dim_category"))


def top3_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top3_customers_per_country(
        *_wh(spark, folder, "sales_fact", "dim_customer", "dim_country"))


def top5_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top5_products_per_category(
        *_wh(spark, folder, "sales_fact", "dim_product", "dim_category"))


# --- approximate reports ------------------------------------------------------------------

def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_by_country(
        *_wh(spark, folder, "sales_fact", "dim_customer", "dim_country"))


def approx_sale_total_percentiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sale_total_percentiles_by_month(*_wh(spark, folder, "sales_fact"))


def approx_active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_active_customers_by_month(*_wh(spark, folder, "sales_fact"))


# --- planning --------------------------------------------------------------------------------

def late_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return planning.late_sale_lines(*_wh(spark, folder, "sales_fact"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return planning.product_abc_classes(*_wh(spark, folder, "sales_fact"))


def supplier_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return planning.supplier_price_drift(*_wh(spark, folder, "sales_fact"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return planning.customer_cohort_retention(*_wh(spark, folder, "sales_fact"))


def forecast_product_units(spark: SparkSession, folder: str) -> DataFrame:
    return planning.forecast_product_units(*_wh(spark, folder, "sales_fact"))


def typed_table_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of another system's sale lines that don't fit the staging table."""
    return checks.values_out_of_range(read_table(spark, folder, "partner_sale_lines"),
                                      schemas.RAW_COLUMNS, "line_id")


# --- loading CSV export text ---------------------------------------------------------------

def load_raw_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export files into a new raw table and return it.

    Files with a faulty record are left out whole and listed beside it.
    """
    run = pipeline.Run.start(spark, new_run_dir(spark, "raw"), {"lines_of": folder})
    pipeline.load_csv_text(read_table(spark, folder, "raw_csv_lines"), run)
    return run.read("mock_data")


def load_redelivered_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines by export file, each from the file's latest delivery without faults."""
    store = deliveries.RawStore(spark, new_run_dir(spark, "deliveries"))
    store.load(read_table(spark, folder, "csv_deliveries"))
    return store.current()


def delivery_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that each corrected delivery of an export file added, changed or removed."""
    return deliveries.record_changes(read_table(spark, folder, "csv_deliveries"))


def raw_csv_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the CSV export text that breaks the staging schema."""
    return csv_text.schema_violations(read_table(spark, folder, "raw_csv_lines"))


# --- write pipelines ------------------------------------------------------------------------

def normalize_to_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the raw lines into a new published snowflake; row counts."""
    root = new_run_dir(spark, "warehouse")
    return pipeline.normalize_to_snowflake(spark, table_path(folder, "mock_data"), root)


def merge_country_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Countries and cities merged away because they were another one in other letters."""
    run = pipeline.Run.start(spark, new_run_dir(spark, "countries"), {"countries_of": folder})
    return country_merge.merge_country_variants(read_tables(spark, folder, country_merge.TABLES), run)


def publish_report_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eighteen marts of the warehouse in ``folder``; row counts."""
    root = new_run_dir(spark, "marts")
    return pipeline.publish_report_marts(spark, read_snowflake(spark, folder), root)


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """CSV text to raw lines, snowflake and marts in one run; row counts."""
    root = new_run_dir(spark, "end_to_end")
    return pipeline.warehouse_end_to_end(spark, read_table(spark, folder, "raw_csv_lines"), root)


def mart_inspection_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart sorted by its inspection order, cut to its preview length."""
    return marts.inspection_previews(read_snowflake(spark, folder))


# --- streams --------------------------------------------------------------------------------

def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue kept current by a stream over the sale fact files."""
    sales = stream_table(spark, folder, "sales_fact")
    return revenue_streams.run_monthly_revenue(spark, sales, new_run_dir(spark, "monthly_stream"))


def stream_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (day, store) kept current by a stream over the sale fact files."""
    sales = stream_table(spark, folder, "sales_fact")
    return revenue_streams.run_daily_store_revenue(spark, sales,
                                                   new_run_dir(spark, "daily_store_stream"))


def stream_csv_files_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines loaded by a stream of arriving CSV export text."""
    lines = stream_table(spark, folder, "raw_csv_lines")
    return csv_stream.run_csv_stream(spark, lines, new_run_dir(spark, "csv_stream"))


def stream_raw_lines_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows built by a stream of raw lines that upserts members as it goes."""
    lines = stream_table(spark, folder, "mock_data")
    return fact_stream.run_lines_to_fact(spark, lines, new_run_dir(spark, "fact_stream"))


# --- added reports --------------------------------------------------------------------------

def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_monthly_revenue(*_wh(spark, folder, "sales_fact", "dim_seller"))


def store_weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_weekday_revenue(*_wh(spark, folder, "sales_fact", "dim_store"))


def customer_repeat_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_repeat_rate_by_month(*_wh(spark, folder, "sales_fact"))


def supplier_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.supplier_product_mix(
        *_wh(spark, folder, "sales_fact", "dim_product", "dim_category"))
