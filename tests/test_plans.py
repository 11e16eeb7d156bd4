"""Physical plans have the shapes the library relies on for scale."""

from __future__ import annotations

import pytest

from shopflake import jobs, schemas

READ_ONLY = [
    *schemas.MARTS, "product_quality_base", "customer_purchase_summary", "customer_purchase_gaps",
    "seller_revenue_ranking", "pet_type_revenue", "sales_after_expiry", "daily_revenue_calendar",
    "store_monthly_revenue_share", "repeated_sale_lines", "sales_enriched_wide",
    "monthly_revenue_growth", "revenue_running_total_by_year", "revenue_rollup_country_city",
    "revenue_cube_category_year", "category_revenue_pivot_by_year", "top3_customers_per_country",
    "top5_products_per_category", "approx_customers_by_country",
    "approx_sale_total_percentiles_by_month", "approx_active_customers_by_month",
    "raw_duplicate_line_counts", "customer_attribute_conflicts", "product_attribute_conflicts",
    "unresolved_store_supplier_lines", "category_pairs_never_matched", "raw_price_total_mismatch",
    "snowflake_key_violations", "snowflake_null_violations", "snowflake_orphan_references",
    "row_count_audit", "raw_csv_schema_violations", "build_dim_country", "build_dim_customer",
    "seller_monthly_revenue", "store_weekday_revenue", "customer_repeat_rate_by_month",
    "supplier_product_mix",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan, name


@pytest.mark.parametrize("grain", ["product", "customer", "store", "supplier"])
def test_top_k_is_not_a_full_sort(spark, sf001, grain):
    from shopflake.operators.topk import top_k
    from shopflake.plans.rollups import Rollups
    from shopflake.sources.tables import read_table
    per = Rollups.of(read_table(spark, sf001, "sales_fact")).grain(grain)
    plan = top_k(per, "rev", 10, [f"{grain}_id"])._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_reviews_top_k_is_not_a_full_sort(spark, sf001):
    plan = jobs.quality_top_reviews(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_k_marts_read_the_fact_once(spark, sf001):
    df = jobs.product_top10_sold(spark, sf001)
    assert "sales_fact" not in df._jdf.queryExecution().executedPlan().toString()


def test_survivor_pick_is_combined_map_side(spark, sf001):
    plan = plan_of(jobs.build_dim_customer(spark, sf001))
    assert "partial_max" in plan


def formatted_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    text = formatted_plan(spark, jobs.time_revenue_by_year(spark, sf001))
    schemas_read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas_read == ["ReadSchema: struct<sale_date:date,total_price:decimal(10,2)>"]


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = jobs.top3_customers_per_country(spark, sf001)._jdf.queryExecution().sparkPlan()
    assert "WindowGroupLimit" in plan.toString()
