"""Snowflake builders: counts, survivor rules, key resolution and ids.

Generated ids carry no meaning, so results are checked through their natural
keys against brute-force versions of the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sql_check import duckdb_rows
from shopflake import schemas
from shopflake.plans import marts, warehouse
from shopflake.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _counts_sql() -> str:
    return """
    SELECT
      (SELECT count(DISTINCT c) FROM (SELECT customer_country c FROM mock_data UNION ALL
          SELECT seller_country FROM mock_data UNION ALL SELECT store_country FROM mock_data
          UNION ALL SELECT supplier_country FROM mock_data)) AS dim_country,
      (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT store_city a, store_country b
          FROM mock_data UNION ALL SELECT supplier_city, supplier_country FROM mock_data)
          WHERE a IS NOT NULL)) AS dim_city,
      (SELECT count(DISTINCT customer_pet_type) FROM mock_data) AS dim_pet_type,
      (SELECT count(DISTINCT sale_customer_id) FROM mock_data) AS dim_customer,
      (SELECT count(DISTINCT sale_seller_id) FROM mock_data) AS dim_seller,
      (SELECT count(*) FROM (SELECT DISTINCT supplier_name, supplier_city, supplier_country
          FROM mock_data WHERE supplier_name IS NOT NULL)) AS dim_supplier,
      (SELECT count(*) FROM (SELECT DISTINCT store_name, store_city, store_country
          FROM mock_data WHERE store_name IS NOT NULL)) AS dim_store,
      (SELECT count(*) FROM (SELECT DISTINCT product_category, pet_category FROM mock_data
          WHERE product_category IS NOT NULL OR pet_category IS NOT NULL)) AS dim_category,
      (SELECT count(DISTINCT sale_product_id) FROM mock_data) AS dim_product,
      (SELECT count(*) FROM mock_data) AS sales_fact
    """


@pytest.fixture(scope="module", params=FOLDERS)
def built(request, spark):
    folder = data_dir(request.param)
    raw = read_table(spark, folder, "mock_data")
    snow = warehouse.build_snowflake(raw)
    tables = {n: df.cache() for n, df in snow.tables.items()}
    yield folder, raw, tables
    for df in tables.values():
        df.unpersist()


def test_row_counts_follow_the_rules(built):
    folder, _, tables = built
    cols, rows = duckdb_rows(folder, _counts_sql())
    expected = dict(zip(cols, rows[0]))
    got = {n: df.count() for n, df in tables.items()}
    assert got == expected


def test_ids_are_distinct_positive_and_dense(built):
    _, _, tables = built
    for name, df in tables.items():
        key = schemas.primary_key(name)
        if name in ("dim_customer", "dim_seller", "dim_product"):
            continue  # source ids pass through
        stats = df.agg(F.count(key), F.countDistinct(key), F.min(key), F.max(key)).first()
        assert stats[0] == stats[1] == df.count(), name
        assert stats[2] == 1 and stats[3] == stats[0], name


def test_customer_survivor_is_greatest_email_line(built):
    _, raw, tables = built
    cust = tables["dim_customer"].alias("c")
    country = tables["dim_country"]
    pet = tables["dim_pet_type"]
    named = (cust.join(country, "country_id", "left").join(pet, "pet_type_id", "left"))
    lines = raw.where(F.col("sale_customer_id").isNotNull())
    best_email = lines.groupBy("sale_customer_id").agg(F.max("customer_email").alias("mx"))
    assert named.join(best_email, named.customer_id == best_email.sale_customer_id).where(
        ~F.col("email").eqNullSafe(F.col("mx"))).count() == 0
    pairs = [("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
             ("age", "customer_age"), ("email", "customer_email"),
             ("postal_code", "customer_postal_code"), ("pet_name", "customer_pet_name"),
             ("pet_breed", "customer_pet_breed"), ("country_name", "customer_country"),
             ("pet_type_name", "customer_pet_type")]
    cond = [named.customer_id == lines.sale_customer_id] + [
        named[a].eqNullSafe(lines[b]) for a, b in pairs]
    matched = named.join(lines, cond, "left_semi")
    assert matched.count() == named.count()


def test_product_category_resolution(built):
    _, raw, tables = built
    prod = tables["dim_product"]
    cat = tables["dim_category"]
    half = prod.join(cat, "category_id", "left").where(
        F.col("category_id").isNotNull()
        & (F.col("product_category").isNull() | F.col("pet_category").isNull()))
    assert half.count() == 0
    best_name = raw.where(F.col("sale_product_id").isNotNull()).groupBy("sale_product_id").agg(
        F.max("product_name").alias("mx"))
    assert prod.join(best_name, prod.product_id == best_name.sale_product_id).where(
        ~F.col("name").eqNullSafe(F.col("mx"))).count() == 0


def test_fact_resolves_store_and_supplier_natural_keys(built):
    _, raw, tables = built
    fact = tables["sales_fact"]
    assert fact.count() == raw.count()
    store = (tables["dim_store"].join(tables["dim_city"], "city_id", "left")
             .join(tables["dim_country"], "country_id", "left")
             .select("store_id", F.col("name").alias("s_name"),
                     F.col("city_name").alias("s_city"), F.col("country_name").alias("s_country")))
    resolved = fact.join(store, "store_id", "inner")
    complete = raw.where(F.col("store_name").isNotNull() & F.col("store_city").isNotNull()
                         & F.col("store_country").isNotNull())
    assert resolved.count() == complete.count()
    assert fact.where(F.col("store_id").isNull()).count() == raw.count() - complete.count()
    # the revenue of resolved lines per store natural key agrees with the raw lines
    got = resolved.groupBy("s_name", "s_city", "s_country").agg(F.sum("total_price").alias("r"))
    want = complete.groupBy(F.col("store_name").alias("s_name"), F.col("store_city").alias("s_city"),
                            F.col("store_country").alias("s_country")).agg(
        F.sum("sale_total_price").alias("r"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_snowflake_is_repeatable(spark, built):
    folder, _, tables = built
    again = warehouse.build_snowflake(read_table(spark, folder, "mock_data")).tables
    for name in ("dim_city", "dim_store", "sales_fact"):
        assert again[name].exceptAll(tables[name]).count() == 0, name


# --- six hand-written raw rows covering NULL, duplicate and rounding rules ------------

def _edge_rows():
    def row(cust, email, first, ccountry, pid, pname, pcat, petcat, price, rating, reviews,
            store, scity, scountry, sup, ucity, ucountry, date, qty, total):
        r = dict.fromkeys(schemas.RAW_COLUMN_NAMES)
        r.update(id=1, sale_customer_id=cust, customer_email=email, customer_first_name=first,
                 customer_country=ccountry, sale_product_id=pid, product_name=pname,
                 product_category=pcat, pet_category=petcat,
                 product_price=None if price is None else Decimal(price),
                 product_rating=None if rating is None else Decimal(rating),
                 product_reviews=reviews, store_name=store, store_city=scity,
                 store_country=scountry, supplier_name=sup, supplier_city=ucity,
                 supplier_country=ucountry,
                 sale_date=None if date is None else dt.date.fromisoformat(date),
                 sale_quantity=qty, sale_total_price=None if total is None else Decimal(total))
        return tuple(r[c] for c in schemas.RAW_COLUMN_NAMES)

    return [
        row(1, "a@x", "Ann", "FR", 10, "Bowl", "Toy", "Cats", "5.00", "2.00", 7,
            "S1", "Paris", "FR", "U1", "Lyon", "FR", "2021-01-15", 1, "1.00"),
        row(1, "z@x", "Zoe", "DE", 10, "Cage", "Cage", "Birds", "9.00", "5.00", 3,
            "S1", "Paris", "FR", "U1", "Lyon", "FR", "2021-01-31", 2, "1.01"),
        row(2, None, "Bob", None, 11, "Food", "Food", None, "4.00", "1.00", 9,
            "S1", "Paris", "US", "U2", "Bonn", "DE", "2021-02-01", 3, "30.00"),
        row(2, None, "Bob", None, 11, "Food", "Food", None, "4.00", "1.00", 9,
            "S1", "Paris", "US", "U2", "Bonn", "DE", "2021-02-01", 3, "30.00"),
        row(2, None, "Bob", None, 12, "Rope", "Toy", "Cats", "2.00", "5.00", 9,
            "S2", None, "FR", "U2", "Bonn", "DE", "2022-02-01", 4, None),
        row(None, "n@x", "Nil", "FR", 13, "Ball", None, None, "1.00", None, None,
            "S3", "Oslo", None, None, "Rome", "IT", None, 5, "50.00"),
    ]


@pytest.fixture(scope="module")
def edge(spark):
    raw = spark.createDataFrame(_edge_rows(), schemas.RAW_SCHEMA)
    return {n: df.cache() for n, df in warehouse.build_snowflake(raw).tables.items()}


def test_edge_counts(edge):
    got = {n: df.count() for n, df in edge.items()}
    assert got == {"dim_country": 4, "dim_city": 6, "dim_pet_type": 0, "dim_customer": 2,
                   "dim_seller": 0, "dim_supplier": 2, "dim_store": 4, "dim_category": 3,
                   "dim_product": 4, "sales_fact": 6}


def test_edge_survivors_and_unresolved_keys(edge):
    cust = {r.customer_id: r for r in edge["dim_customer"].collect()}
    countries = {r.country_id: r.country_name for r in edge["dim_country"].collect()}
    assert cust[1].first_name == "Zoe" and countries[cust[1].country_id] == "DE"
    assert cust[2].first_name == "Bob" and cust[2].country_id is None
    prod = {r.product_id: r for r in edge["dim_product"].collect()}
    assert prod[10].name == "Cage"
    assert prod[11].category_id is None and prod[13].category_id is None
    null_store = edge["sales_fact"].where(F.col("store_id").isNull()).count()
    null_supplier = edge["sales_fact"].where(F.col("supplier_id").isNull()).count()
    assert (null_store, null_supplier) == (2, 1)


def test_edge_marts(edge):
    fact, product = edge["sales_fact"], edge["dim_product"]
    top = [tuple(r) for r in marts.product_top10_sold(fact, product).collect()]
    assert top == [(11, "Food", 6, Decimal("60.00")), (13, "Ball", 5, Decimal("50.00")),
                   (12, "Rope", 4, None), (10, "Cage", 3, Decimal("2.01"))]
    checks = {r.customer_id: r.avg_check
              for r in marts.customer_avg_check(fact, edge["dim_customer"]).collect()}
    assert checks == {1: Decimal("1.01"), 2: Decimal("20.00"), None: Decimal("50.00")}
    by_month = {(r.year, r.month): r.avg_order_value
                for r in marts.time_avg_order_by_month(fact).collect()}
    assert by_month == {(2021, 1): 1.005, (2021, 2): 30.0, (2022, 2): None, (None, None): 50.0}
    extremes = {r.product_id: r.rating_group
                for r in marts.quality_extreme_ratings(fact, product).collect()}
    assert extremes == {10: "max_rating", 12: "max_rating", 11: "min_rating"}
    corr = marts.quality_rating_sales_corr(fact, product).first()[0]
    assert round(corr, 6) == -0.944911
    prices = {r.supplier_id: r.avg_product_price
              for r in marts.supplier_avg_product_price(fact, product).collect()}
    assert sorted(prices.values()) == [1.0, 3.333333, 9.0]
