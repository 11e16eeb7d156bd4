"""Declared table layouts of the sales warehouse.

Three layers:

* the raw staging table ``mock_data``: one row per exported sale line, 50
  nullable columns in a fixed order (CSV files bind to it by position);
* the snowflake: nine dimensions and the ``sales_fact`` table;
* the report marts, each with declared column types and a storage sort key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw staging table -------------------------------------------------------

# (column, Spark type name, maximum length in characters or None) in file order.
# Length limits are the staging table's varchar sizes: 20 for postal codes;
# 50 for pet type, phones, colour and size; 200 for product, store and supplier
# names, store location and supplier contact; none for description and
# supplier address; 100 for every other string.
RAW_COLUMNS: list[tuple[str, str, int | None]] = [
    ("id", "int", None),
    ("customer_first_name", "string", 100),
    ("customer_last_name", "string", 100),
    ("customer_age", "int", None),
    ("customer_email", "string", 100),
    ("customer_country", "string", 100),
    ("customer_postal_code", "string", 20),
    ("customer_pet_type", "string", 50),
    ("customer_pet_name", "string", 100),
    ("customer_pet_breed", "string", 100),
    ("seller_first_name", "string", 100),
    ("seller_last_name", "string", 100),
    ("seller_email", "string", 100),
    ("seller_country", "string", 100),
    ("seller_postal_code", "string", 20),
    ("product_name", "string", 200),
    ("product_category", "string", 100),
    ("product_price", "decimal(10,2)", None),
    ("product_quantity", "int", None),
    ("sale_date", "date", None),
    ("sale_customer_id", "bigint", None),
    ("sale_seller_id", "bigint", None),
    ("sale_product_id", "bigint", None),
    ("sale_quantity", "int", None),
    ("sale_total_price", "decimal(10,2)", None),
    ("store_name", "string", 200),
    ("store_location", "string", 200),
    ("store_city", "string", 100),
    ("store_state", "string", 100),
    ("store_country", "string", 100),
    ("store_phone", "string", 50),
    ("store_email", "string", 100),
    ("pet_category", "string", 100),
    ("product_weight", "decimal(10,2)", None),
    ("product_color", "string", 50),
    ("product_size", "string", 50),
    ("product_brand", "string", 100),
    ("product_material", "string", 100),
    ("product_description", "string", None),
    ("product_rating", "decimal(3,2)", None),
    ("product_reviews", "int", None),
    ("product_release_date", "date", None),
    ("product_expiry_date", "date", None),
    ("supplier_name", "string", 200),
    ("supplier_contact", "string", 200),
    ("supplier_email", "string", 100),
    ("supplier_phone", "string", 50),
    ("supplier_address", "string", None),
    ("supplier_city", "string", 100),
    ("supplier_country", "string", 100),
]

RAW_COLUMN_NAMES = [c for c, _, _ in RAW_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """Spark DDL string for ``[(name, type), ...]``."""
    return ", ".join(f"{name} {typ}" for name, typ in columns)


def spark_type(name: str) -> T.DataType:
    """Spark type for a simple type name (``int``, ``decimal(10,2)``, ...)."""
    simple = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
              "date": T.DateType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
    if name in simple:
        return simple[name]
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unsupported type {name}")


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(t), True) for c, t in columns])


RAW_SCHEMA = struct([(c, t) for c, t, _ in RAW_COLUMNS])

# --- snowflake ---------------------------------------------------------------

SNOWFLAKE: dict[str, list[tuple[str, str]]] = {
    "dim_country": [("country_id", "bigint"), ("country_name", "string")],
    "dim_city": [("city_id", "bigint"), ("city_name", "string"), ("country_id", "bigint")],
    "dim_pet_type": [("pet_type_id", "bigint"), ("pet_type_name", "string")],
    "dim_customer": [
        ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("age", "int"), ("email", "string"), ("postal_code", "string"),
        ("pet_name", "string"), ("pet_breed", "string"), ("country_id", "bigint"),
        ("pet_type_id", "bigint"),
    ],
    "dim_seller": [
        ("seller_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("postal_code", "string"), ("country_id", "bigint"),
    ],
    "dim_supplier": [
        ("supplier_id", "bigint"), ("name", "string"), ("contact", "string"),
        ("email", "string"), ("phone", "string"), ("address", "string"), ("city_id", "bigint"),
    ],
    "dim_store": [
        ("store_id", "bigint"), ("name", "string"), ("location", "string"),
        ("state", "string"), ("phone", "string"), ("email", "string"), ("city_id", "bigint"),
    ],
    "dim_category": [
        ("category_id", "bigint"), ("product_category", "string"), ("pet_category", "string"),
    ],
    "dim_product": [
        ("product_id", "bigint"), ("name", "string"), ("category_id", "bigint"),
        ("price", "decimal(10,2)"), ("weight", "decimal(10,2)"), ("color", "string"),
        ("size", "string"), ("brand", "string"), ("material", "string"),
        ("description", "string"), ("rating", "decimal(3,2)"), ("reviews", "int"),
        ("release_date", "date"), ("expiry_date", "date"),
    ],
    "sales_fact": [
        ("sale_id", "bigint"), ("sale_date", "date"), ("customer_id", "bigint"),
        ("seller_id", "bigint"), ("supplier_id", "bigint"), ("store_id", "bigint"),
        ("product_id", "bigint"), ("quantity", "int"), ("total_price", "decimal(10,2)"),
    ],
}

# Write order: every table comes after the tables it refers to.
SNOWFLAKE_ORDER = [
    "dim_country", "dim_city", "dim_pet_type", "dim_customer", "dim_seller",
    "dim_supplier", "dim_store", "dim_category", "dim_product", "sales_fact",
]

# Unique rules beyond the primary key (the first column of every table).
UNIQUE_RULES: dict[str, list[list[str]]] = {
    "dim_country": [["country_name"]],
    "dim_city": [["city_name", "country_id"]],
    "dim_pet_type": [["pet_type_name"]],
    "dim_category": [["product_category", "pet_category"]],
}

# Columns that must be filled besides the primary keys.
NOT_NULL_RULES: dict[str, list[str]] = {
    "dim_country": ["country_name"],
    "dim_city": ["city_name"],
    "dim_pet_type": ["pet_type_name"],
}

# (child table, child column, parent table); the parent key is its first column.
REFERENCES: list[tuple[str, str, str]] = [
    ("dim_city", "country_id", "dim_country"),
    ("dim_customer", "country_id", "dim_country"),
    ("dim_customer", "pet_type_id", "dim_pet_type"),
    ("dim_seller", "country_id", "dim_country"),
    ("dim_supplier", "city_id", "dim_city"),
    ("dim_store", "city_id", "dim_city"),
    ("dim_product", "category_id", "dim_category"),
    ("sales_fact", "customer_id", "dim_customer"),
    ("sales_fact", "seller_id", "dim_seller"),
    ("sales_fact", "supplier_id", "dim_supplier"),
    ("sales_fact", "store_id", "dim_store"),
    ("sales_fact", "product_id", "dim_product"),
]


def primary_key(table: str) -> str:
    return SNOWFLAKE[table][0][0]


# --- report marts -----------------------------------------------------------

# Every mart column has one declared type, whichever mart it appears in.
MART_COLUMN_TYPES: dict[str, str] = {
    **{c: "bigint" for c in ("product_id", "customer_id", "store_id", "supplier_id",
                             "total_quantity", "customers_cnt", "orders_cnt")},
    **{c: "int" for c in ("year", "month", "reviews_count")},
    **{c: "decimal(20,2)" for c in ("total_revenue", "total_spent", "avg_check")},
    **{c: "double" for c in ("avg_rating", "avg_product_price", "avg_order_value",
                             "rating", "rating_sales_corr")},
    **{c: "string" for c in ("product_name", "product_category", "pet_category",
                             "first_name", "last_name", "store_name", "supplier_name",
                             "city_name", "country_name", "rating_group")},
}

# name -> (columns, storage sort key, inspection order, inspection row limit or None)
MARTS: dict[str, tuple[list[str], list[str], list[tuple[str, bool]], int | None]] = {
    "product_top10_sold": (
        ["product_id", "product_name", "total_quantity", "total_revenue"],
        ["product_id"], [("total_revenue", False)], 10),
    "product_revenue_by_category": (
        ["product_category", "pet_category", "total_revenue"],
        ["product_category", "pet_category"], [("total_revenue", False)], 10),
    "product_rating_reviews": (
        ["product_id", "product_name", "avg_rating", "reviews_count"],
        ["product_id"], [("avg_rating", False)], 10),
    "customer_top10_total_spent": (
        ["customer_id", "first_name", "last_name", "total_spent"],
        ["customer_id"], [("total_spent", False)], 10),
    "customer_distribution_by_country": (
        ["country_name", "customers_cnt"],
        ["country_name"], [("customers_cnt", False)], None),
    "customer_avg_check": (
        ["customer_id", "first_name", "last_name", "avg_check"],
        ["customer_id"], [("avg_check", False)], 10),
    "time_monthly_yearly_trends": (
        ["year", "month", "total_revenue", "orders_cnt"],
        ["year", "month"], [("year", True), ("month", True)], None),
    "time_revenue_by_year": (
        ["year", "total_revenue"], ["year"], [("year", True)], None),
    "time_avg_order_by_month": (
        ["year", "month", "avg_order_value"],
        ["year", "month"], [("year", True), ("month", True)], None),
    "store_top5_revenue": (
        ["store_id", "store_name", "total_revenue"],
        ["store_id"], [("total_revenue", False)], None),
    "store_sales_by_city_country": (
        ["city_name", "country_name", "total_revenue"],
        ["city_name", "country_name"], [("total_revenue", False)], 10),
    "store_avg_check": (
        ["store_id", "store_name", "avg_check"],
        ["store_id"], [("avg_check", False)], 10),
    "supplier_top5_revenue": (
        ["supplier_id", "supplier_name", "total_revenue"],
        ["supplier_id"], [("total_revenue", False)], None),
    "supplier_avg_product_price": (
        ["supplier_id", "avg_product_price"],
        ["supplier_id"], [("avg_product_price", False)], 10),
    "supplier_sales_by_country": (
        ["country_name", "total_revenue"],
        ["country_name"], [("total_revenue", False)], None),
    "quality_extreme_ratings": (
        ["product_id", "product_name", "rating", "rating_group"],
        ["product_id"], [], None),
    "quality_rating_sales_corr": (["rating_sales_corr"], [], [], None),
    "quality_top_reviews": (
        ["product_id", "product_name", "reviews_count"],
        ["product_id"], [("reviews_count", False)], None),
}


def mart_schema(name: str) -> T.StructType:
    cols = MARTS[name][0]
    return struct([(c, MART_COLUMN_TYPES[c]) for c in cols])
