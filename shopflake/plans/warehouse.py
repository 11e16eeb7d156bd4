"""Normalise raw sale lines into the snowflake: nine dimensions and the fact.

Rules shared by all builders:

* values are kept exactly as stored: no trimming or case folding, so
  ``'Poland'``, ``'Poland '`` and ``'POLAND'`` are three countries;
* entities identified by a source id (customer, seller, product) get one row
  per non-null id, taken whole from the survivor line (greatest email, or
  greatest product name; see :mod:`shopflake.operators.survivor`);
* stores and suppliers are identified by (name, city, country) with a
  non-null name; NULL city or country is part of the key;
* lookups use plain equality, so a key with a NULL part resolves to NULL;
* generated ids are dense positive integers (see
  :mod:`shopflake.operators.keys`); their values carry no meaning.

Each ``*_members`` function returns a dimension together with its natural
key, which later builders use for lookups; ``build_*`` returns the table in
its published layout. :func:`build_snowflake` wires them in dependency order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.keys import assign_ids, number_rows, sorted_by_key
from shopflake.operators.lookups import resolve
from shopflake.operators.survivor import keep_best

COUNTRY_COLUMNS = ["customer_country", "seller_country", "store_country", "supplier_country"]


def _layout(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t) for c, t in schemas.SNOWFLAKE[table]])


# --- bounded dimensions: distinct values with an id ------------------------------

def build_dim_country(raw: DataFrame) -> DataFrame:
    """Every distinct non-null name in the four country columns, with an id.

    One scan: the four columns are exploded into one, so the table is read
    once rather than unioned four times.
    """
    names = raw.select(F.explode(F.array(*[F.col(c) for c in COUNTRY_COLUMNS])).alias("country_name"))
    names = names.where(F.col("country_name").isNotNull())
    return _layout(assign_ids(names, ["country_name"], "country_id"), "dim_country")


def city_members(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (city, country) pairs of stores and suppliers, non-null city.

    Returns ``city_id, city_name, country_name, country_id``; a NULL country is
    kept as its own pair and gets a NULL ``country_id``.
    """
    pairs = raw.select(F.explode(F.array(
        F.struct(F.col("store_city").alias("city_name"), F.col("store_country").alias("country_name")),
        F.struct(F.col("supplier_city").alias("city_name"),
                 F.col("supplier_country").alias("country_name")),
    )).alias("p")).select("p.city_name", "p.country_name").where(F.col("city_name").isNotNull())
    ids = assign_ids(pairs, ["city_name", "country_name"], "city_id")
    return resolve(ids, countries, [("country_name", "country_name")], ["country_id"])


def build_dim_city(raw: DataFrame, countries: DataFrame) -> DataFrame:
    return _layout(city_members(raw, countries), "dim_city")


def build_dim_pet_type(raw: DataFrame) -> DataFrame:
    """Every distinct non-null customer pet type, with an id."""
    names = raw.select(F.col("customer_pet_type").alias("pet_type_name")).where(
        F.col("pet_type_name").isNotNull())
    return _layout(assign_ids(names, ["pet_type_name"], "pet_type_id"), "dim_pet_type")


def build_dim_category(raw: DataFrame) -> DataFrame:
    """Every distinct (product category, pet category) pair with a filled side.

    Taken over all lines, including lines of no surviving product, so some
    pairs (notably half-NULL ones) are never referenced by a product.
    """
    pairs = raw.select("product_category", "pet_category").dropna(how="all")
    return _layout(assign_ids(pairs, ["product_category", "pet_category"], "category_id"),
                   "dim_category")


# --- entities with a source id ---------------------------------------------------------

def build_dim_customer(raw: DataFrame, countries: DataFrame, pet_types: DataFrame) -> DataFrame:
    """One row per source customer id, attributes from its greatest-email line."""
    lines = raw.where(F.col("sale_customer_id").isNotNull())
    attrs = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
             "customer_postal_code", "customer_pet_name", "customer_pet_breed",
             "customer_country", "customer_pet_type"]
    best = keep_best(lines, ["sale_customer_id"], "customer_email", attrs, rename={
        "customer_first_name": "first_name", "customer_last_name": "last_name",
        "customer_age": "age", "customer_email": "email",
        "customer_postal_code": "postal_code", "customer_pet_name": "pet_name",
        "customer_pet_breed": "pet_breed",
    }).withColumnRenamed("sale_customer_id", "customer_id")
    best = resolve(best, countries, [("customer_country", "country_name")], ["country_id"])
    best = resolve(best, pet_types, [("customer_pet_type", "pet_type_name")], ["pet_type_id"])
    return _layout(best, "dim_customer")


def build_dim_seller(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per source seller id, attributes from its greatest-email line."""
    lines = raw.where(F.col("sale_seller_id").isNotNull())
    attrs = ["seller_first_name", "seller_last_name", "seller_email", "seller_postal_code",
             "seller_country"]
    best = keep_best(lines, ["sale_seller_id"], "seller_email", attrs, rename={
        "seller_first_name": "first_name", "seller_last_name": "last_name",
        "seller_email": "email", "seller_postal_code": "postal_code",
    }).withColumnRenamed("sale_seller_id", "seller_id")
    best = resolve(best, countries, [("seller_country", "country_name")], ["country_id"])
    return _layout(best, "dim_seller")


def product_members(raw: DataFrame) -> DataFrame:
    """Survivor line per source product id, with its category pair."""
    lines = raw.where(F.col("sale_product_id").isNotNull())
    attrs = ["product_name", "product_category", "pet_category", "product_price",
             "product_weight", "product_color", "product_size", "product_brand",
             "product_material", "product_description", "product_rating", "product_reviews",
             "product_release_date", "product_expiry_date"]
    return keep_best(lines, ["sale_product_id"], "product_name", attrs, rename={
        "product_name": "name", "product_price": "price", "product_weight": "weight",
        "product_color": "color", "product_size": "size", "product_brand": "brand",
        "product_material": "material", "product_description": "description",
        "product_rating": "rating", "product_reviews": "reviews",
        "product_release_date": "release_date", "product_expiry_date": "expiry_date",
    }).withColumnRenamed("sale_product_id", "product_id")


def build_dim_product(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per source product id, greatest-name line, category resolved.

    The category is matched on both columns with plain equality, so a
    product with a half-NULL pair gets a NULL ``category_id``.
    """
    best = resolve(product_members(raw), categories,
                   [("product_category", "product_category"), ("pet_category", "pet_category")],
                   ["category_id"])
    return _layout(best, "dim_product")


# --- entities with a natural key --------------------------------------------------------

def _site_members(raw: DataFrame, cities: DataFrame, prefix: str, attrs: dict[str, str],
                  id_col: str) -> DataFrame:
    """Stores or suppliers: one member per (name, city, country), non-null name.

    Returns the natural key (``key_name, key_city, key_country``), the
    generated id, the renamed attributes and the resolved ``city_id``.
    """
    name, city, country = f"{prefix}_name", f"{prefix}_city", f"{prefix}_country"
    keys = [name, city, country]
    lines = raw.where(F.col(name).isNotNull())
    best = keep_best(lines, keys, f"{prefix}_email", list(attrs), rename=attrs)
    best = best.withColumnsRenamed({name: "key_name", city: "key_city", country: "key_country"})
    numbered = number_rows(sorted_by_key(best, ["key_name", "key_city", "key_country"]), id_col)
    return resolve(numbered, cities, [("key_city", "city_name"), ("key_country", "country_name")],
                   ["city_id"])


STORE_ATTRS = {"store_location": "location", "store_state": "state", "store_phone": "phone",
               "store_email": "email"}
SUPPLIER_ATTRS = {"supplier_contact": "contact", "supplier_email": "email",
                  "supplier_phone": "phone", "supplier_address": "address"}


def store_members(raw: DataFrame, cities: DataFrame) -> DataFrame:
    return _site_members(raw, cities, "store", STORE_ATTRS, "store_id").withColumn(
        "name", F.col("key_name"))


def supplier_members(raw: DataFrame, cities: DataFrame) -> DataFrame:
    return _site_members(raw, cities, "supplier", SUPPLIER_ATTRS, "supplier_id").withColumn(
        "name", F.col("key_name"))


def build_dim_store(raw: DataFrame, cities: DataFrame) -> DataFrame:
    return _layout(store_members(raw, cities), "dim_store")


def build_dim_supplier(raw: DataFrame, cities: DataFrame) -> DataFrame:
    return _layout(supplier_members(raw, cities), "dim_supplier")


# --- fact --------------------------------------------------------------------------------

def build_sales_fact(raw: DataFrame, stores: DataFrame, suppliers: DataFrame,
                     raw_is_scan: bool = False) -> DataFrame:
    """One fact row per raw line: ids and measures pass through unchanged.

    ``stores`` and ``suppliers`` are member tables with natural keys
    (:func:`store_members`, :func:`supplier_members`). The sale id is
    assigned in two passes over the lines, which are checkpointed first so
    that both see the same partitions: a scan may be split anew when executors
    join in between. Pass ``raw_is_scan=True`` only where that can't happen. Lines with an
    incomplete store or supplier key are salted by that id so they do not
    pile up on one reducer.
    """
    lines = number_rows(raw.select(
        "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
        "sale_total_price", "store_name", "store_city", "store_country",
        "supplier_name", "supplier_city", "supplier_country"), "sale_id",
        materialise_input=not raw_is_scan)
    salt = F.col("sale_id")
    lines = resolve(lines, stores.select("key_name", "key_city", "key_country", "store_id"),
                    [("store_name", "key_name"), ("store_city", "key_city"),
                     ("store_country", "key_country")], ["store_id"], salt_from=salt)
    lines = resolve(lines, suppliers.select("key_name", "key_city", "key_country", "supplier_id"),
                    [("supplier_name", "key_name"), ("supplier_city", "key_city"),
                     ("supplier_country", "key_country")], ["supplier_id"], salt_from=salt)
    fact = lines.select(
        "sale_id", "sale_date",
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        "supplier_id", "store_id",
        F.col("sale_product_id").alias("product_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
    )
    return _layout(fact, "sales_fact")


# --- the whole snowflake -----------------------------------------------------------------

@dataclass
class Snowflake:
    """Lazily defined snowflake tables plus the member tables with natural keys."""

    tables: dict[str, DataFrame]
    city_members: DataFrame
    store_members: DataFrame
    supplier_members: DataFrame


def build_snowflake(raw: DataFrame) -> Snowflake:
    """Define all ten tables from ``raw`` in dependency order (lazily).

    Jobs that write the tables should materialise each one before it is used
    by the next (see :mod:`shopflake.plans.pipeline`); this function only
    states how each is computed.
    """
    countries = build_dim_country(raw)
    cities = city_members(raw, countries)
    pet_types = build_dim_pet_type(raw)
    categories = build_dim_category(raw)
    stores = store_members(raw, cities)
    suppliers = supplier_members(raw, cities)
    tables = {
        "dim_country": countries,
        "dim_city": _layout(cities, "dim_city"),
        "dim_pet_type": pet_types,
        "dim_customer": build_dim_customer(raw, countries, pet_types),
        "dim_seller": build_dim_seller(raw, countries),
        "dim_supplier": _layout(suppliers, "dim_supplier"),
        "dim_store": _layout(stores, "dim_store"),
        "dim_category": categories,
        "dim_product": build_dim_product(raw, categories),
        "sales_fact": build_sales_fact(raw, stores, suppliers),
    }
    return Snowflake(tables, cities, stores, suppliers)
