"""Merge new raw lines into an existing snowflake without renumbering it.

The merge keeps *member state*: for every entity the natural key, the
generated id and, for entities with a survivor rule, the survivor line's raw
attribute values. Because the survivor is a maximum (greatest email or name,
ties broken by the other attributes), merging the old survivor with the new
lines gives the same survivor as normalising all lines at once. Hence:

* every table apart from generated id values equals a full normalisation of
  all lines seen;
* a member present before the merge keeps its id; a member whose survivor
  changes is updated in place;
* new members get ids above the previous maximum, and new fact rows get sale
  ids above the previous maximum, so existing fact rows are unchanged.

All steps are joins and aggregations over the state and the batch. After
every merge the member tables are written as a new version folder (see
:func:`write_state`), which also cuts the lineage; the fact is append-only,
so a merge writes only the batch's new fact rows.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.keys import number_rows
from shopflake.operators.lookups import resolve
from shopflake.operators.survivor import keep_best
from shopflake.plans import warehouse
from shopflake.plans.parallel import in_parallel
from shopflake.sources import storage

CUSTOMER_ATTRS = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
                  "customer_postal_code", "customer_pet_name", "customer_pet_breed",
                  "customer_country", "customer_pet_type"]
SELLER_ATTRS = ["seller_first_name", "seller_last_name", "seller_email", "seller_postal_code",
                "seller_country"]
PRODUCT_ATTRS = ["product_name", "product_category", "pet_category", "product_price",
                 "product_weight", "product_color", "product_size", "product_brand",
                 "product_material", "product_description", "product_rating", "product_reviews",
                 "product_release_date", "product_expiry_date"]
SITE_KEYS = ["key_name", "key_city", "key_country"]

STATE_TABLES = ["countries", "pet_types", "categories", "cities", "customers", "sellers",
                "products", "stores", "suppliers"]
FACT_SCHEMA = schemas.struct(schemas.SNOWFLAKE["sales_fact"])


@dataclass
class MemberState:
    """Member tables of one snowflake version, plus its append-only fact.

    The fact is never rewritten: a version lists the fact parts written by
    earlier merges, and a merge adds one part with its new rows
    (``new_fact`` until it is written). ``max_sale_id`` is kept as metadata,
    so numbering new rows needs no scan of the fact.
    """

    spark: SparkSession
    tables: dict[str, DataFrame]
    fact_parts: list[str]
    max_sale_id: int
    new_fact: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.fact if name == "fact" else self.tables[name]

    @property
    def fact(self) -> DataFrame:
        old = (self.spark.read.schema(FACT_SCHEMA).parquet(*self.fact_parts) if self.fact_parts
               else self.spark.createDataFrame([], FACT_SCHEMA))
        return old if self.new_fact is None else old.unionByName(self.new_fact)


def _max_id(df: DataFrame, col: str) -> Column:
    """A scalar subquery: the greatest id in ``df`` (0 when empty)."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def _new_values(existing: DataFrame, batch_values: DataFrame, keys: list[str],
                id_col: str) -> DataFrame:
    """``existing`` plus the batch's unseen key values, numbered after the maximum.

    Keys are compared null-safely, so NULL parts of a natural key match.
    """
    distinct = batch_values.select(*keys).distinct()
    cond = [distinct[k].eqNullSafe(existing[k]) for k in keys]
    unseen = distinct.join(existing.select(*keys), cond, "left_anti")
    numbered = number_rows(unseen, id_col, start=_max_id(existing, id_col) + 1)
    return existing.unionByName(numbered.select(id_col, *keys))


def _survivors(existing: DataFrame, batch: DataFrame, key: str, rank_by: str,
               attrs: list[str]) -> DataFrame:
    """Survivor line per source id over the old survivors and the batch lines."""
    lines = batch.where(F.col(key).isNotNull()).select(key, *attrs)
    return keep_best(existing.select(key, *attrs).unionByName(lines), [key], rank_by, attrs)


def _sites(existing: DataFrame, batch: DataFrame, prefix: str, attrs: list[str],
           id_col: str) -> DataFrame:
    """Stores or suppliers: survivors per natural key, old ids kept, new ids appended."""
    lines = batch.where(F.col(f"{prefix}_name").isNotNull()).select(
        F.col(f"{prefix}_name").alias("key_name"), F.col(f"{prefix}_city").alias("key_city"),
        F.col(f"{prefix}_country").alias("key_country"), *attrs)
    best = keep_best(existing.select(*SITE_KEYS, *attrs).unionByName(lines), SITE_KEYS,
                     f"{prefix}_email", attrs)
    ids = _new_values(existing.select(id_col, *SITE_KEYS), best, SITE_KEYS, id_col)
    cond = [best[k].eqNullSafe(ids[k]) for k in SITE_KEYS]
    return best.join(ids, cond, "inner").select(id_col, *[best[k] for k in SITE_KEYS],
                                                *[best[a] for a in attrs])


STORE_RAW = ["store_location", "store_state", "store_phone", "store_email"]
SUPPLIER_RAW = ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address"]


def empty_state(spark: SparkSession) -> MemberState:
    raw = spark.createDataFrame([], schemas.RAW_SCHEMA)
    id_of = {"customers": "sale_customer_id", "sellers": "sale_seller_id",
             "products": "sale_product_id"}
    t = {
        "countries": spark.createDataFrame([], "country_id bigint, country_name string"),
        "pet_types": spark.createDataFrame([], "pet_type_id bigint, pet_type_name string"),
        "categories": spark.createDataFrame(
            [], "category_id bigint, product_category string, pet_category string"),
        "cities": spark.createDataFrame(
            [], "city_id bigint, city_name string, country_name string"),
        "customers": raw.select(id_of["customers"], *CUSTOMER_ATTRS),
        "sellers": raw.select(id_of["sellers"], *SELLER_ATTRS),
        "products": raw.select(id_of["products"], *PRODUCT_ATTRS),
        "stores": raw.select(F.lit(None).cast("bigint").alias("store_id"),
                             *[F.lit(None).cast("string").alias(k) for k in SITE_KEYS],
                             *STORE_RAW),
        "suppliers": raw.select(F.lit(None).cast("bigint").alias("supplier_id"),
                                *[F.lit(None).cast("string").alias(k) for k in SITE_KEYS],
                                *SUPPLIER_RAW),
    }
    return MemberState(spark, t, [], 0)


def merge(state: MemberState, batch: DataFrame) -> MemberState:
    """Upsert the members named by ``batch`` and append its fact rows.

    The members that get new ids are independent of each other, so their
    numbering jobs are submitted together; the fact rows follow, since they
    need the store and supplier ids.
    """
    city_pairs = batch.select(F.explode(F.array(
        F.struct(F.col("store_city").alias("city_name"), F.col("store_country").alias("country_name")),
        F.struct(F.col("supplier_city").alias("city_name"),
                 F.col("supplier_country").alias("country_name")))).alias("p")).select(
        "p.city_name", "p.country_name").where(F.col("city_name").isNotNull())
    numbered = in_parallel({
        "countries": lambda: _new_values(
            state["countries"],
            batch.select(F.explode(F.array(*[F.col(c) for c in warehouse.COUNTRY_COLUMNS]))
                         .alias("country_name")).where(F.col("country_name").isNotNull()),
            ["country_name"], "country_id"),
        "pet_types": lambda: _new_values(
            state["pet_types"], batch.select(F.col("customer_pet_type").alias("pet_type_name"))
            .where(F.col("pet_type_name").isNotNull()), ["pet_type_name"], "pet_type_id"),
        "categories": lambda: _new_values(
            state["categories"],
            batch.select("product_category", "pet_category").dropna(how="all"),
            ["product_category", "pet_category"], "category_id"),
        "cities": lambda: _new_values(state["cities"], city_pairs, ["city_name", "country_name"],
                                      "city_id"),
        "stores": lambda: _sites(state["stores"], batch, "store", STORE_RAW, "store_id"),
        "suppliers": lambda: _sites(state["suppliers"], batch, "supplier", SUPPLIER_RAW,
                                    "supplier_id"),
    })
    countries, pet_types, categories, cities, stores, suppliers = (
        numbered[k] for k in ("countries", "pet_types", "categories", "cities", "stores",
                              "suppliers"))
    new_fact = warehouse.build_sales_fact(
        batch, stores.select(*SITE_KEYS, "store_id"), suppliers.select(*SITE_KEYS, "supplier_id"),
        raw_is_scan=False)
    new_fact = new_fact.withColumn("sale_id", F.col("sale_id") + F.lit(state.max_sale_id))
    return MemberState(state.spark, {
        "countries": countries, "pet_types": pet_types, "categories": categories,
        "cities": cities,
        "customers": _survivors(state["customers"], batch, "sale_customer_id", "customer_email",
                                CUSTOMER_ATTRS),
        "sellers": _survivors(state["sellers"], batch, "sale_seller_id", "seller_email",
                              SELLER_ATTRS),
        "products": _survivors(state["products"], batch, "sale_product_id", "product_name",
                               PRODUCT_ATTRS),
        "stores": stores, "suppliers": suppliers,
    }, state.fact_parts, state.max_sale_id, new_fact)


def write_state(state: MemberState, folder: str) -> tuple[MemberState, str]:
    """Write a new version folder: member tables, the new fact part, a manifest.

    Returns the state read back from storage and the version folder. The
    manifest is written last, so a version without one is incomplete and
    never read.
    """
    version = f"{folder.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    parts, max_id = list(state.fact_parts), state.max_sale_id

    def write(name: str):
        return lambda: state[name].write.mode("errorifexists").parquet(f"{version}/{name}")

    def write_fact():
        observed = Observation()
        state.new_fact.observe(observed, F.max("sale_id").alias("max_id")).write.mode(
            "errorifexists").parquet(f"{version}/fact_part")
        return observed.get["max_id"]

    tasks = {name: write(name) for name in STATE_TABLES}
    if state.new_fact is not None:
        tasks["fact"] = write_fact
    done = in_parallel(tasks)
    if state.new_fact is not None:
        parts.append(f"{version}/fact_part")
        max_id = max(max_id, int(done["fact"] or 0))
    storage.create_text(state.spark, f"{version}/_manifest.json",
                        json.dumps({"fact_parts": parts, "max_sale_id": max_id}))
    return read_state(state.spark, version), version


def read_state(spark: SparkSession, version: str) -> MemberState:
    manifest = json.loads(storage.read_text(spark, f"{version}/_manifest.json"))
    tables = {n: spark.read.parquet(f"{version}/{n}") for n in STATE_TABLES}
    return MemberState(spark, tables, manifest["fact_parts"], int(manifest["max_sale_id"]))


def snowflake_of(state: MemberState) -> dict[str, DataFrame]:
    """The ten published tables of a member state."""
    countries = state["countries"]
    cities = resolve(state["cities"], countries, [("country_name", "country_name")],
                     ["country_id"])
    city_lookup = cities.select("city_id", "city_name", "country_name")

    def site(members: DataFrame, raw: list[str], rename: dict[str, str], id_col: str):
        placed = resolve(members, city_lookup, [("key_city", "city_name"),
                                                ("key_country", "country_name")], ["city_id"])
        return placed.select(id_col, F.col("key_name").alias("name"),
                             *[F.col(c).alias(rename[c]) for c in raw], "city_id")

    tables = {
        "dim_country": countries,
        "dim_city": cities,
        "dim_pet_type": state["pet_types"],
        "dim_customer": warehouse.build_dim_customer(
            _as_lines(state["customers"]), countries, state["pet_types"]),
        "dim_seller": warehouse.build_dim_seller(_as_lines(state["sellers"]), countries),
        "dim_supplier": site(state["suppliers"], SUPPLIER_RAW, warehouse.SUPPLIER_ATTRS,
                             "supplier_id"),
        "dim_store": site(state["stores"], STORE_RAW, warehouse.STORE_ATTRS, "store_id"),
        "dim_category": state["categories"],
        "dim_product": warehouse.build_dim_product(_as_lines(state["products"]),
                                                   state["categories"]),
        "sales_fact": state["fact"],
    }
    return {n: df.select(*[F.col(c).cast(t) for c, t in schemas.SNOWFLAKE[n]])
            for n, df in tables.items()}


def _as_lines(members: DataFrame) -> DataFrame:
    """Survivor rows in raw-line shape (missing raw columns NULL), one per id."""
    present = set(members.columns)
    return members.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
        for c, t, _ in schemas.RAW_COLUMNS])
