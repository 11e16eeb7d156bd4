"""Merging a batch into an existing snowflake equals normalising everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from shopflake.plans import incremental, pipeline, warehouse
from shopflake.sources.tables import read_table


def _by_natural_key(tables):
    """Tables with generated ids replaced by natural keys, as sorted row strings."""
    country = tables["dim_country"]
    city = tables["dim_city"].join(country, "country_id", "left").select(
        "city_id", "city_name", "country_name")
    store = tables["dim_store"].join(city, "city_id", "left").drop("store_id", "city_id")
    supplier = tables["dim_supplier"].join(city, "city_id", "left").drop("supplier_id", "city_id")
    customer = (tables["dim_customer"].join(country, "country_id", "left")
                .join(tables["dim_pet_type"], "pet_type_id", "left")
                .drop("country_id", "pet_type_id"))
    product = tables["dim_product"].join(tables["dim_category"], "category_id", "left").drop(
        "category_id")
    fact = tables["sales_fact"].drop("sale_id", "store_id", "supplier_id")
    out = {}
    for name, df in {"store": store, "supplier": supplier, "customer": customer,
                     "product": product, "fact": fact, "city": city.drop("city_id")}.items():
        out[name] = sorted(str(tuple(r)) for r in df.collect())
    return out


def test_merge_equals_full_normalisation_and_keeps_ids(spark, scratch_dir):
    raw = read_table(spark, data_dir("odd"), "mock_data")
    # made-up split of the sample into an earlier load and a later batch
    earlier = raw.where(F.col("sale_date").isNull() | (F.col("sale_date") < "2022-06-01"))
    later = raw.where(F.col("sale_date") >= "2022-06-01")
    first, _ = incremental.write_state(
        incremental.merge(incremental.empty_state(spark), earlier), scratch_dir)
    before = incremental.snowflake_of(first)
    merged, _ = incremental.write_state(incremental.merge(first, later), scratch_dir)
    after = incremental.snowflake_of(merged)
    pipeline.check_snowflake(after)
    full = warehouse.build_snowflake(raw).tables
    assert {n: df.count() for n, df in after.items()} == {n: df.count() for n, df in full.items()}
    assert _by_natural_key(after) == _by_natural_key(full)
    # members and fact rows present before the merge keep their ids
    for table, key in (("dim_store", "store_id"), ("dim_country", "country_id")):
        old = before[table].select(key, *[c for c in before[table].columns
                                          if c.endswith("name")])
        new = after[table].select(*old.columns)
        assert old.join(new, old.columns, "left_anti").count() == 0
    from collections import Counter
    old_rows = Counter(tuple(r) for r in before["sales_fact"].collect())
    new_rows = Counter(tuple(r) for r in after["sales_fact"].collect())
    assert not old_rows - new_rows
