"""Members and sales here are made up for the tests."""

from __future__ import annotations

import pytest

from shopflake import schemas
from shopflake.plans import batch_check


def _table(spark, name, rows):
    """Rows of ``name`` from dicts of the columns that matter."""
    columns = [c for c, _ in schemas.SNOWFLAKE[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 schemas.struct(schemas.SNOWFLAKE[name]))


def _batch(spark, **tables):
    return {name: _table(spark, name, rows) for name, rows in tables.items()}


@pytest.fixture()
def store(spark, scratch_dir):
    store = batch_check.GrowingWarehouse(spark, scratch_dir)
    store.add("so-far", _batch(
        spark, dim_country=[{"country_id": 1, "country_name": "Peru"}],
        dim_customer=[{"customer_id": c, "country_id": 99} for c in (1, 2, 3)],
        sales_fact=[{"sale_id": s, "customer_id": 77} for s in range(1, 200)]))
    return store


def _counts(store):
    return {t: n for t, df in store.tables().items() if (n := df.count())}


def test_faults_of_a_batch_are_listed_and_the_warehouse_stays(spark, store):
    batch = _batch(
        spark, dim_country=[{"country_id": 2, "country_name": "Peru"}, {"country_id": 3}],
        dim_customer=[{"customer_id": 3, "country_id": 1}, {"customer_id": 4, "country_id": 5},
                      {"customer_id": 5, "country_id": 2}],
        sales_fact=[{"sale_id": 7, "customer_id": 9, "store_id": 1}, {"sale_id": 500, "customer_id": 4},
                    {"sale_id": 501, "customer_id": 1}, {"sale_id": 501}, {"customer_id": 2}])
    before = _counts(store)
    assert sorted(map(tuple, store.append("new", batch).collect()), key=str) == sorted([
        ("dim_country", 2, "country_name", "key_taken"), ("dim_country", 3, "country_name", "missing_value"),
        ("dim_customer", 3, "customer_id", "key_taken"), ("dim_customer", 4, "country_id", "missing_reference"),
        ("sales_fact", 7, "sale_id", "key_taken"), ("sales_fact", 7, "customer_id", "missing_reference"),
        ("sales_fact", 7, "store_id", "missing_reference"), ("sales_fact", 501, "sale_id", "key_repeated"),
        ("sales_fact", None, "sale_id", "missing_value")], key=str)
    assert _counts(store) == before == {"dim_country": 1, "dim_customer": 3, "sales_fact": 199}


def test_a_batch_that_fits_is_added_once(spark, store):
    batch = _batch(spark, dim_customer=[{"customer_id": 4, "country_id": 1}],
                   sales_fact=[{"sale_id": 500, "customer_id": 4}, {"sale_id": 501, "customer_id": 1}])
    for _ in range(2):
        assert store.append("new", batch).count() == 0
        assert _counts(store) == {"dim_country": 1, "dim_customer": 4, "sales_fact": 201}
    assert store.append("again", batch).where("reason = 'key_taken'").count() == 3
    assert store.append("nothing", _batch(spark, sales_fact=[])).count() == 0


def test_only_ranges_around_the_wanted_keys_are_read(spark):
    table, wanted = spark.range(100_000), spark.range(50_000, 50_010).union(spark.range(7, 8))
    near = batch_check.within_reach(table, "id", wanted)
    assert near.join(wanted, "id").count() == 11 and near.count() < 1000
