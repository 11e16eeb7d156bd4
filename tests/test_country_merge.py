from __future__ import annotations

import pytest

from conftest import data_dir
from shopflake import schemas
from shopflake.plans import country_merge, pipeline
from shopflake.sources.tables import read_tables


def _merge(spark, tables, root):
    run = pipeline.Run.start(spark, root, {"made up": root})
    found = country_merge.merge_country_variants(tables, run)
    return sorted(map(tuple, found.collect())), {name: run.read(name) for name in country_merge.TABLES}


def _made_up(spark):
    """A made-up warehouse: three ways to write one country, and two cities that become one."""
    rows = {
        "dim_country": [(4, "Côte  d'Ivoire"), (2, "cote d'ivoire "), (9, "COTE D'IVOIRE"), (5, "Peru"), (6, " Chile")],
        "dim_city": [(1, "Bouaké", 9), (2, "Bouaké", 4), (3, "Bouake", 4), (4, "Lima", 5), (5, "Lima", None),
                     (6, "Lima", None)],
        "dim_customer": [(k, *[None] * 7, c, None) for k, c in enumerate([4, 9, 2, 5, None, 77])],
        "dim_seller": [(1, *[None] * 4, 9)],
        "dim_store": [(k, *[None] * 5, c) for k, c in enumerate([1, 2, 2, 3, 6, None])],
        "dim_supplier": [(1, *[None] * 5, 2)],
    }
    return {n: spark.createDataFrame(r, schemas.struct(schemas.SNOWFLAKE[n])) for n, r in rows.items()}


def test_variants_and_their_cities_merge(spark, scratch_dir):
    found, after = _merge(spark, _made_up(spark), scratch_dir)
    assert found == [("dim_city", 2, 1, 3), ("dim_country", 4, 2, 3), ("dim_country", 9, 2, 3)]
    assert {tuple(r) for r in after["dim_country"].collect()} == {(2, "cote d'ivoire "), (5, "Peru"), (6, " Chile")}
    assert {tuple(r) for r in after["dim_city"].collect()} == {
        (1, "Bouaké", 2), (3, "Bouake", 2), (4, "Lima", 5), (5, "Lima", None), (6, "Lima", None)}
    assert [r.country_id for r in after["dim_customer"].orderBy("customer_id").collect()] == [2, 2, 2, 5, None, 77]
    assert [r.city_id for r in after["dim_store"].orderBy("store_id").collect()] == [1, 1, 1, 3, 6, None]


def test_names_that_agree():
    same = ["São Tomé", "SAO  TOME", " são tomé ", "são\u3000tomé"]
    assert {country_merge.plain_name(n) for n in same} == {"sao tome"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_a_second_run_merges_nothing_and_no_member_is_lost(spark, scratch_dir, scale):
    before = read_tables(spark, data_dir(scale), country_merge.TABLES)
    found, after = _merge(spark, before, scratch_dir + "/first")
    assert found
    for name in ("dim_customer", "dim_seller", "dim_store", "dim_supplier"):
        assert after[name].count() == before[name].count()
    assert after["dim_city"].count() == before["dim_city"].count() - sum(r[0] == "dim_city" for r in found)
    assert _merge(spark, after, scratch_dir + "/second")[0] == []


def test_nothing_is_published_if_a_check_fails(spark, scratch_dir):
    tables = _made_up(spark)
    tables["dim_seller"] = tables["dim_seller"].unionByName(tables["dim_seller"])
    with pytest.raises(pipeline.IntegrityError, match="1 violations"):
        _merge(spark, tables, scratch_dir)
    with pytest.raises(FileNotFoundError):
        pipeline.current_run(spark, scratch_dir)
