"""Every query with reference SQL equals that independent DuckDB query.

Runs on the sf0.01 sample and on the small folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from sql_check import SQL_DIR, assert_matches_sql, reference_sql
from shopflake import jobs, schemas

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_matches_sql(df, path, reference_sql(name))


def test_mart_schemas_are_declared(spark, sf001):
    for name in schemas.MARTS:
        df = getattr(jobs, name)(spark, sf001)
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in schemas.mart_schema(name).fields]
        assert got == want, name
