from __future__ import annotations

import pytest

from conftest import data_dir
from shopflake import schemas
from shopflake.plans import marts
from shopflake.plans.current_marts import CurrentMarts
from shopflake.sources.tables import read_snowflake


def _rows(df):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("parts", [["sale_id % 3 = 1", "false", "sale_id % 3 <> 1"], ["false", "true"]])
def test_marts_equal_those_of_all_sales_however_they_are_split(spark, scratch_dir, parts):
    tables = read_snowflake(spark, data_dir("odd"))
    sales = tables["sales_fact"]
    current = CurrentMarts(spark, scratch_dir)
    for k, part in enumerate(parts):
        current.add(f"d{k}", sales.where(part), tables)
    current.add("d0", sales, tables)  # sent again: counts once
    for name in schemas.MARTS:
        assert _rows(current.read(name)) == _rows(marts.compute_mart(name, tables)), name


def test_a_delivery_that_stopped_counts_once(spark, scratch_dir, monkeypatch):
    tables = read_snowflake(spark, data_dir("odd"))
    current = CurrentMarts(spark, scratch_dir)
    early, late = (tables["sales_fact"].where(w) for w in ("sale_id % 2 = 0", "sale_id % 2 <> 0"))
    current.add("early", early, tables)
    with monkeypatch.context() as m:
        m.setattr(current._log, "add", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current.add("late", late, tables)
    name = "time_monthly_yearly_trends"
    assert _rows(current.read(name)) == _rows(marts.compute_mart(name, {"sales_fact": early}))
    current.add("late", late, tables)
    assert _rows(current.read(name)) == _rows(marts.compute_mart(name, {"sales_fact": early.union(late)}))
