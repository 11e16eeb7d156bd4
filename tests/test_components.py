from __future__ import annotations

from shopflake.operators.components import components


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(7, 200), (9, 9)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 5 for k in range(5, 40)}, 200: 5}
