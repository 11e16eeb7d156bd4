"""Report marts kept current as sales arrive, without reading earlier sales again.

Everything the eighteen marts need from the sale fact is a sum or a count per product, customer, store,
supplier, month, or supplier and product. Such rollups can be added up: those of a new delivery are
merged into those so far, and the marts are computed from the result. It grows with the number of
members, not of sales, and distinct customers stay exact, as each has a row. Sales may come late and in
any order; how they are split into deliveries makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflake import schemas
from shopflake.plans import pipeline
from shopflake.plans.batch_log import BatchLog
from shopflake.plans.rollups import Rollups, merged


class CurrentMarts:
    """The marts of all deliveries added under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._log = BatchLog(spark, root)

    def add(self, delivery: str, sales: DataFrame, dimensions: dict[str, DataFrame]) -> pipeline.Run:
        """Bring the marts up to date with ``sales``; returns the run that holds them.

        ``delivery`` names these rows. Adding it again after it was added, or after a stop, counts once.
        """
        done = self._log.find(delivery)
        if done:
            return done
        before, run = self._log.latest(), self._log.begin(delivery)
        if run.finished("fact_rollups") is None:
            rollups = Rollups.shared(sales).shared_table
            if before:
                rollups = merged(rollups.unionByName(before.read("fact_rollups")))
            run.write("fact_rollups", rollups, split_by=["grain_id"])
        pipeline.publish_marts({**dimensions, "sales_fact": sales}, run)
        self._log.add(run, ["fact_rollups", *[f"report_{m}" for m in schemas.MARTS]])
        return run

    def read(self, mart: str) -> DataFrame:
        """The present state of ``mart``, for example ``time_revenue_by_year``."""
        latest = self._log.latest()
        if latest is None:
            raise FileNotFoundError("no delivery was added yet")
        return latest.read(f"report_{mart}")
