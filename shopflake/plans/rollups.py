"""Per-grain aggregates of the sale fact, shared by the marts.

Every mart needs the fact summed at one grain: per product, customer, store,
supplier, calendar month, or (supplier, product). The measures are the same
at every grain: units (sum of quantity), revenue (sum of total price), sale
rows, and rows with a total.

* :meth:`Rollups.of` computes a grain on demand with a plain ``groupBy``, so
  a single mart scans the fact once for its own grain.
* :meth:`Rollups.shared` computes all grains in one ``GROUPING SETS``
  aggregate: one scan of the fact, partial aggregation map-side, one
  shuffle of small per-grain rows. Publishing all marts reads the fact once
  instead of once per mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS: dict[str, list[str]] = {
    "product": ["product_id"],
    "customer": ["customer_id"],
    "store": ["store_id"],
    "supplier": ["supplier_id"],
    "month": ["year", "month"],
    "supplier_product": ["supplier_id", "product_id"],
}
KEYS = ["product_id", "customer_id", "store_id", "supplier_id", "year", "month"]


def _measures():
    return [F.sum("quantity").cast("bigint").alias("qty"),
            F.sum("total_price").cast("decimal(20,2)").alias("rev"),
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count("total_price").cast("bigint").alias("n_priced")]


def _keyed(fact: DataFrame) -> DataFrame:
    return fact.select("product_id", "customer_id", "store_id", "supplier_id",
                       F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                       "quantity", "total_price")


def merged(shared: DataFrame) -> DataFrame:
    """Rows of several shared tables (see :meth:`Rollups.shared`) added up to one."""
    return shared.groupBy(*KEYS, "grain_id").agg(
        F.sum("qty").cast("bigint").alias("qty"), F.sum("rev").cast("decimal(20,2)").alias("rev"),
        F.sum("n").cast("bigint").alias("n"), F.sum("n_priced").cast("bigint").alias("n_priced"))


class Rollups:
    """The fact at each grain: ``keys..., qty, rev, n, n_priced``."""

    def __init__(self, fact: DataFrame, shared: DataFrame | None = None):
        self.fact = fact
        self._shared = shared
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, fact_or_rollups: "DataFrame | Rollups") -> "Rollups":
        if isinstance(fact_or_rollups, Rollups):
            return fact_or_rollups
        return cls(fact_or_rollups)

    @classmethod
    def shared(cls, fact: DataFrame) -> "Rollups":
        """All grains from one grouping-sets aggregate (lazy; materialise it to reuse)."""
        sets = [[F.col(k) for k in keys] for keys in GRAINS.values()]
        agg = _keyed(fact).groupingSets(sets, *[F.col(k) for k in KEYS]).agg(
            *_measures(), F.grouping_id(*[F.col(k) for k in KEYS]).alias("grain_id"))
        return cls(fact, agg)

    @property
    def shared_table(self) -> DataFrame | None:
        return self._shared

    def grain(self, name: str) -> DataFrame:
        if name not in self._cache:
            keys = GRAINS[name]
            if self._shared is None:
                df = _keyed(self.fact).groupBy(*keys).agg(*_measures())
            else:
                # grouping_id bit i (from the left, of len(KEYS)) is 1 when KEYS[i] is rolled up
                gid = sum(1 << (len(KEYS) - 1 - i) for i, k in enumerate(KEYS) if k not in keys)
                df = self._shared.where(F.col("grain_id") == gid).select(
                    *keys, "qty", "rev", "n", "n_priced")
            if "year" in keys:
                df = df.withColumns({"year": F.col("year").cast("int"),
                                     "month": F.col("month").cast("int")})
            self._cache[name] = df
        return self._cache[name]

    product = property(lambda self: self.grain("product"))
    customer = property(lambda self: self.grain("customer"))
    store = property(lambda self: self.grain("store"))
    supplier = property(lambda self: self.grain("supplier"))
    month = property(lambda self: self.grain("month"))
    supplier_product = property(lambda self: self.grain("supplier_product"))
