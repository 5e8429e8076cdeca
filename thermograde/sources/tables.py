"""Scans of the inspection tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermograde import schemas


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table ``<base_dir>/<name>.<fmt>`` with its declared schema."""
    schema = schemas.TABLES[name]
    path = os.path.join(base_dir, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(base_dir, name)
    return spark.read.schema(schema).format(fmt).load(path)


class Tables:
    """Lazily opened tables of one data folder.

    Each attribute is a DataFrame over the Parquet scan; nothing is read
    until an action runs, and filters and column choices reach the scan.
    Individual tables can be replaced, for example with a curated copy or a
    materialised equipment view.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet", overrides: dict | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with ``name`` replaced by ``df``."""
        copy = Tables(self.spark, self.base_dir, self.fmt, {**self._cache, name: df})
        copy._small = {k: v for k, v in self._small.items() if k != name}
        return copy

    def is_small(self, name: str) -> bool:
        """Whether table ``name`` holds at most the broadcast bound of rows (checked once per set).

        The fixed dimension tables are checked together in one job: each
        contributes at most bound + 1 rows to a grouped count.
        """
        from pyspark.sql import functions as F

        from thermograde.operators.common import BROADCAST_MAX_ROWS

        if name not in self._small:
            names = [name] + [n for n in schemas.FIXED_TABLES if n != name and n not in self._small]
            parts = [
                self.table(n).limit(BROADCAST_MAX_ROWS + 1).select(F.lit(n).alias("t")) for n in names
            ]
            probe = parts[0]
            for p in parts[1:]:
                probe = probe.unionByName(p)
            counts = {r["t"]: r["n"] for r in probe.groupBy("t").agg(F.count("*").alias("n")).collect()}
            for n in names:
                self._small[n] = counts.get(n, 0) <= BROADCAST_MAX_ROWS
        return self._small[name]

    def broadcast_if_small(self, df: DataFrame, *names: str) -> DataFrame:
        """Hint a broadcast of ``df``, derived from tables ``names`` (filters, projections,
        joins and aggregates of them), when each of those tables is proven small; a
        derived side has at most as many rows as the product of its bases' bounds.
        """
        from pyspark.sql import functions as F

        return F.broadcast(df) if all(self.is_small(n) for n in names) else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES and name != "equipment_view":
            raise AttributeError(name)
        if name == "equipment_view":
            return self.equipment_view_df()
        return self.table(name)

    def equipment_view_df(self) -> DataFrame:
        """The flattened equipment tree, built once per table set."""
        if "equipment_view" not in self._cache:
            from thermograde.operators.hierarchy import equipment_view

            self._cache["equipment_view"] = equipment_view(self)
        return self._cache["equipment_view"]
