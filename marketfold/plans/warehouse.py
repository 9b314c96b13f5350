"""The tables a deployment keeps, and how they are seeded from landed exports.

A :class:`Warehouse` is a root folder holding the keyed stores the jobs
maintain: the three feature tables and the prediction table (partitioned by
date), the watch list (partitioned by market type), the label table and the
model registry.  ``seed`` copies the tables of an exported snapshot that a job
will change (dates as ``YYYYMMDD`` text) into the internal form (dates as DATE)
with one Spark write per table; the others are read from the snapshot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold import schemas
from marketfold.operators.store import ParquetTable
from marketfold.sources import tables as src

FEATURE_TABLES = ("stock_feature", "top_coin_feature", "penny_coin_feature")

# name: (schema, key, partition column)
LAYOUT = {
    "stock_feature": (schemas.STOCK_FEATURES, ["date", "symbol"], "date"),
    "top_coin_feature": (schemas.STOCK_FEATURES, ["date", "symbol"], "date"),
    "penny_coin_feature": (schemas.PENNY_FEATURES, ["date", "symbol"], "date"),
    "prediction_results": (schemas.PREDICTIONS, ["symbol", "date", "version", "type"], "date"),
    "watch_targets": (schemas.TARGETS, ["symbol", "type"], "type"),
    "trade_labels": (schemas.LABELS, ["symbol", "date", "type"], "type"),
    "model_registry": (schemas.MODEL_REGISTRY, ["model_name", "version"], "type"),
}


class Warehouse:
    """Keyed Parquet stores under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed = None

    def table(self, name: str) -> ParquetTable:
        schema, key, part = LAYOUT[name]
        required = key + (["prediction"] if name == "prediction_results" else [])
        return ParquetTable(self.spark, f"{self.root}/{name}", schema, key, part, required)

    def read(self, name: str) -> DataFrame:
        """The table as it stands; one that was not seeded comes from the snapshot."""
        table = self.table(name)
        if self.landed and not table.exists():
            return landed_internal(self.spark, self.landed, name)
        return table.read()

    def seed(self, landed: str, names) -> "Warehouse":
        """Create the named stores from an exported snapshot under ``landed``.

        The tables are independent, so their writes run as concurrent jobs.
        """
        names, self.landed = list(names), landed

        def one(name: str) -> None:
            self.table(name).create(landed_internal(self.spark, landed, name))

        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(one, names))
        return self


def landed_internal(spark: SparkSession, landed: str, name: str) -> DataFrame:
    """A landed snapshot table in its internal form (dates parsed)."""
    if name in FEATURE_TABLES:
        return src.read_features(spark, landed, name)
    if name == "prediction_results":
        return src.read_predictions(spark, landed)
    if name == "trade_labels":
        return src.read_labels(spark, landed)
    if name == "watch_targets":
        return src.read_targets(spark, landed)
    if name == "model_registry":
        return src.read_registry(spark, landed)
    raise ValueError(f"no stored form for {name!r}")


def with_text_date(df: DataFrame) -> DataFrame:
    """Render ``date`` back to ``YYYYMMDD`` text for export."""
    return df.withColumn("date", F.date_format("date", "yyyyMMdd"))
