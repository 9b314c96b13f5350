"""Refresh the penny-coin watch list from the instrument catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.operators.filters import penny_universe
from marketfold.plans.warehouse import Warehouse
from marketfold.profiles import PENNY_COIN
from marketfold.session import fixed
from marketfold.sources.catalog import catalog_pairs


def universe_refresh(spark: SparkSession, landed: str, wh: Warehouse) -> DataFrame:
    """Replace the type '3' targets with the screened pairs; return the whole watch list."""
    new = fixed(penny_universe(catalog_pairs(spark, landed)))
    table = wh.table("watch_targets")
    table.replace_partition(PENNY_COIN, new)
    return table.read()
