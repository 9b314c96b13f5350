"""The exchange instrument catalogue, flattened to one row per pair.

Each pair carries an array of filter structs; the screen needs the first
``PRICE_FILTER`` and the first ``LOT_SIZE`` entry (``MARKET_LOT_SIZE`` has the
same fields and is not it).  Higher-order ``filter`` plus ``get`` pick them
inside the row, with no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.sources.tables import read_landed


def first_filter(filters: str, filter_type: str) -> Column:
    """The first entry of ``filters`` whose ``filterType`` equals ``filter_type``, or NULL."""
    return F.get(F.filter(F.col(filters), lambda f: f["filterType"] == F.lit(filter_type)), 0)


def catalog_pairs_from(catalog: DataFrame) -> DataFrame:
    price = first_filter("filters", "PRICE_FILTER")
    lot = first_filter("filters", "LOT_SIZE")
    return catalog.select(
        "symbol", "status", "quoteAsset", "isSpotTradingAllowed",
        price.isNotNull().alias("has_price_filter"),
        price["tickSize"].try_cast("double").alias("tick_size"),
        lot.isNotNull().alias("has_lot_size"),
        lot["minQty"].try_cast("double").alias("min_qty"),
        lot["stepSize"].try_cast("double").alias("step_size"),
        lot["maxQty"].try_cast("double").alias("max_qty"))


def catalog_pairs(spark: SparkSession, base: str) -> DataFrame:
    """One row per catalogue pair with its first price filter and first lot-size filter."""
    return catalog_pairs_from(read_landed(spark, base, "instrument_catalog"))
