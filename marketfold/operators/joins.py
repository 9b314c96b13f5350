"""Joins between labels, feature tables and the watch list.

Feature tables carry no market type, so labels of a market are matched on
``(symbol, date)`` against that market's own table.  All joins are equi-joins
on the full key; the watch list side of the scoring join is one row per target
and is left to the planner (adaptive execution broadcasts it when its measured
size is small, and shuffles otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.profiles import PENNY_COIN, STOCK, TOP_COIN


def missing_labels(labels: DataFrame, stock: DataFrame, top_coin: DataFrame,
                   penny_coin: DataFrame) -> DataFrame:
    """Labels of each market with no stored feature row on (symbol, date)."""
    parts = []
    for market, feats in ((STOCK, stock), (TOP_COIN, top_coin), (PENNY_COIN, penny_coin)):
        lab = labels.where(F.col("type") == F.lit(market))
        parts.append(lab.join(feats.select("symbol", "date"), ["symbol", "date"], "left_anti"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("symbol", "date", "type", "label")


def missing_labels_of(labels: DataFrame, features: DataFrame, market: str) -> DataFrame:
    lab = labels.where(F.col("type") == F.lit(market))
    return lab.join(features.select("symbol", "date"), ["symbol", "date"], "left_anti")


def training_set(labels: DataFrame, features: DataFrame, market: str, feature_columns) -> DataFrame:
    """Labels of a market joined with their stored feature rows (symbol, date, label, features)."""
    lab = labels.where(F.col("type") == F.lit(market)).select("symbol", "date", "label")
    return lab.join(features, ["symbol", "date"]).select(
        "symbol", "date", "label", *feature_columns)


def scoring_set(features: DataFrame, targets: DataFrame, run_date, market: str,
                feature_columns) -> DataFrame:
    """One date's feature rows of the market's active targets (type, symbol, date, features)."""
    active = targets.where((F.col("type") == F.lit(market)) & (F.col("status") == 1)).select(
        "symbol", "type").distinct()
    day = features.where(F.col("date") == F.lit(run_date).cast("date"))
    return day.join(active, "symbol").select("type", "symbol", "date", *feature_columns)
