"""Projections, filters and predicates over labels, targets, features and predictions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.profiles import MARKET_TYPES, PENNY_COIN, SIGNAL_LIMIT, STOCK_SENTINEL


def label_lookup(labels: DataFrame, symbol: str | None = None, date=None,
                 market: str | None = None) -> DataFrame:
    """Labels equal to every given field (exact match; all matches returned)."""
    cond = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == F.lit(symbol))
    if date is not None:
        cond = cond & (F.col("date") == F.lit(date))
    if market is not None:
        cond = cond & (F.col("type") == F.lit(market))
    return labels.where(cond)


def targets_of(targets: DataFrame, market: str, active_only: bool = False) -> DataFrame:
    t = targets.where(F.col("type") == F.lit(market))
    return t.where(F.col("status") == 1) if active_only else t


def daily_requests(targets: DataFrame, run_date: _dt.date, markets=MARKET_TYPES) -> DataFrame:
    """Every target of the given markets, whatever its status, stamped with the run date."""
    return targets.where(F.col("type").isin(list(markets))).select(
        "symbol", "type", F.lit(run_date).cast("date").alias("date")).distinct()


class NoRows(ValueError):
    """A job has nothing to work on."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (a market with no targets cannot run)."""
    if df.limit(1).isEmpty():
        raise NoRows(f"no rows: {what}")
    return df


def penny_universe(pairs: DataFrame, max_tick: float = 0.0001) -> DataFrame:
    """Screen catalogue pairs for penny coins and emit active type '3' watch-list rows.

    Kept: status ``TRADING``, quote ``USDT``, spot trading allowed (NULL fails),
    a price filter and a lot-size filter present, tick size at most ``max_tick``
    (a missing size counts as 0), and not the lot sizes (1, 1, 10000000)
    together.  A pair lacking a filter is excluded, never an error.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    lot_is_default = (z("min_qty") == 1) & (z("step_size") == 1) & (z("max_qty") == 10000000)
    keep = ((F.col("status") == "TRADING") & (F.col("quoteAsset") == "USDT")
            & F.coalesce(F.col("isSpotTradingAllowed"), F.lit(False))
            & F.col("has_price_filter") & F.col("has_lot_size")
            & (z("tick_size") <= max_tick) & ~lot_is_default)
    return pairs.where(keep).select(
        F.expr("substring(symbol, 1, length(symbol) - 4)").alias("symbol"),
        F.lit(PENNY_COIN).alias("type"), F.lit(1).cast("int").alias("status")).distinct()


def is_missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def complete_cases(df: DataFrame, inputs) -> DataFrame:
    """Rows whose model inputs are all present (neither NULL nor NaN)."""
    cond = F.lit(True)
    for c in inputs:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def sentinel_fill(df: DataFrame, inputs, value: float = STOCK_SENTINEL) -> DataFrame:
    """Replace NULL or NaN model inputs with ``value``; other columns unchanged."""
    filled = {c: F.when(is_missing(c), F.lit(float(value))).otherwise(F.col(c)) for c in inputs}
    return df.withColumns(filled)


def threshold_signals(predictions: DataFrame, run_date, market: str,
                      limit: float = SIGNAL_LIMIT, version: str | None = None) -> DataFrame:
    """Stored predictions of one date and market at or above ``limit`` (NaN never signals)."""
    p = predictions.where((F.col("date") == F.lit(run_date).cast("date"))
                          & (F.col("type") == F.lit(market))
                          & ~F.isnan("prediction") & (F.col("prediction") >= F.lit(limit)))
    return p.where(F.col("version") == version) if version is not None else p
