"""Indicators at every bar of every symbol's full history (research and backtests).

Bounded-window indicators are window functions over ``partitionBy(symbol)
.orderBy(date)``.  The recursive ones (RSI, MACD, ADX) run once over each
symbol's whole history in the vectorised Arrow kernel
(:func:`marketfold.plans.features.recursive_at` with ``record_all``); the
symbol's bars are collected on the partitioning the window stage already has,
so no shuffle is added, and a group is bounded by the calendar (one bar per
symbol and day).  Index 0 is each symbol's first bar, and a later bar never
changes an earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.indicators import (RECURSIVE_COLUMNS, fold_inputs, with_bar_index,
                                             with_bounded_indicators)
from marketfold.plans.features import recursive_at
from marketfold.profiles import STOCK_FEATURE_COLUMNS
from marketfold.sources.equity import PRICE_FIELDS


def bounded_history(bars: DataFrame, close_to_sma: bool = False) -> DataFrame:
    """Bars with ``bar_index`` and every bounded-window indicator, per symbol."""
    b = bars.select("symbol", "date", *PRICE_FIELDS)
    return with_bounded_indicators(with_bar_index(b, ["symbol"]), ["symbol"], close_to_sma)


def _recursive_rows(b: DataFrame, carry) -> DataFrame:
    """The recursive indicators at every bar of ``b``, with the ``carry`` columns."""
    rows = b.select("*", *fold_inputs(["symbol"]), F.count(F.lit(1)).over(
        Window.partitionBy("symbol")).alias("_len"))
    last = F.when(F.col("bar_index") == F.col("_len") - 1, F.col("_len"))
    return recursive_at(rows, last, record_all=True, carry=tuple(carry))


def recursive_history(bars: DataFrame) -> DataFrame:
    """symbol, date, RSI, MACD, MACD_signal, MACD_hist, ADX at every bar."""
    b = with_bar_index(bars.select("symbol", "date", *PRICE_FIELDS), ["symbol"])
    return _recursive_rows(b, ["date"]).select("symbol", "date", *RECURSIVE_COLUMNS)


def indicator_history(bars: DataFrame) -> DataFrame:
    """All 29 stock feature columns at every bar of every symbol."""
    b = bounded_history(bars)
    carry = ["date", *[c for c in STOCK_FEATURE_COLUMNS if c not in RECURSIVE_COLUMNS]]
    full = _recursive_rows(b, carry)
    return full.select("date", "symbol", *[F.col(c) for c in STOCK_FEATURE_COLUMNS])
