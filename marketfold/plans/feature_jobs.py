"""Feature jobs: backfill features for labels, and refresh one run date for the watch list.

Both compute a batch of feature rows, cut its lineage with a checkpoint
(in the shared checkpoint folder) so the batch is fixed before the table it
was derived from changes, then merge it into the market's feature table:

* backfill: labels with no feature row yet become requests; new rows are
  upserted by (date, symbol), so a rerun or a restart adds nothing twice;
* daily, stocks: every stock target (any status) is a request for the run
  date, and the batch replaces that date entirely, even when empty;
* daily, coins: every target of the market is a request; rows (dated by each
  request's as-of anchor bar) are upserted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators.filters import daily_requests, require_rows
from marketfold.operators.joins import missing_labels_of
from marketfold.plans.features import coin_features, stock_features
from marketfold.plans.warehouse import Warehouse
from marketfold.profiles import PENNY_COIN, STOCK, STOCK_LOOKBACK_DAYS, TOP_COIN, profile
from marketfold.session import fixed
from marketfold.sources.equity import PRICE_FIELDS, equity_bars_between
from marketfold.sources.klines import base_asset, kline_bars_from_payloads
from marketfold.sources.tables import read_landed


def build_features(spark: SparkSession, landed: str, market: str, requests: DataFrame,
                   start: _dt.date | None = None, end: _dt.date | None = None,
                   bars: DataFrame | None = None) -> DataFrame:
    """Feature rows of a market for ``requests`` (symbol, date).

    Bars come from ``bars`` when given (for example the bar tables the stream
    ingest keeps current), else they are cleaned from the landed fetches.  For
    stocks, ``start`` and ``end`` (the request date range) bound the bars read
    to ``start - 200 days .. end``.
    """
    lo = start - _dt.timedelta(days=STOCK_LOOKBACK_DAYS) if start else None
    if market == STOCK:
        if bars is None:
            bars = equity_bars_between(spark, landed, lo, end)
        elif lo is not None:
            bars = bars.where(F.col("date").between(F.lit(lo), F.lit(end)))
        return stock_features(bars.select("symbol", "date", *PRICE_FIELDS), requests)
    if market in (TOP_COIN, PENNY_COIN):
        if bars is None:
            # parse the payloads of requested coins only
            payloads = read_landed(spark, landed, "kline_payloads")
            wanted = requests.select(F.col("symbol").alias("_symbol")).distinct()
            bars = kline_bars_from_payloads(payloads.join(wanted, base_asset("pair") == F.col("_symbol"), "left_semi"))
        return coin_features(bars.select("symbol", "date", *PRICE_FIELDS), requests,
                             close_to_sma=profile(market).uses_close_to_sma)
    raise ValueError(f"unknown market type {market!r}")


def _date_range(df: DataFrame) -> tuple:
    r = df.agg(F.min("date"), F.max("date")).first()
    return r[0], r[1]


def feature_backfill(spark: SparkSession, landed: str, wh: Warehouse, market: str,
                     bars: DataFrame | None = None) -> DataFrame:
    """Build and upsert features for the market's labels that have none; return the new rows."""
    prof = profile(market)
    table = wh.table(prof.feature_table)
    labels = wh.read("trade_labels")
    missing = missing_labels_of(labels, table.read(), market).select("symbol", "date")
    missing = fixed(missing.where(F.col("date").isNotNull()))
    start, end = _date_range(missing)
    if start is None:
        return spark.createDataFrame([], table.schema)
    batch = fixed(build_features(spark, landed, market, missing, start, end, bars))
    table.upsert(batch)
    return batch


def daily_features(spark: SparkSession, landed: str, wh: Warehouse, market: str,
                   run_date: _dt.date, bars: DataFrame | None = None) -> DataFrame:
    """Build one run date's features for every target of the market and store them."""
    prof = profile(market)
    targets = wh.read("watch_targets")
    req = require_rows(daily_requests(targets, run_date, [market]), f"targets of market {market}")
    batch = fixed(build_features(spark, landed, market, req.select("symbol", "date"),
                                 run_date, run_date, bars))
    table = wh.table(prof.feature_table)
    if prof.daily_write == "replace_date":
        table.replace_partition(run_date, batch)
    else:
        table.upsert(batch)
    return batch
