"""Feature backfills, daily refreshes, daily scoring and signals over a snapshot.

Each job seeds the tables it changes into a fresh warehouse, runs the library
job there and returns what the job reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators.filters import daily_requests, require_rows
from marketfold.plans import daily, feature_jobs
from marketfold.plans.scoring import market_scores, signal_flags
from marketfold.plans.universe import universe_refresh
from marketfold.profiles import PENNY_COIN, STOCK, TOP_COIN, profile
from marketfold.runs import resolve_run_date, seeded_warehouse
from marketfold.session import fixed
from marketfold.sources.equity import PRICE_FIELDS, equity_bars
from marketfold.sources.tables import read_registry, read_targets


def _backfill(spark: SparkSession, base: str, market: str) -> DataFrame:
    prof = profile(market)
    wh = seeded_warehouse(spark, base, f"{prof.feature_table}_backfill", [prof.feature_table])
    return feature_jobs.feature_backfill(spark, base, wh, market)


def stock_feature_backfill(spark: SparkSession, base: str) -> DataFrame:
    return _backfill(spark, base, STOCK)


def top_coin_feature_backfill(spark: SparkSession, base: str) -> DataFrame:
    return _backfill(spark, base, TOP_COIN)


def penny_coin_feature_backfill(spark: SparkSession, base: str) -> DataFrame:
    return _backfill(spark, base, PENNY_COIN)


def _daily_features(spark: SparkSession, base: str, market: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    prof = profile(market)
    wh = seeded_warehouse(spark, base, f"{prof.feature_table}_daily", [prof.feature_table])
    return feature_jobs.daily_features(spark, base, wh, market, d)


def stock_daily_features(spark: SparkSession, base: str) -> DataFrame:
    return _daily_features(spark, base, STOCK)


def top_coin_daily_features(spark: SparkSession, base: str) -> DataFrame:
    return _daily_features(spark, base, TOP_COIN)


def penny_coin_daily_features(spark: SparkSession, base: str) -> DataFrame:
    return _daily_features(spark, base, PENNY_COIN)


def _daily_scoring(spark: SparkSession, base: str, market: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    prof = profile(market)
    wh = seeded_warehouse(spark, base, f"{prof.feature_table}_scoring", ["prediction_results"])
    return daily.daily_scoring(wh, market, d)


def stock_daily_scoring(spark: SparkSession, base: str) -> DataFrame:
    return _daily_scoring(spark, base, STOCK)


def top_coin_daily_scoring(spark: SparkSession, base: str) -> DataFrame:
    return _daily_scoring(spark, base, TOP_COIN)


def penny_coin_daily_scoring(spark: SparkSession, base: str) -> DataFrame:
    return _daily_scoring(spark, base, PENNY_COIN)


def stock_daily_signals(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    wh = seeded_warehouse(spark, base, "stock_daily_signals",
                          ["stock_feature", "prediction_results"])
    return daily.daily_signals(spark, base, wh, d)


def daily_run_all_markets(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    wh = seeded_warehouse(spark, base, "daily_run_all_markets",
                          ["stock_feature", "top_coin_feature", "penny_coin_feature", "prediction_results"])
    return daily.daily_run_all_markets(spark, base, wh, d)


def stock_signal_flags(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Which active stocks score at least the signal limit on the run date; nothing is written."""
    d = resolve_run_date(run_date)
    targets = read_targets(spark, base).where(F.col("status") == 1)
    req = require_rows(daily_requests(targets, d, [STOCK]), "active stock targets")
    feats = feature_jobs.build_features(spark, base, STOCK, req.select("symbol", "date"), d, d)
    scores = market_scores(feats, read_registry(spark, base), STOCK)
    return signal_flags(scores)


def coin_signal_flags(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Which active coins score at least the signal limit on the run date; nothing is written.

    A coin whose latest bar is older gives no row, and a market without active
    targets does not stop the other.
    """
    d = resolve_run_date(run_date)
    active = read_targets(spark, base).where(F.col("status") == 1)
    parts = []
    for market in (TOP_COIN, PENNY_COIN):
        req = daily_requests(active, d, [market]).select("symbol", "date")
        feats = feature_jobs.build_features(spark, base, market, req, d, d).where(F.col("date") == F.lit(d))
        flags = signal_flags(market_scores(feats, read_registry(spark, base), market))
        parts.append(flags.select(F.lit(market).alias("type"), *flags.columns))
    return parts[0].unionByName(parts[1])


def stock_signal_backtest(spark: SparkSession, base: str, later_bars: int = 20) -> DataFrame:
    """The Production stock model's score of every bar, and the return over the bars that followed."""
    bars = fixed(equity_bars(spark, base).select("symbol", "date", *PRICE_FIELDS))
    after = F.lead("close", later_bars).over(Window.partitionBy("symbol").orderBy("date"))
    returns = bars.select("symbol", "date", (F.try_divide(after, "close") - 1).alias("forward_return"))
    requests = bars.select("symbol", "date")
    feats = feature_jobs.build_features(spark, base, STOCK, requests, bars=bars)
    flags = signal_flags(market_scores(feats, read_registry(spark, base), STOCK))
    return flags.join(returns, ["symbol", "date"])


def penny_universe_refresh(spark: SparkSession, base: str) -> DataFrame:
    wh = seeded_warehouse(spark, base, "penny_universe_refresh", ["watch_targets"])
    return universe_refresh(spark, base, wh)
