"""The daily run: refresh features, score the watch list, store predictions, digest signals."""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators.filters import NoRows
from marketfold.operators.joins import scoring_set
from marketfold.plans.feature_jobs import build_features, daily_features
from marketfold.plans.scoring import market_scores, signal_digest
from marketfold.plans.warehouse import Warehouse
from marketfold.profiles import MARKET_TYPES, PREDICTION_VERSION, STOCK, STOCK_LOOKBACK_DAYS, profile
from marketfold.session import fixed
from marketfold.sources.equity import equity_bars_between
from marketfold.sources.klines import kline_bars

log = logging.getLogger(__name__)


def daily_scoring(wh: Warehouse, market: str, run_date: _dt.date, stage: str = "Production",
                  store: bool = True) -> DataFrame:
    """Score the run date's stored features of the market's active targets.

    The scores are checkpointed and upserted into the
    prediction table; no rows means no write.
    """
    prof = profile(market)
    rows = scoring_set(wh.read(prof.feature_table), wh.read("watch_targets"), run_date, market,
                       list(prof.feature_columns))
    batch = fixed(market_scores(rows, wh.read("model_registry"), market, stage))
    if store and not batch.limit(1).isEmpty():
        wh.table("prediction_results").upsert(batch)
    return batch


def daily_signals(spark: SparkSession, landed: str, wh: Warehouse, run_date: _dt.date,
                  stage: str = "Production") -> DataFrame:
    """Stock features, scores, stored predictions and the digest row for the run date."""
    daily_features(spark, landed, wh, STOCK, run_date)
    daily_scoring(wh, STOCK, run_date, stage)
    preds = wh.read("prediction_results").where(F.col("date") == F.lit(run_date))
    digest = signal_digest(preds, STOCK)
    if digest.limit(1).isEmpty():
        return spark.createDataFrame(
            [(run_date, run_date.strftime("%d/%m/%Y"), [], 0)],
            "date date, heading string, symbols array<string>, n_signals int")
    return digest


def daily_run_all_markets(spark: SparkSession, landed: str, wh: Warehouse, run_date: _dt.date,
                          stage: str = "Production", markets=MARKET_TYPES) -> DataFrame:
    """Feature refresh and scoring for every market; the scored rows of all markets.

    Markets touch different feature tables, so their refreshes and scoring run
    as concurrent Spark jobs; the scores of all markets then go into the
    prediction table in one upsert.  A market with no targets is reported while
    the others complete; any other failure ends the run.
    """
    def run(market: str) -> DataFrame:
        daily_features(spark, landed, wh, market, run_date)
        return daily_scoring(wh, market, run_date, stage, store=False)

    with ThreadPoolExecutor(max_workers=len(markets)) as pool:
        futures = {m: pool.submit(run, m) for m in markets}
    outputs, errors = [], {}
    for m, fut in futures.items():
        try:
            outputs.append(fut.result())
        except NoRows as exc:
            errors[m] = exc
            log.error("market %s failed on %s: %s", m, run_date, exc)
    if not outputs:
        raise NoRows(f"no market has targets: {errors}")
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    if not out.limit(1).isEmpty():
        wh.table("prediction_results").upsert(out)
    return out


def prediction_backfill(spark: SparkSession, landed: str, wh: Warehouse, run_date: _dt.date,
                        version: str = PREDICTION_VERSION, stage: str = "Production", markets=MARKET_TYPES) -> DataFrame:
    """Score the days that daily runs missed, and add the new predictions.

    From a market's earliest stored prediction to ``run_date``, every active
    target with a bar but no prediction of ``version`` is scored as on that day.
    Features come from landed bars, so stored feature rows have no influence.
    """
    stored = wh.read("prediction_results")
    targets = wh.read("watch_targets").where(F.col("status") == 1)
    first = {r["type"]: r["first"] for r in stored.groupBy("type").agg(F.min("date").alias("first")).collect()}
    coins = fixed(kline_bars(spark, landed)) if any(m in first for m in markets if m != STOCK) else None
    parts = []
    for market in (m for m in markets if first.get(m)):
        bars = equity_bars_between(spark, landed, first[market] - _dt.timedelta(days=STOCK_LOOKBACK_DAYS), run_date) if market == STOCK else coins
        had = stored.where((F.col("type") == market) & (F.col("version") == version)).select("symbol", "date")
        active = targets.where(F.col("type") == market).select("symbol").distinct()
        missed = (bars.where(F.col("date").between(F.lit(first[market]), F.lit(run_date))).select("symbol", "date")
                  .join(active, "symbol", "left_semi").join(had, ["symbol", "date"], "left_anti"))
        features = build_features(spark, landed, market, missed, bars=bars)
        parts.append(market_scores(features, wh.read("model_registry"), market, stage, version))
    if not parts:
        return spark.createDataFrame([], "date date, symbol string, version string, type string, prediction double")
    for more in parts[1:]:
        parts[0] = parts[0].unionByName(more)
    batch = fixed(parts[0])
    wh.table("prediction_results").append(batch)
    return batch
