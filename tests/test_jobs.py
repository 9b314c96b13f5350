"""Jobs on the landed test tables: lookbacks, backfills, daily runs and stream ingest."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from marketfold.operators import lookback
from marketfold.operators.joins import missing_labels_of
from marketfold.plans import daily, feature_jobs
from marketfold.plans.warehouse import Warehouse
from marketfold.profiles import PENNY_COIN, STOCK, TOP_COIN
from marketfold.runs import resolve_run_date, seeded_warehouse
from marketfold.sources.equity import equity_bars
from marketfold.sources.klines import kline_bars
from marketfold.sources.tables import read_labels


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _frozen(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_gate_and_lookbacks_agree(spark, odd):
    bars = equity_bars(spark, odd)
    pdf = bars.toPandas()
    req = read_labels(spark, odd).where("type = '1' AND date IS NOT NULL").select("symbol", "date")
    gate = {(r["symbol"], r["date"]): r["n_bars"] for r in lookback.history_gate(bars, req).collect()}
    pairs = lookback.stock_lookback(bars, req).groupBy("symbol", "request_date").agg(
        F.count("*").alias("n"), F.max("bar_date").alias("last"), F.min("bar_index").alias("i0"),
        F.max("bar_index").alias("i1")).collect()
    for r in pairs:
        g = pdf[(pdf.symbol == r["symbol"]) & (pdf.date >= r["request_date"] - dt.timedelta(days=200))
                & (pdf.date <= r["request_date"])]
        assert r["n"] == len(g) and r["i0"] == 0 and r["i1"] == len(g) - 1
        kept = len(g) >= 100 and g.date.max() == r["request_date"]
        assert ((r["symbol"], r["request_date"]) in gate) == kept
    creq = read_labels(spark, odd).where("type IN ('2', '3') AND date IS NOT NULL")
    kb = kline_bars(spark, odd).toPandas()
    for r in lookback.coin_lookback(kline_bars(spark, odd), creq).groupBy(
            "symbol", "type", "request_date").agg(F.count("*").alias("n"), F.max("anchor_date").alias("a")).collect():
        g = kb[(kb.symbol == r["symbol"]) & (kb.date <= r["request_date"])]
        assert r["n"] == min(150, len(g)) and r["a"] == g.date.max()


@pytest.mark.parametrize("market", [STOCK, TOP_COIN, PENNY_COIN])
def test_backfill_then_nothing_missing(spark, small, market):
    from marketfold.profiles import profile
    prof = profile(market)
    wh = seeded_warehouse(spark, small, "test-backfill", ["trade_labels", prof.feature_table])
    new = _frozen(feature_jobs.feature_backfill(spark, small, wh, market))
    table = wh.read(prof.feature_table)
    assert table.groupBy("date", "symbol").count().where("count > 1").count() == 0
    stored = table.count()
    again = feature_jobs.feature_backfill(spark, small, wh, market).collect()
    # A rerun only retries labels the builder skips (short history, as-of dates); it adds no rows.
    assert stored == wh.read(prof.feature_table).count()
    keys = {(r[0], r[1]) for r in new}
    assert all((r["date"], r["symbol"]) in keys for r in again)
    if market == STOCK:
        left = missing_labels_of(wh.read("trade_labels"), wh.read(prof.feature_table), market)
        assert left.count() == len(again) or len(again) == 0


def test_daily_stock_run_is_repeatable(spark, small):
    d = resolve_run_date()
    wh = seeded_warehouse(spark, small, "test-daily", ["watch_targets", "stock_feature",
                                                      "model_registry", "prediction_results"])
    first = _frozen(daily.daily_signals(spark, small, wh, d))
    feats, preds = _frozen(wh.read("stock_feature")), _frozen(wh.read("prediction_results"))
    second = _frozen(daily.daily_signals(spark, small, wh, d))
    assert first == second
    assert feats == _frozen(wh.read("stock_feature"))
    assert preds == _frozen(wh.read("prediction_results"))
    assert len(first) == 1 and first[0][3] == len(first[0][2])


def test_market_without_targets_fails(spark, small):
    wh = seeded_warehouse(spark, small, "test-empty", ["watch_targets", "penny_coin_feature"])
    wh.table("watch_targets").replace_partition(PENNY_COIN, spark.createDataFrame(
        [], "symbol string, type string, status int"))
    with pytest.raises(ValueError):
        feature_jobs.daily_features(spark, small, wh, PENNY_COIN, dt.date(2024, 12, 31))


def test_warehouse_round_trip(spark, small):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="marketfold-wh-") + "/w").seed(small, ["trade_labels"])
    assert _frozen(wh.read("trade_labels").select("symbol", "date", "label", "type")) == \
        _frozen(read_labels(spark, small))
