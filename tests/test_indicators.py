"""Indicators: closed-form series, a brute-force loop, and the two fold engines."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

import brute
from helpers import BAR_SCHEMA, series_rows, weekdays
from marketfold.plans import features, history
from marketfold.profiles import STOCK_FEATURE_COLUMNS

START = dt.date(2024, 1, 1)


def _series(spark, name, closes, spread=1.0, volumes=None, opens=None):
    dates = [START + dt.timedelta(days=i) for i in range(len(closes))]
    return spark.createDataFrame(series_rows(name, dates, closes, spread, volumes, opens), BAR_SCHEMA)


@pytest.fixture(scope="module")
def closed_form(spark):
    rising = _series(spark, "UP", [100 + i for i in range(150)])
    falling = _series(spark, "DOWN", [300 - i for i in range(150)])
    flat = _series(spark, "FLAT", [100.0] * 150, spread=0.0)
    bars = rising.unionByName(falling).unionByName(flat)
    rows = history.indicator_history(bars).where(F.col("date") == START + dt.timedelta(days=149))
    return {r["symbol"]: r for r in rows.collect()}


@pytest.mark.parametrize("symbol,expected", [
    ("UP", {"MA7": 246, "MA26": 236.5, "MA50": 224.5, "MA9_MA26_ratio": 1.035941,
            "MA50_trend": 1.032184, "RSI": 100, "MFI": 100, "MACD": 7, "MACD_signal": 7,
            "Stoch_K": 93.333333, "Stoch_D": 93.333333, "ADX": 100}),
    ("DOWN", {"MA7": 154, "MA26": 163.5, "MA50": 175.5, "MA9_MA26_ratio": 0.948012,
              "MA50_trend": 0.961644, "RSI": 0, "MFI": 0, "MACD": -7, "MACD_signal": -7,
              "Stoch_K": 6.666667, "Stoch_D": 6.666667, "ADX": 100}),
    ("FLAT", {"MA7": 100, "MA26": 100, "MA50": 100, "MA9_MA26_ratio": 1, "MA50_trend": 1,
              "RSI": 0, "MFI": 0, "MACD": 0, "MACD_signal": 0, "Stoch_K": 0, "Stoch_D": 0,
              "ADX": 0}),
])
def test_closed_form_series(closed_form, symbol, expected):
    row = closed_form[symbol]
    for k, v in expected.items():
        assert row[k] == pytest.approx(v, abs=1e-6), k


def _random_bars(seed: int, n: int, symbol: str, odd: bool):
    rnd = random.Random(seed)
    c = 50.0
    rows = []
    dates = weekdays(START, n)
    for i, d in enumerate(dates):
        c = max(0.5, c + rnd.gauss(0, 1))
        o = c + rnd.gauss(0, 0.5)
        h = max(o, c) + abs(rnd.gauss(0, 0.5))
        lo = min(o, c) - abs(rnd.gauss(0, 0.5))
        v = float(rnd.randint(1, 50000))
        if odd and i % 37 == 5:
            o = 0.0  # open of 0: price change ratio is undefined
        if odd and 60 <= i < 68:
            v = 0.0  # a halted stretch with no volume
        if odd and 90 <= i < 95:
            o = h = lo = c  # flat bars
        rows.append((symbol, d, o, h, lo, c, v))
    return rows


def _check(rows_by_key, expected_rows):
    bad = []
    for key, exp in expected_rows.items():
        got = rows_by_key[key]
        for k, v in exp.items():
            g = got[k]
            if not brute.close_enough(v, None if g is None else float(g), 1e-9, 1e-9):
                bad.append((key, k, v, g))
    assert not bad, bad[:5]


def test_history_matches_brute_force(spark):
    rows = _random_bars(1, 260, "AAA", odd=True) + _random_bars(2, 40, "BBB", odd=False)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = {(r["symbol"], r["date"]): r for r in history.indicator_history(bars).collect()}
    expected = {}
    for sym in ("AAA", "BBB"):
        series = sorted([r for r in rows if r[0] == sym], key=lambda r: r[1])
        cols = list(zip(*series))
        for r, exp in zip(series, brute.all_features(*[list(x) for x in cols[2:]])):
            expected[(sym, r[1])] = exp
    assert len(got) == len(rows)
    _check(got, expected)


@pytest.mark.parametrize("engine", ["arrow", "jvm"])
def test_stock_features_restart_per_request(spark, engine):
    rows = _random_bars(3, 320, "AAA", odd=True)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    dates = [r[1] for r in rows]
    req_dates = [dates[99], dates[140], dates[200], dates[319], dates[319] + dt.timedelta(days=1)]
    req = spark.createDataFrame([("AAA", d) for d in req_dates], "symbol string, date date")
    got = {(r["symbol"], r["date"]): r for r in features.stock_features(bars, req, engine=engine).collect()}
    expected = {}
    for d in req_dates:
        sl = [r for r in rows if d - dt.timedelta(days=200) <= r[1] <= d]
        if len(sl) < 100 or sl[-1][1] != d:
            continue
        cols = list(zip(*sl))
        expected[("AAA", d)] = brute.all_features(*[list(x) for x in cols[2:]])[-1]
    assert set(got) == set(expected)
    _check(got, expected)


@pytest.mark.parametrize("engine", ["arrow", "jvm"])
def test_coin_features_as_of_with_gaps(spark, engine):
    rows = _random_bars(4, 220, "CCC", odd=True)
    rows = [r for i, r in enumerate(rows) if i % 11 != 3]  # missing days
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    dates = sorted(r[1] for r in rows)
    req_dates = [dates[0] - dt.timedelta(days=3), dates[29], dates[180] + dt.timedelta(days=1),
                 dates[-1] + dt.timedelta(days=10), dates[-1]]
    req = spark.createDataFrame([("CCC", d) for d in req_dates], "symbol string, date date")
    for penny in (False, True):
        out = features.coin_features(bars, req, close_to_sma=penny, engine=engine).collect()
        got = {(r["symbol"], r["date"]): r for r in out}
        expected = {}
        for d in req_dates:
            sl = [r for r in sorted(rows, key=lambda r: r[1]) if r[1] <= d][-150:]
            if not sl:
                continue
            cols = list(zip(*sl))
            expected[("CCC", sl[-1][1])] = brute.all_features(*[list(x) for x in cols[2:]], penny=penny)[-1]
        assert len(out) == len(expected)
        _check(got, expected)


def test_later_bars_never_change_earlier_rows(spark):
    rows = _random_bars(5, 120, "AAA", odd=False)
    short = spark.createDataFrame(rows[:80], BAR_SCHEMA)
    full = spark.createDataFrame(rows, BAR_SCHEMA)
    a = {r["date"]: r for r in history.indicator_history(short).collect()}
    b = {r["date"]: r for r in history.indicator_history(full).collect()}
    for d, r in a.items():
        for c in STOCK_FEATURE_COLUMNS:
            assert brute.close_enough(r[c], b[d][c]), (d, c)


def test_oscillators_stay_in_range(spark):
    rows = _random_bars(6, 200, "AAA", odd=True)
    out = history.indicator_history(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    for r in out:
        for c in ("RSI", "MFI", "Stoch_K", "Stoch_D", "ADX"):
            if r[c] is not None:
                assert -1e-9 <= r[c] <= 100 + 1e-9, (c, r[c])
        assert r["price_change_ratio"] is None or not math.isinf(r["price_change_ratio"])


def test_feature_plan_has_no_cartesian_product_or_row_udf(spark):
    rows = _random_bars(7, 150, "AAA", odd=False)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    req = spark.createDataFrame([("AAA", rows[-1][1])], "symbol string, date date")
    plan = features.stock_features(bars, req)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
