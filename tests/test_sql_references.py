"""Each job with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from marketfold.runs import bars, indicators, learning, tables

TABLES = ["equity_quotes", "kline_payloads", "instrument_catalog", "watch_targets", "trade_labels",
          "stock_feature", "top_coin_feature", "penny_coin_feature", "prediction_results",
          "model_registry"]

CASES = {
    "equity_bars": (bars.equity_bars, bars.EQUITY_BARS_SQL),
    "latest_per_symbol": (bars.latest_per_symbol, bars.LATEST_PER_SYMBOL_SQL),
    "catalog_pairs": (bars.catalog_pairs, bars.CATALOG_PAIRS_SQL),
    "label_scan": (bars.label_scan, bars.LABEL_SCAN_SQL),
    "label_lookup": (bars.label_lookups, bars.LABEL_LOOKUP_SQL),
    "landing_rejects": (bars.landing_rejects, bars.LANDING_REJECTS_SQL),
    "price_change_ratio": (indicators.price_change_ratio, indicators.PRICE_CHANGE_RATIO_SQL),
    "volume_ratios": (indicators.volume_ratios, indicators.VOLUME_RATIOS_SQL),
    "sma": (indicators.sma, indicators.SMA_SQL),
    "ma_cross_ratios": (indicators.ma_cross_ratios, indicators.MA_CROSS_RATIOS_SQL),
    "ma_trend": (indicators.ma_trend, indicators.MA_TREND_SQL),
    "stochastic": (indicators.stochastic, indicators.STOCHASTIC_SQL),
    "mfi": (indicators.mfi, indicators.MFI_SQL),
    "history_gate": (indicators.history_gate, indicators.HISTORY_GATE_SQL),
    "missing_labels": (tables.missing_labels, tables.MISSING_LABELS_SQL),
    "training_set": (learning.training_set_rows, tables.TRAINING_SET_SQL),
    "scoring_set": (tables.scoring_set, tables.SCORING_SET_SQL),
    "daily_requests": (tables.daily_requests, tables.DAILY_REQUESTS_SQL),
    "threshold_signals": (tables.threshold_signals, tables.THRESHOLD_SIGNALS_SQL),
    "signal_digest": (tables.signal_digest, tables.SIGNAL_DIGEST_SQL),
    "penny_universe": (tables.penny_universe, tables.PENNY_UNIVERSE_SQL),
    "iqr_bounds": (learning.iqr_bounds, learning.IQR_BOUNDS_SQL),
    "complete_cases": (learning.complete_cases, learning.COMPLETE_CASES_SQL),
    "model_version_select": (learning.model_version_select, learning.MODEL_VERSION_SELECT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, base, con, name):
    job, sql = CASES[name]
    got = job(spark, base)
    want = con.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)
