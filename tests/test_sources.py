"""Sources: quote cleaning, payload parsing, catalogue flattening and the penny screen."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketfold import schemas
from marketfold.operators.filters import penny_universe
from marketfold.sources.catalog import catalog_pairs_from
from marketfold.sources.equity import equity_bars_from_quotes, equity_rejects, latest_per_symbol
from marketfold.sources.klines import kline_bars_from_payloads, payload_rejects
from marketfold.sources.tables import read_labels

UTC = dt.timezone.utc


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def test_equity_bars_latest_fetch_wins(spark):
    rows = [
        # fetch 1 at 10:00 carries a provisional bar for Jan 3
        (1, "ABC", ts(2024, 1, 3, 10), ts(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100.0),
        (1, "ABC", ts(2024, 1, 3, 10), ts(2024, 1, 3), 1.0, 2.0, 0.5, 1.1, 10.0),
        # fetch 2 the next day: final Jan 3 bar, symbol in lower case with a space
        (2, "abc ", ts(2024, 1, 4, 1), ts(2024, 1, 3), 1.0, 2.5, 0.5, 2.2, 300.0),
        # fetch 2 landed twice
        (2, "abc ", ts(2024, 1, 4, 1), ts(2024, 1, 3), 1.0, 2.5, 0.5, 2.2, 300.0),
        # same fetch time, larger fetch id wins
        (3, "XYZ", ts(2024, 1, 4, 1), ts(2024, 1, 3), 5.0, 5.0, 5.0, 5.0, 1.0),
        (4, "XYZ", ts(2024, 1, 4, 1), ts(2024, 1, 3), 6.0, 6.0, 6.0, 6.0, 1.0),
        # missing a value: not a bar, a reject
        (5, "XYZ", ts(2024, 1, 5, 1), ts(2024, 1, 4), 6.0, None, 6.0, 6.0, 1.0),
    ]
    quotes = spark.createDataFrame(rows, schemas.EQUITY_QUOTES)
    bars = {(r["symbol"], r["date"]): r for r in equity_bars_from_quotes(quotes).collect()}
    assert set(bars) == {("ABC", dt.date(2024, 1, 2)), ("ABC", dt.date(2024, 1, 3)),
                         ("XYZ", dt.date(2024, 1, 3))}
    assert bars[("ABC", dt.date(2024, 1, 3))]["close"] == 2.2
    assert bars[("XYZ", dt.date(2024, 1, 3))]["open"] == 6.0
    assert all(r["type"] == "1" for r in bars.values())
    rej = equity_rejects(quotes).collect()
    assert len(rej) == 1 and rej[0]["reason"] == "missing_value" and rej[0]["fetch_id"] == 5
    latest = {r["symbol"]: r["date"] for r in latest_per_symbol(equity_bars_from_quotes(quotes)).collect()}
    assert latest == {"ABC": dt.date(2024, 1, 3), "XYZ": dt.date(2024, 1, 3)}


def test_equity_bars_ignore_row_order(spark):
    rows = [(i % 3, "S", ts(2024, 1, 1 + i % 3), ts(2024, 1, 1), 1.0 + i, 2.0, 0.5, 1.0, 1.0)
            for i in range(6)]
    a = equity_bars_from_quotes(spark.createDataFrame(rows, schemas.EQUITY_QUOTES)).collect()
    b = equity_bars_from_quotes(spark.createDataFrame(rows[::-1], schemas.EQUITY_QUOTES).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _candle(day: dt.date, close, null_at=None):
    ms = int(dt.datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp() * 1000)
    c = [ms, "1.0", "2.0", "0.5", str(close), "100.0", ms + 86399999, "1", 5, "1", "1", "0"]
    if null_at is not None:
        c[null_at] = None
    return c


def test_kline_bars_and_rejects(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    early = json.dumps([_candle(d1, 1.1), _candle(d2, 1.2)])  # d2 still open when fetched
    late = json.dumps([_candle(d2, 1.5), _candle(d3, 1.6, null_at=4)])  # d3 close is JSON null
    rows = [
        (1, "FOOUSDT", "1d", "20240102", 150, ts(2024, 1, 2, 12), early),
        (2, "FOOUSDT", "1d", "20240103", 150, ts(2024, 1, 3, 12), late),
        (2, "FOOUSDT", "1d", "20240103", 150, ts(2024, 1, 3, 12), late),
        (3, "BARUSDT", "1d", "20240103", 150, ts(2024, 1, 3, 12), "[]"),
        # A truncated payload, cut short on purpose for this test.
        (4, "BARUSDT", "1d", "20240103", 150, ts(2024, 1, 3, 12), '[[1704067200000,"1.0","2'),
    ]
    payloads = spark.createDataFrame(rows, schemas.KLINE_PAYLOADS)
    bars = {(r["symbol"], r["date"]): r["close"] for r in kline_bars_from_payloads(payloads).collect()}
    assert bars == {("FOO", d1): 1.1, ("FOO", d2): 1.5}
    rej = payload_rejects(payloads).collect()
    assert [(r["fetch_id"], r["reason"], r["bar_time"]) for r in rej] == [(4, "bad_payload", None)]


def test_catalog_and_penny_screen(spark):
    def f(t, tick=None, mn=None, st=None, mx=None):
        return (t, tick, mn, st, mx)

    def lot(mn, st, mx):
        return f("LOT_SIZE", None, mn, st, mx)

    rows = [
        ("AUSDT", "TRADING", "A", "USDT", True, [f("PRICE_FILTER", "0.00010000"), lot("1.0", "1.0", "9000000.0")]),
        ("BUSDT", "TRADING", "B", "USDT", True, [f("PRICE_FILTER", "0.00100000"), lot("1.0", "1.0", "9000000.0")]),
        ("CUSDT", "TRADING", "C", "USDT", True, [f("PRICE_FILTER", "0.00000100"), lot("1.0", "1.0", "10000000.0")]),
        ("DUSDT", "TRADING", "D", "USDT", True, [lot("1.0", "1.0", "9000000.0")]),
        ("EUSDT", "TRADING", "E", "USDT", None, [f("PRICE_FILTER", "0.00000100"), lot("1.0", "1.0", "9.0")]),
        ("FUSDT", "BREAK", "F", "USDT", True, [f("PRICE_FILTER", "0.00000100"), lot("1.0", "1.0", "9.0")]),
        ("GBTC", "TRADING", "G", "BTC", True, [f("PRICE_FILTER", "0.00000100"), lot("1.0", "1.0", "9.0")]),
        ("HUSDT", "TRADING", "H", "USDT", True,
         [f("MARKET_LOT_SIZE", None, "1.0", "1.0", "10000000.0"), f("PRICE_FILTER", "0.00000100"),
          lot("1.0", "1.0", None), lot("1.0", "1.0", "10000000.0")]),
    ]
    snap = ts(2025, 1, 1)
    cat = spark.createDataFrame([(*r, snap) for r in rows], schemas.INSTRUMENT_CATALOG)
    pairs = {r["symbol"]: r for r in catalog_pairs_from(cat).collect()}
    assert pairs["HUSDT"]["max_qty"] is None and pairs["HUSDT"]["min_qty"] == 1.0
    assert pairs["DUSDT"]["has_price_filter"] is False and pairs["DUSDT"]["tick_size"] is None
    kept = {r["symbol"] for r in penny_universe(catalog_pairs_from(cat)).collect()}
    assert kept == {"A", "H"}
    assert all(r["type"] == "3" and r["status"] == 1
               for r in penny_universe(catalog_pairs_from(cat)).collect())


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("A", "20240102", "1")], "symbol string, date string, type string").write.parquet(
        f"{tmp_path}/trade_labels.parquet")
    with pytest.raises(ValueError, match="label"):
        read_labels(spark, str(tmp_path))
