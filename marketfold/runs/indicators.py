"""Indicator and lookback jobs over the landed quotes and payloads.

Per-indicator jobs report each clean bar's value over its symbol's full
history (index 0 at the symbol's first bar).  Lookback jobs pair each label
request with the bars it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.indicators import CROSS_PAIRS, SMA_PERIODS, TREND_PERIODS, VOLUME_PERIODS
from marketfold.operators import lookback
from marketfold.plans import history
from marketfold.profiles import PENNY_COIN, STOCK, TOP_COIN
from marketfold.runs.bars import EQUITY_BARS_SQL
from marketfold.sources.equity import equity_bars as _equity_bars
from marketfold.sources.klines import kline_bars as _kline_bars
from marketfold.sources.tables import read_labels


def _bounded(spark: SparkSession, base: str) -> DataFrame:
    return history.bounded_history(_equity_bars(spark, base))


def price_change_ratio(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date", "price_change_ratio")


def volume_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select(
        "symbol", "date", *[f"volume_mean_{n}_days_ratio" for n in VOLUME_PERIODS])


def sma(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date", *[f"MA{n}" for n in SMA_PERIODS])


def ma_cross_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date",
                                        *[f"MA{a}_MA{b}_ratio" for a, b in CROSS_PAIRS])


def ma_trend(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date", *[f"MA{n}_trend" for n in TREND_PERIODS])


def stochastic(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date", "Stoch_K", "Stoch_D")


def mfi(spark: SparkSession, base: str) -> DataFrame:
    return _bounded(spark, base).select("symbol", "date", "MFI")


def close_to_sma(spark: SparkSession, base: str) -> DataFrame:
    """Close over its 7, 20 and 50 bar average for every clean coin bar."""
    b = history.bounded_history(_kline_bars(spark, base), close_to_sma=True)
    return b.select("symbol", "date", "MA7", "MA20", "MA50")


def _recursive(spark: SparkSession, base: str) -> DataFrame:
    return history.recursive_history(_equity_bars(spark, base))


def rsi(spark: SparkSession, base: str) -> DataFrame:
    return _recursive(spark, base).select("symbol", "date", "RSI")


def macd(spark: SparkSession, base: str) -> DataFrame:
    return _recursive(spark, base).select("symbol", "date", "MACD", "MACD_signal", "MACD_hist")


def adx(spark: SparkSession, base: str) -> DataFrame:
    return _recursive(spark, base).select("symbol", "date", "ADX")


def indicator_history(spark: SparkSession, base: str) -> DataFrame:
    return history.indicator_history(_equity_bars(spark, base))


def _requests(spark: SparkSession, base: str, markets) -> DataFrame:
    lab = read_labels(spark, base)
    return lab.where(F.col("type").isin(list(markets)) & F.col("date").isNotNull())


def stock_lookback(spark: SparkSession, base: str) -> DataFrame:
    req = _requests(spark, base, [STOCK]).select("symbol", "date")
    return lookback.stock_lookback(_equity_bars(spark, base), req)


def coin_lookback(spark: SparkSession, base: str) -> DataFrame:
    req = _requests(spark, base, [TOP_COIN, PENNY_COIN]).select("symbol", "type", "date")
    return lookback.coin_lookback(_kline_bars(spark, base), req)


def history_gate(spark: SparkSession, base: str) -> DataFrame:
    req = _requests(spark, base, [STOCK]).select("symbol", "date")
    return lookback.history_gate(_equity_bars(spark, base), req)


# What the bounded indicator jobs return, stated in SQL over the landed quotes
# (tests compare the jobs with them).  Frames count bars; a value is NULL until its frame is full.
BOUNDED_HISTORY_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER w - 1 AS i,
         (high + low + close) / 3 AS tp
  FROM ({EQUITY_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date)
), f AS (
  SELECT *,
    CASE WHEN tp > lag(tp) OVER w THEN tp * volume ELSE 0 END AS pos_flow,
    CASE WHEN tp < lag(tp) OVER w THEN tp * volume ELSE 0 END AS neg_flow,
    min(low) OVER (w ROWS 13 PRECEDING) AS ll, max(high) OVER (w ROWS 13 PRECEDING) AS hh
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
), s AS (
  SELECT *,
    CASE WHEN i >= 6 THEN avg(close) OVER (w ROWS 6 PRECEDING) END AS ma7,
    CASE WHEN i >= 8 THEN avg(close) OVER (w ROWS 8 PRECEDING) END AS ma9,
    CASE WHEN i >= 13 THEN avg(close) OVER (w ROWS 13 PRECEDING) END AS ma14,
    CASE WHEN i >= 17 THEN avg(close) OVER (w ROWS 17 PRECEDING) END AS ma18,
    CASE WHEN i >= 19 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
    CASE WHEN i >= 25 THEN avg(close) OVER (w ROWS 25 PRECEDING) END AS ma26,
    CASE WHEN i >= 49 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma50,
    CASE WHEN i >= 51 THEN avg(close) OVER (w ROWS 51 PRECEDING) END AS ma52,
    CASE WHEN i >= 6 THEN avg(volume) OVER (w ROWS 6 PRECEDING) END AS vm7,
    CASE WHEN i >= 19 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS vm20,
    CASE WHEN i >= 49 THEN avg(volume) OVER (w ROWS 49 PRECEDING) END AS vm50,
    CASE WHEN i >= 13 THEN CASE WHEN hh = ll THEN 0 ELSE 100 * (close - ll) / (hh - ll) END END AS raw,
    sum(pos_flow) OVER (w ROWS 13 PRECEDING) AS pos, sum(neg_flow) OVER (w ROWS 13 PRECEDING) AS neg
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date)
), k AS (
  SELECT *, CASE WHEN i >= 15 THEN avg(raw) OVER (w ROWS 2 PRECEDING) END AS stoch_k,
         lag(ma9, 7) OVER w AS ma9_prev, lag(ma26, 7) OVER w AS ma26_prev, lag(ma50, 7) OVER w AS ma50_prev
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date,
  CASE WHEN open <> 0 THEN (close - open) / open END AS price_change_ratio,
  CASE WHEN vm7 <> 0 THEN volume / vm7 END AS volume_mean_7_days_ratio,
  CASE WHEN vm20 <> 0 THEN volume / vm20 END AS volume_mean_20_days_ratio,
  CASE WHEN vm50 <> 0 THEN volume / vm50 END AS volume_mean_50_days_ratio,
  ma7 AS MA7, ma9 AS MA9, ma14 AS MA14, ma18 AS MA18, ma20 AS MA20, ma26 AS MA26, ma50 AS MA50,
  ma52 AS MA52,
  CASE WHEN ma26 <> 0 THEN ma9 / ma26 END AS MA9_MA26_ratio,
  CASE WHEN ma50 <> 0 THEN ma9 / ma50 END AS MA9_MA50_ratio,
  CASE WHEN ma50 <> 0 THEN ma26 / ma50 END AS MA26_MA50_ratio,
  CASE WHEN ma9_prev <> 0 THEN ma9 / ma9_prev END AS MA9_trend,
  CASE WHEN ma26_prev <> 0 THEN ma26 / ma26_prev END AS MA26_trend,
  CASE WHEN ma50_prev <> 0 THEN ma50 / ma50_prev END AS MA50_trend,
  CASE WHEN i >= 17 THEN stoch_k END AS Stoch_K,
  CASE WHEN i >= 17 THEN avg(stoch_k) OVER (w ROWS 2 PRECEDING) END AS Stoch_D,
  CASE WHEN i >= 14 THEN CASE WHEN pos + neg < 1 THEN 0 ELSE 100 * pos / (pos + neg) END END AS MFI
FROM k WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

PRICE_CHANGE_RATIO_SQL = f"SELECT symbol, date, price_change_ratio FROM ({BOUNDED_HISTORY_SQL})"
VOLUME_RATIOS_SQL = (f"SELECT symbol, date, volume_mean_7_days_ratio, volume_mean_20_days_ratio, "
                     f"volume_mean_50_days_ratio FROM ({BOUNDED_HISTORY_SQL})")
SMA_SQL = f"SELECT symbol, date, MA7, MA9, MA14, MA18, MA20, MA26, MA50, MA52 FROM ({BOUNDED_HISTORY_SQL})"
MA_CROSS_RATIOS_SQL = (f"SELECT symbol, date, MA9_MA26_ratio, MA9_MA50_ratio, MA26_MA50_ratio "
                       f"FROM ({BOUNDED_HISTORY_SQL})")
MA_TREND_SQL = f"SELECT symbol, date, MA9_trend, MA26_trend, MA50_trend FROM ({BOUNDED_HISTORY_SQL})"
STOCHASTIC_SQL = f"SELECT symbol, date, Stoch_K, Stoch_D FROM ({BOUNDED_HISTORY_SQL})"
MFI_SQL = f"SELECT symbol, date, MFI FROM ({BOUNDED_HISTORY_SQL})"

HISTORY_GATE_SQL = f"""
WITH req AS (
  SELECT DISTINCT symbol, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date
  FROM trade_labels WHERE type = '1'
), b AS ({EQUITY_BARS_SQL})
SELECT r.symbol, r.date, count(*) AS n_bars
FROM req r JOIN b ON b.symbol = r.symbol AND b.date BETWEEN r.date - INTERVAL 200 DAY AND r.date
GROUP BY r.symbol, r.date
HAVING count(*) >= 100 AND max(b.date) = r.date
"""
