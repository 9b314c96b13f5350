"""Market profiles, feature lists and the constants the jobs share.

One parameterised implementation serves the three markets; this module holds
everything that differs between them as data.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Market type codes as stored in the watch list, labels and predictions.
STOCK = "1"
TOP_COIN = "2"
PENNY_COIN = "3"
MARKET_TYPES = (STOCK, TOP_COIN, PENNY_COIN)

# Quote asset that coin pairs carry after the base asset.
QUOTE_SUFFIX = "USDT"

# Stock lookback: bars of the last 200 calendar days, at least 100 of them.
STOCK_LOOKBACK_DAYS = 200
STOCK_MIN_BARS = 100
# Coin lookback: the latest 150 daily bars on or before the requested day.
COIN_LOOKBACK_BARS = 150

# Scores at or above this limit are signals; exactly 0.94 signals.
SIGNAL_LIMIT = 0.94
# Missing stock model inputs are replaced by this value before scoring (-10e10).
STOCK_SENTINEL = -1e11
# Version written with daily predictions.
PREDICTION_VERSION = "v1"
# The run date of the daily jobs is the calendar date at UTC+7.
RUN_DATE_UTC_OFFSET_HOURS = 7

# Stored feature columns shared by the stock and top-coin tables, in order.
STOCK_FEATURE_COLUMNS = [
    "volume", "open", "close", "price_change_ratio",
    "volume_mean_7_days_ratio", "volume_mean_20_days_ratio", "volume_mean_50_days_ratio",
    "MA7", "MA9", "MA14", "MA18", "MA20", "MA26", "MA50", "MA52",
    "RSI", "MACD", "MACD_signal", "MACD_hist", "Stoch_K", "Stoch_D", "ADX", "MFI",
    "MA9_MA26_ratio", "MA9_MA50_ratio", "MA26_MA50_ratio",
    "MA9_trend", "MA26_trend", "MA50_trend",
]

# Stored penny-coin feature columns, in order; MA7, MA20, MA50 hold close / SMA.
PENNY_FEATURE_COLUMNS = [
    "volume", "open", "close", "price_change_ratio",
    "volume_mean_7_days_ratio", "volume_mean_20_days_ratio", "volume_mean_50_days_ratio",
    "MA7", "MA20", "MA50", "RSI", "MACD", "MACD_signal", "MACD_hist",
    "Stoch_K", "Stoch_D", "ADX", "MFI",
]

# Model inputs of the stock and top-coin models (trend set), in order.
TREND_INPUTS = [
    "price_change_ratio", "volume_mean_7_days_ratio", "volume_mean_20_days_ratio",
    "MA26_trend", "MA50_trend", "MA9_MA26_ratio", "MA9_MA50_ratio", "MA26_MA50_ratio",
    "MACD", "MACD_signal", "ADX",
]

# Model inputs of the penny-coin model (oscillator set), in order.
OSCILLATOR_INPUTS = [
    "price_change_ratio", "volume_mean_7_days_ratio", "volume_mean_20_days_ratio",
    "volume_mean_50_days_ratio", "MA7", "MA20", "MA50", "RSI", "MACD", "MACD_signal",
    "MACD_hist", "Stoch_K", "Stoch_D", "ADX", "MFI",
]

# Logistic regression grid of inverse regularisation strengths.
LOGISTIC_C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
# Decision tree grid: depths (None is unlimited), minimum rows per leaf, impurity.
TREE_DEPTH_GRID = [3, 5, 7, 9, None]
TREE_MIN_LEAF_GRID = [1, 2, 4]
TREE_IMPURITY_GRID = ["gini", "entropy"]
# Fewest rows of a node that is split.
TREE_MIN_SPLIT_GRID = [2, 5, 10]
# Deepest tree Spark builds; stands for "unlimited".
SPARK_MAX_TREE_DEPTH = 30

SPLIT_SEED = 42
TEST_FRACTION = 0.2
CV_FOLDS = 5
IQR_THRESHOLD = 1.5


@dataclass(frozen=True)
class MarketProfile:
    """What one market's feature, training and scoring jobs need to know."""

    code: str
    feature_table: str
    feature_columns: tuple
    model_inputs: tuple
    logistic_model: str
    uses_close_to_sma: bool
    stock_lookback: bool
    outlier_filter: bool
    fill_missing_at_scoring: bool
    daily_write: str  # "replace_date" or "upsert"


PROFILES = {
    STOCK: MarketProfile(
        code=STOCK, feature_table="stock_feature",
        feature_columns=tuple(STOCK_FEATURE_COLUMNS), model_inputs=tuple(TREND_INPUTS),
        logistic_model="StockLogisticRegression", uses_close_to_sma=False,
        stock_lookback=True, outlier_filter=True, fill_missing_at_scoring=True,
        daily_write="replace_date"),
    TOP_COIN: MarketProfile(
        code=TOP_COIN, feature_table="top_coin_feature",
        feature_columns=tuple(STOCK_FEATURE_COLUMNS), model_inputs=tuple(TREND_INPUTS),
        logistic_model="TopCoinLogisticRegression", uses_close_to_sma=False,
        stock_lookback=False, outlier_filter=False, fill_missing_at_scoring=False,
        daily_write="upsert"),
    PENNY_COIN: MarketProfile(
        code=PENNY_COIN, feature_table="penny_coin_feature",
        feature_columns=tuple(PENNY_FEATURE_COLUMNS), model_inputs=tuple(OSCILLATOR_INPUTS),
        logistic_model="PennyCoinLogisticRegression", uses_close_to_sma=True,
        stock_lookback=False, outlier_filter=True, fill_missing_at_scoring=False,
        daily_write="upsert"),
}

STOCK_TREE_MODEL = "StockDecisionTree"


def profile(market: str) -> MarketProfile:
    """The profile of a market code; an unknown market is an error."""
    try:
        return PROFILES[market]
    except KeyError:
        raise ValueError(f"unknown market type {market!r}") from None


def default_run_date(now: _dt.datetime | None = None) -> _dt.date:
    """Today's date at UTC+7, the default run date of the daily jobs."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return (now + _dt.timedelta(hours=RUN_DATE_UTC_OFFSET_HOURS)).date()


def as_date(value) -> _dt.date:
    """Accept a date, or text as YYYYMMDD or YYYY-MM-DD."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y%m%d" if len(text) == 8 else "%Y-%m-%d"
    return _dt.datetime.strptime(text, fmt).date()
