"""Declared schemas of the landed tables and of the tables the jobs keep.

Tables are always read with these schemas, so a column of another type fails
the read instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import types as T

from marketfold.profiles import PENNY_FEATURE_COLUMNS, STOCK_FEATURE_COLUMNS

S, D, L, I, B, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EQUITY_QUOTES = _struct(
    ("fetch_id", L), ("symbol", S), ("fetched_at", TS), ("time", TS),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D))

KLINE_PAYLOADS = _struct(
    ("fetch_id", L), ("pair", S), ("interval", S), ("end_date", S), ("candle_limit", I),
    ("fetched_at", TS), ("payload", S))

CATALOG_FILTER = _struct(
    ("filterType", S), ("tickSize", S), ("minQty", S), ("stepSize", S), ("maxQty", S))

INSTRUMENT_CATALOG = _struct(
    ("symbol", S), ("status", S), ("baseAsset", S), ("quoteAsset", S),
    ("isSpotTradingAllowed", B), ("filters", T.ArrayType(CATALOG_FILTER, True)),
    ("snapshot_at", TS))

WATCH_TARGETS = _struct(("symbol", S), ("type", S), ("status", I))

TRADE_LABELS = _struct(("symbol", S), ("date", S), ("label", I), ("type", S))

STOCK_FEATURE = _struct(("date", S), ("symbol", S), *[(c, D) for c in STOCK_FEATURE_COLUMNS])
TOP_COIN_FEATURE = STOCK_FEATURE
PENNY_COIN_FEATURE = _struct(("date", S), ("symbol", S), *[(c, D) for c in PENNY_FEATURE_COLUMNS])

PREDICTION_RESULTS = _struct(
    ("symbol", S), ("date", S), ("version", S), ("type", S), ("prediction", D))

MODEL_INPUT = _struct(("feature", S), ("mean", D), ("scale", D), ("coef", D))

MODEL_REGISTRY = _struct(
    ("model_name", S), ("version", L), ("stage", S), ("type", S), ("registered_at", TS),
    ("intercept", D), ("inputs", T.ArrayType(MODEL_INPUT, True)), ("params", S),
    ("artifact_uri", S))

LANDED = {
    "equity_quotes": EQUITY_QUOTES,
    "kline_payloads": KLINE_PAYLOADS,
    "instrument_catalog": INSTRUMENT_CATALOG,
    "watch_targets": WATCH_TARGETS,
    "trade_labels": TRADE_LABELS,
    "stock_feature": STOCK_FEATURE,
    "top_coin_feature": TOP_COIN_FEATURE,
    "penny_coin_feature": PENNY_COIN_FEATURE,
    "prediction_results": PREDICTION_RESULTS,
    "model_registry": MODEL_REGISTRY,
}

# Internal forms: dates as DATE.
BARS = _struct(("type", S), ("symbol", S), ("date", DT), ("open", D), ("high", D),
               ("low", D), ("close", D), ("volume", D))
COIN_BARS = _struct(("symbol", S), ("date", DT), ("open", D), ("high", D), ("low", D),
                    ("close", D), ("volume", D))
LABELS = _struct(("symbol", S), ("date", DT), ("label", I), ("type", S))
PREDICTIONS = _struct(("symbol", S), ("date", DT), ("version", S), ("type", S),
                      ("prediction", D))
STOCK_FEATURES = _struct(("date", DT), ("symbol", S), *[(c, D) for c in STOCK_FEATURE_COLUMNS])
PENNY_FEATURES = _struct(("date", DT), ("symbol", S), *[(c, D) for c in PENNY_FEATURE_COLUMNS])
TARGETS = WATCH_TARGETS


def feature_schema(table: str) -> T.StructType:
    """Internal schema of a feature table by its name."""
    return PENNY_FEATURES if table == "penny_coin_feature" else STOCK_FEATURES
