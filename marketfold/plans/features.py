"""Feature rows for requests: the stock, top-coin and penny-coin builders.

Each builder takes clean bars (``symbol, date, open, high, low, close,
volume``) and requests (``symbol, date``) and returns one feature row per kept
request, every value computed on that request's lookback alone.

Plan shape (one shuffle of the bars, by symbol):

1. bars and requests are unioned and annotated in one window pass
   (:func:`marketfold.operators.lookback.mark_requests`), which flags the
   bars that anchor a request and drops symbols nobody asked for;
2. over the same partitioning and order, bounded-window indicators, the
   per-bar inputs of the recursive indicators and each anchor's lookback
   length (bars in the last 200 days for stocks, up to 150 bars for coins)
   are computed in generated code;
3. the recursive indicators (RSI, MACD, ADX) restart on every lookback.  Each
   symbol's bars are collected once (a group bounded by the calendar, with no
   new shuffle since the data is already partitioned by symbol) together with
   its anchors, and a vectorised Arrow kernel
   (:func:`marketfold.functions.recursive.series_batches`) folds every
   lookback of the batch at once;
4. the kernel passes each anchor's date and bounded values through, so no
   join back to the bars is needed.

Bounded indicators at the anchor equal their lookback-only values: a kept
stock lookback has at least 100 bars and a coin lookback is either 150 bars
or the symbol's whole history, while no bounded window spans more than 57
bars.

``engine="jvm"`` swaps step 3 for a per-anchor ``aggregate`` fold over a
window-collected lookback array: no Python at all, but several times slower.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.functions import recursive
from marketfold.functions.indicators import (FOLD_FIELDS, RECURSIVE_COLUMNS, fold_inputs,
                                             recursive_fold, with_bar_index, with_bounded_indicators)
from marketfold.operators.lookback import ORD, bars_as_known, mark_requests, union_requests
from marketfold.profiles import (COIN_LOOKBACK_BARS, PENNY_FEATURE_COLUMNS, STOCK_FEATURE_COLUMNS,
                                 STOCK_LOOKBACK_DAYS, STOCK_MIN_BARS)
from marketfold.sources.equity import PRICE_FIELDS

# Ship the Arrow kernel with the task instead of requiring this package on workers.
cloudpickle.register_pickle_by_value(recursive)

RECURSIVE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("bar_index", T.IntegerType())]
    + [T.StructField(c, T.DoubleType(), True) for c in RECURSIVE_COLUMNS])

DEFAULT_ENGINE = "arrow"


def recursive_at(rows: DataFrame, lookback_len: Column, record_all: bool = False,
                 carry: tuple = (), keys: tuple = ("symbol",)) -> DataFrame:
    """Recursive indicators of the lookbacks ending at rows where ``lookback_len`` is set.

    ``rows`` are bars with ``symbol``, ``bar_index`` (0, 1, ... per series, which
    the ``keys`` tell apart) and the fold inputs; a lookback of length L ending at bar i covers bars
    i - L + 1 .. i.  Returns symbol, bar_index, the ``carry`` columns of that
    bar and the five indicators, at the lookback's last bar (or at each of
    its bars with ``record_all``).  Carrying columns through the kernel avoids
    joining its output back to the bars.
    """
    carry = tuple(carry)
    carried = [F.col(c).alias(recursive.CARRY_PREFIX + c) for c in carry]
    # only bars that come out again need their carried columns
    in_bars, in_anchors = (carried, []) if record_all else ([], carried)
    grouped = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("bar_index", *FOLD_FIELDS, *in_bars))).alias("_bars"),
        F.collect_list(F.when(lookback_len.isNotNull(), F.struct(
            F.col("bar_index").alias("end"), lookback_len.cast("int").alias("len"), *in_anchors))).alias("_anchors"))
    grouped = grouped.select("symbol", "_bars", "_anchors")
    schema = T.StructType(RECURSIVE_SCHEMA.fields[:2] + [rows.schema[c] for c in carry]
                          + RECURSIVE_SCHEMA.fields[2:])

    def run(batches):
        return recursive.series_batches(batches, record_all=record_all, carry=carry)

    return grouped.mapInArrow(run, schema)


def _anchored_bars(bars: DataFrame, requests: DataFrame, anchor) -> DataFrame:
    m = mark_requests(union_requests(bars, requests))
    return m.where(F.col("symbol_has_req") & (F.col("_is_req") == 0)).select(
        "symbol", "date", *PRICE_FIELDS, ORD, anchor.alias("_anchor"))


def _assemble(b: DataFrame, keep: Column, lookback_len: Column, columns, engine: str | None,
              lookback_frame: Window, keys: tuple = ("symbol",)) -> DataFrame:
    bounded = [c for c in columns if c not in RECURSIVE_COLUMNS]
    if (engine or DEFAULT_ENGINE) == "jvm":
        b = b.select("*", F.collect_list(F.struct(*FOLD_FIELDS)).over(lookback_frame).alias("_lb"))
        rec = b.where(keep).withColumn("_rec", recursive_fold("_lb"))
        out = rec.select("*", *[F.col("_rec")[c].alias(c) for c in RECURSIVE_COLUMNS])
        return out.select("date", "symbol", *columns)
    rec = recursive_at(b, F.when(keep, lookback_len), carry=("date", *bounded), keys=keys)
    return rec.select("date", "symbol", *columns)


def stock_features(bars: DataFrame, requests: DataFrame, min_bars: int = STOCK_MIN_BARS,
                   engine: str | None = None) -> DataFrame:
    """Stock feature rows (date, symbol and the 29 columns) for requests with a full lookback.

    A request is kept when a bar is dated on D and the bars dated ``D - 200``
    to ``D`` number at least ``min_bars``.  Pre-filter ``bars`` to the dates
    ``min(D) - 200`` .. ``max(D)`` where possible; nothing earlier is read.
    """
    anchor = F.coalesce(F.col("next_is_req") & F.col("next_same_day"), F.lit(False))
    return _stock_rows(_anchored_bars(bars, requests, anchor), ("symbol",), min_bars, engine)


def _stock_rows(b: DataFrame, keys: tuple, min_bars: int, engine: str | None = None) -> DataFrame:
    """Stock features at the ``_anchor`` bars of the series that ``keys`` tell apart."""
    b = with_bar_index(b, keys, order=ORD)
    b = with_bounded_indicators(b, keys, order=ORD)
    days = Window.partitionBy(*keys).orderBy(ORD).rangeBetween(-2 * STOCK_LOOKBACK_DAYS, 0)
    b = b.select("*", *fold_inputs(keys, ORD), F.count(F.lit(1)).over(days).alias("_n"))
    keep = F.col("_anchor") & (F.col("_n") >= min_bars)
    return _assemble(b, keep, F.col("_n"), STOCK_FEATURE_COLUMNS, engine, days, keys)


def features_as_known(quotes: DataFrame, requests: DataFrame, min_bars: int = STOCK_MIN_BARS) -> DataFrame:
    """Stock feature rows computed from what had been fetched when each request's run started.

    Two requests of a symbol may see other values of the same bar, so each has a
    series of its own.  Bars arrive dealt by symbol, which keeps every series whole
    without another shuffle.
    """
    bars = bars_as_known(quotes, requests).select(
        "*", (F.unix_date("date") * 2).alias(ORD), (F.col("date") == F.col("request_date")).alias("_anchor"))
    return _stock_rows(bars, ("symbol", "request_date"), min_bars)


def coin_features(bars: DataFrame, requests: DataFrame, close_to_sma: bool = False,
                  lookback: int = COIN_LOOKBACK_BARS, engine: str | None = None) -> DataFrame:
    """Coin feature rows for requests, one per distinct anchor bar.

    The anchor is the latest bar on or before D; its date is the row's date.
    ``close_to_sma`` gives the penny-coin columns (MA7, MA20, MA50 as close over
    the average); otherwise the 29 stock-style columns.
    """
    anchor = F.coalesce(F.col("next_is_req"), F.lit(False))
    b = _anchored_bars(bars, requests, anchor)
    b = with_bar_index(b, ["symbol"], order=ORD)
    b = with_bounded_indicators(b, ["symbol"], close_to_sma=close_to_sma, order=ORD)
    b = b.select("*", *fold_inputs(["symbol"], ORD))
    frame = Window.partitionBy("symbol").orderBy(ORD).rowsBetween(-(lookback - 1), 0)
    length = F.least(F.col("bar_index") + 1, F.lit(lookback))
    columns = PENNY_FEATURE_COLUMNS if close_to_sma else STOCK_FEATURE_COLUMNS
    return _assemble(b, F.col("_anchor"), length, columns, engine, frame)
