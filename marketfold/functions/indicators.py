"""Technical indicators as Spark column expressions.

Two families:

* **Bounded windows** (moving averages, volume ratios, the stochastic
  oscillator, money flow, ratios and trends) need at most 57 consecutive bars.
  They are window functions over ``partitionBy(series).orderBy(date)`` with
  ``rowsBetween`` frames, so frames count bars, not days, and everything stays
  in whole-stage generated code.  A value is NULL until its frame is full,
  which is what the bar index guard does.

* **Recursive smoothers** (Wilder's RSI, the MACD EMAs, ADX) depend on every
  bar since the series start.  :func:`fold_inputs` prepares their per-bar
  inputs here; the recurrences run in the Arrow kernel of
  :mod:`marketfold.functions.recursive`, or, with no Python at all, as one
  fused left fold with ``aggregate`` over a lookback's array of bars
  (:func:`recursive_fold`).

Conventions (the TA-Lib ones): EMA(n) is seeded with the mean of its first n
values, then ``e += (x - e) * 2 / (n + 1)``; Wilder smoothing seeds with a mean
(or a sum for ADX's directional sums) and then ``s = (13 s + x) / 14``.
Divisions by zero give NULL; the oscillators' 0/0 cases give 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMA_PERIODS = (7, 9, 14, 18, 20, 26, 50, 52)
VOLUME_PERIODS = (7, 20, 50)
CLOSE_TO_SMA_PERIODS = (7, 20, 50)
TREND_PERIODS = (9, 26, 50)
TREND_LAG = 7
CROSS_PAIRS = ((9, 26), (9, 50), (26, 50))
RSI_PERIOD = 14
MFI_PERIOD = 14
STOCH_PERIOD, STOCH_SMOOTH_K, STOCH_SMOOTH_D = 14, 3, 3
ADX_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# First bar index with a value, per recursive indicator.
RSI_FIRST = RSI_PERIOD
MACD_FIRST = MACD_SLOW - 1 + MACD_SIGNAL - 1
ADX_FIRST = 2 * ADX_PERIOD - 1


def series_window(keys, order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _ready(idx: Column, n: int, value: Column) -> Column:
    """``value`` once bar ``idx`` closes a full frame of ``n`` bars, else NULL."""
    return F.when(idx >= n - 1, value)


def with_bar_index(bars: DataFrame, keys, order: str = "date") -> DataFrame:
    """Number each series' bars from 0 in date order."""
    return bars.withColumn("bar_index", F.row_number().over(series_window(keys, order)) - 1)


def with_bounded_indicators(bars: DataFrame, keys, close_to_sma: bool = False,
                            order: str = "date") -> DataFrame:
    """Add every bounded-window feature column to bars carrying ``bar_index``.

    With ``close_to_sma`` the MA7, MA20 and MA50 columns hold close over the
    moving average (the penny-coin form) and the other averages are omitted.
    Three projection levels are needed because the stochastic smooths twice
    and the trend looks back at an average; all share one window spec, so the
    bars are shuffled and sorted once.  ``order`` must increase with the date
    (it may be a day number) so callers can share one sort with other windows.
    """
    w = series_window(keys, order)
    idx = F.col("bar_index")
    close, volume = F.col("close"), F.col("volume")

    tp = (F.col("high") + F.col("low") + close) / 3
    prev_tp = F.lag(tp, 1).over(w)
    flow = tp * volume
    pos_flow = F.when(tp > prev_tp, flow).otherwise(F.lit(0.0))
    neg_flow = F.when(tp < prev_tp, flow).otherwise(F.lit(0.0))
    lowest = F.min("low").over(_frame(w, STOCH_PERIOD))
    highest = F.max("high").over(_frame(w, STOCH_PERIOD))

    level1 = [
        F.try_divide(close - F.col("open"), F.col("open")).alias("price_change_ratio"),
        *[_ready(idx, n, F.try_divide(volume, F.avg(volume).over(_frame(w, n))))
          .alias(f"volume_mean_{n}_days_ratio") for n in VOLUME_PERIODS],
        *[_ready(idx, n, F.avg(close).over(_frame(w, n))).alias(f"_sma{n}")
          for n in sorted(set(SMA_PERIODS) | set(CLOSE_TO_SMA_PERIODS))],
        _ready(idx, STOCH_PERIOD,
               F.when(highest == lowest, F.lit(0.0))
               .otherwise(100 * (close - lowest) / (highest - lowest))).alias("_stoch_raw"),
        F.sum(pos_flow).over(_frame(w, MFI_PERIOD)).alias("_mfi_pos"),
        F.sum(neg_flow).over(_frame(w, MFI_PERIOD)).alias("_mfi_neg"),
    ]
    df = bars.select("*", *level1)

    pos, neg = F.col("_mfi_pos"), F.col("_mfi_neg")
    level2 = [
        F.when(idx >= MFI_PERIOD,
               F.when(pos + neg < 1, F.lit(0.0)).otherwise(100 * pos / (pos + neg))).alias("MFI"),
        F.when(idx >= STOCH_PERIOD + STOCH_SMOOTH_K - 2,
               F.avg("_stoch_raw").over(_frame(w, STOCH_SMOOTH_K))).alias("_stoch_k"),
        *[F.lag(f"_sma{n}", TREND_LAG).over(w).alias(f"_sma{n}_prev") for n in TREND_PERIODS],
    ]
    df = df.select("*", *level2)

    # both lines start together, at the first bar of the slower one
    both = idx >= STOCH_PERIOD + STOCH_SMOOTH_K + STOCH_SMOOTH_D - 3
    level3 = [
        F.when(both, F.col("_stoch_k")).alias("Stoch_K"),
        F.when(both, F.avg("_stoch_k").over(_frame(w, STOCH_SMOOTH_D))).alias("Stoch_D"),
    ]
    df = df.select("*", *level3)

    if close_to_sma:
        extra = [F.try_divide(close, F.col(f"_sma{n}")).alias(f"MA{n}") for n in CLOSE_TO_SMA_PERIODS]
    else:
        extra = [F.col(f"_sma{n}").alias(f"MA{n}") for n in SMA_PERIODS]
        extra += [F.try_divide(F.col(f"_sma{a}"), F.col(f"_sma{b}")).alias(f"MA{a}_MA{b}_ratio")
                  for a, b in CROSS_PAIRS]
        extra += [F.try_divide(F.col(f"_sma{n}"), F.col(f"_sma{n}_prev")).alias(f"MA{n}_trend")
                  for n in TREND_PERIODS]
    own_temps = {c for c in df.columns if c not in bars.columns and c.startswith("_")}
    keep = [c for c in df.columns if c not in own_temps]
    return df.select(*keep, *extra)


# --------------------------------------------------------------------------
# Recursive indicators as one fused fold over an ordered array of bars.
# --------------------------------------------------------------------------

def _d(x) -> Column:
    return F.lit(float(x))


def fold_inputs(keys, order: str = "date") -> list:
    """Per-bar inputs of the fold, from the previous bar: gain, loss, tr, pdm, mdm.

    Computed with ``lag`` in generated code so the fold only runs the
    recurrences.  A lookback's first element never reads them.
    """
    w = series_window(keys, order)
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    pc, ph, pl = F.lag("close", 1).over(w), F.lag("high", 1).over(w), F.lag("low", 1).over(w)
    delta = c - pc
    up, down = h - ph, pl - lo
    return [
        F.greatest(delta, _d(0.0)).alias("gain"),
        F.greatest(-delta, _d(0.0)).alias("loss"),
        (F.greatest(h, pc) - F.least(lo, pc)).alias("tr"),
        F.when((up > down) & (up > 0), up).otherwise(_d(0.0)).alias("pdm"),
        F.when((down > up) & (down > 0), down).otherwise(_d(0.0)).alias("mdm"),
    ]


FOLD_FIELDS = ("close", "gain", "loss", "tr", "pdm", "mdm")


def _initial_state() -> Column:
    zero = _d(0.0)
    return F.struct(F.lit(-1).alias("i"), *[zero.alias(n) for n in
                                            ("g", "l", "e12", "e26", "sig", "str", "sp", "sm", "adx")])


def _signal_after(k: Column, acc: Column) -> Column:
    """Signal line once bar ``k`` is folded in; ``acc`` holds the EMAs at ``k``."""
    m = acc["e12"] - acc["e26"]
    first = MACD_SLOW - 1
    return (F.when(k < first, _d(0.0)).when(k < MACD_FIRST, acc["sig"] + m)
            .when(k == MACD_FIRST, (acc["sig"] + m) / MACD_SIGNAL)
            .otherwise(acc["sig"] + (m - acc["sig"]) * (2.0 / (MACD_SIGNAL + 1))))


def _adx_after(k: Column, acc: Column) -> Column:
    """ADX once bar ``k`` is folded in; ``acc`` holds the Wilder sums at ``k``."""
    m = ADX_PERIOD
    p, q = acc["sp"], acc["sm"]
    degenerate = (acc["str"] == 0) | ((p + q) == 0)
    dx = F.when(degenerate, _d(0.0)).otherwise(100 * F.abs(p - q) / (p + q))
    return (F.when(k < m, _d(0.0)).when(k < ADX_FIRST, acc["adx"] + dx)
            .when(k == ADX_FIRST, (acc["adx"] + dx) / m)
            .otherwise(F.when(degenerate, acc["adx"]).otherwise((acc["adx"] * (m - 1) + dx) / m)))


def _step(acc: Column, bar: Column) -> Column:
    """Advance the recurrences to index ``i = acc.i + 1``.

    Every expression reads only the state and the element, never another new
    value, so no sub-expression is evaluated twice: the signal line and ADX,
    which depend on values of the same bar, are advanced for bar ``i - 1``
    here and for the last bar in :func:`_finish`.
    """
    i = acc["i"] + 1
    c = bar["close"]
    n = RSI_PERIOD
    g = (F.when(i == 0, _d(0.0)).when(i < n, acc["g"] + bar["gain"])
         .when(i == n, (acc["g"] + bar["gain"]) / n).otherwise((acc["g"] * (n - 1) + bar["gain"]) / n))
    lo = (F.when(i == 0, _d(0.0)).when(i < n, acc["l"] + bar["loss"])
          .when(i == n, (acc["l"] + bar["loss"]) / n).otherwise((acc["l"] * (n - 1) + bar["loss"]) / n))
    slow_seed = MACD_SLOW - 1
    fast_start = MACD_SLOW - MACD_FAST
    e26 = (F.when(i < slow_seed, acc["e26"] + c).when(i == slow_seed, (acc["e26"] + c) / MACD_SLOW)
           .otherwise(acc["e26"] + (c - acc["e26"]) * (2.0 / (MACD_SLOW + 1))))
    e12 = (F.when(i < fast_start, _d(0.0)).when(i < slow_seed, acc["e12"] + c)
           .when(i == slow_seed, (acc["e12"] + c) / MACD_FAST)
           .otherwise(acc["e12"] + (c - acc["e12"]) * (2.0 / (MACD_FAST + 1))))
    m = ADX_PERIOD

    def wilder_sum(prev: Column, x: Column) -> Column:
        return F.when(i == 0, _d(0.0)).when(i < m, prev + x).otherwise(prev - prev / m + x)

    return F.struct(
        i.alias("i"), g.alias("g"), lo.alias("l"), e12.alias("e12"), e26.alias("e26"),
        _signal_after(i - 1, acc).alias("sig"),
        wilder_sum(acc["str"], bar["tr"]).alias("str"),
        wilder_sum(acc["sp"], bar["pdm"]).alias("sp"),
        wilder_sum(acc["sm"], bar["mdm"]).alias("sm"),
        _adx_after(i - 1, acc).alias("adx"))


def _finish(acc: Column) -> Column:
    i = acc["i"]
    g, lo = acc["g"], acc["l"]
    rsi = F.when(i >= RSI_FIRST, F.when(g + lo == 0, _d(0.0)).otherwise(100 * g / (g + lo)))
    ready = i >= MACD_FIRST
    macd = acc["e12"] - acc["e26"]
    sig = _signal_after(i, acc)
    return F.struct(
        rsi.alias("RSI"),
        F.when(ready, macd).alias("MACD"),
        F.when(ready, sig).alias("MACD_signal"),
        F.when(ready, macd - sig).alias("MACD_hist"),
        F.when(i >= ADX_FIRST, _adx_after(i, acc)).alias("ADX"))


def recursive_fold(bars: str | Column) -> Column:
    """RSI, MACD, MACD_signal, MACD_hist and ADX at the last element of ``bars``.

    ``bars`` is an array of structs with the :data:`FOLD_FIELDS` (from
    :func:`fold_inputs`) in date order; index 0 is its first element, so the
    recursions restart per array.  The result is a struct with those five
    fields.
    """
    col = F.col(bars) if isinstance(bars, str) else bars
    return F.aggregate(col, _initial_state(), _step, _finish)


RECURSIVE_COLUMNS = ("RSI", "MACD", "MACD_signal", "MACD_hist", "ADX")
