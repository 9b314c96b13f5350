"""Recursive indicators (RSI, MACD, ADX) over many series at once, on Arrow batches.

Spark hands each task Arrow record batches (``mapInArrow``) whose rows are
symbols: the symbol's bars as a list of per-bar inputs (close, gain, loss,
true range, +DM, -DM) in date order, and the lookbacks wanted from them (a
request's lookback, or the whole history).  All lookbacks of a batch are
gathered into one left-aligned matrix, so bar index ``t`` of every lookback is
column ``t``; the recurrences then step over columns with vectorised NumPy
updates, and every branch depends on ``t`` only.

Definitions (TA-Lib conventions): RSI is Wilder-smoothed gain and loss seeded
with their mean over bars 1..14 (0 when both are 0); EMA(n) is seeded with
the mean of its first n inputs, then ``e += (x - e) * 2 / (n + 1)``; EMA26 of
close starts at bar 25 from bars 0..25 and EMA12 from bars 14..25; the signal
is EMA9 of MACD seeded over bars 25..33; ADX seeds Wilder sums of TR, +DM, -DM
over bars 1..13, then ``s = s - s / 14 + x``; DX = 100 |P - M| / (P + M); ADX
is the mean DX over bars 14..27, then ``(13 ADX + DX) / 14``, and a bar whose
TR sum or P + M is 0 adds 0 to the seed and later leaves ADX unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

INPUT_FIELDS = ("close", "gain", "loss", "tr", "pdm", "mdm")
OUTPUT_FIELDS = ("RSI", "MACD", "MACD_signal", "MACD_hist", "ADX")

RSI_N = 14
ADX_N = 14
FAST, SLOW, SIGNAL = 12, 26, 9
RSI_FIRST = RSI_N
MACD_FIRST = SLOW - 1 + SIGNAL - 1
ADX_FIRST = 2 * ADX_N - 1


def recurrences(x: dict, lengths: np.ndarray, record_all: bool = False) -> dict:
    """Run the recurrences over left-aligned series.

    ``x`` maps each input field to an (R, T) matrix; ``lengths`` gives each
    row's series length.  Returns, per output field, the value at each row's
    last bar (shape (R,)) or, with ``record_all``, at every bar (shape (R, T),
    NaN past a row's end or before the indicator is defined).
    """
    close = x["close"]
    rows, width = close.shape
    shape = (rows, width) if record_all else (rows,)
    out = {f: np.full(shape, np.nan) for f in OUTPUT_FIELDS}
    last = lengths - 1
    z = np.zeros(rows)
    g, lo, e12, e26, sig, s_tr, s_p, s_m, adx = (z.copy() for _ in range(9))
    a_fast, a_slow, a_sig = 2.0 / (FAST + 1), 2.0 / (SLOW + 1), 2.0 / (SIGNAL + 1)
    slow_seed, fast_start = SLOW - 1, SLOW - FAST
    for t in range(width):
        c = close[:, t]
        if t > 0:
            gain, loss = x["gain"][:, t], x["loss"][:, t]
            if t < RSI_N:
                g, lo = g + gain, lo + loss
            elif t == RSI_N:
                g, lo = (g + gain) / RSI_N, (lo + loss) / RSI_N
            else:
                g, lo = (g * (RSI_N - 1) + gain) / RSI_N, (lo * (RSI_N - 1) + loss) / RSI_N
            tr, pdm, mdm = x["tr"][:, t], x["pdm"][:, t], x["mdm"][:, t]
            if t < ADX_N:
                s_tr, s_p, s_m = s_tr + tr, s_p + pdm, s_m + mdm
            else:
                s_tr = s_tr - s_tr / ADX_N + tr
                s_p = s_p - s_p / ADX_N + pdm
                s_m = s_m - s_m / ADX_N + mdm
                total = s_p + s_m
                ok = (s_tr != 0) & (total != 0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    dx = np.where(ok, 100.0 * np.abs(s_p - s_m) / np.where(ok, total, 1.0), 0.0)
                if t < ADX_FIRST:
                    adx = adx + dx
                elif t == ADX_FIRST:
                    adx = (adx + dx) / ADX_N
                else:
                    adx = np.where(ok, (adx * (ADX_N - 1) + dx) / ADX_N, adx)
        if t < slow_seed:
            e26 = e26 + c
            if t >= fast_start:
                e12 = e12 + c
        elif t == slow_seed:
            e26, e12 = (e26 + c) / SLOW, (e12 + c) / FAST
        else:
            e26 = e26 + (c - e26) * a_slow
            e12 = e12 + (c - e12) * a_fast
        macd = e12 - e26
        if slow_seed <= t < MACD_FIRST:
            sig = sig + macd
        elif t == MACD_FIRST:
            sig = (sig + macd) / SIGNAL
        elif t > MACD_FIRST:
            sig = sig + (macd - sig) * a_sig

        values = {}
        if t >= RSI_FIRST:
            with np.errstate(divide="ignore", invalid="ignore"):
                values["RSI"] = np.where(g + lo == 0, 0.0, 100.0 * g / (g + lo))
        if t >= MACD_FIRST:
            values["MACD"], values["MACD_signal"], values["MACD_hist"] = macd, sig, macd - sig
        if t >= ADX_FIRST:
            values["ADX"] = adx
        if not values:
            continue
        if record_all:
            live = t <= last
            for f, v in values.items():
                out[f][:, t] = np.where(live, v, np.nan)
        else:
            done = last == t
            if done.any():
                for f, v in values.items():
                    out[f][done] = v[done]
    return out


def _offsets(arr: pa.ListArray) -> np.ndarray:
    o = arr.offsets.to_numpy()
    return (o - o[0]).astype(np.int64)


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def series_batches(batches, record_all: bool = False, carry: tuple = ()):
    """``mapInArrow`` body: recursive indicators for many lookbacks of many symbols.

    Each input row is one symbol: ``symbol``, ``_bars`` (list of structs with
    the :data:`INPUT_FIELDS`, ordered by bar index from 0) and ``_anchors``
    (list of structs ``end``, ``len``: a lookback of ``len`` bars ending at bar
    ``end``).  Every lookback restarts the recurrences at its first bar.

    Output rows are ``symbol``, ``bar_index``, the ``carry`` fields of that
    bar and the five indicators: one row per lookback at its last bar (``carry``
    is passed through from ``_anchors``), or with ``record_all`` one row per bar of
    each lookback (from ``_bars``).  Lookbacks are gathered into left-aligned matrices of at most
    about :data:`STEP_CELLS` values, so memory does not grow with the batch, and
    the work is a few hundred vectorised steps per matrix.
    """
    for batch in batches:
        for part in _parts(batch):
            bars, anchors = part.column("_bars"), part.column("_anchors")
            b_off, a_off = _offsets(bars), _offsets(anchors)
            flat = bars.flatten()
            values = {f: flat.field(f).to_numpy(zero_copy_only=False).astype(float)
                      for f in INPUT_FIELDS}
            a_flat = anchors.flatten()
            end = a_flat.field("end").to_numpy(zero_copy_only=False).astype(np.int64)
            length = a_flat.field("len").to_numpy(zero_copy_only=False).astype(np.int64)
            if end.size == 0:
                continue
            owner_all = np.repeat(np.arange(part.num_rows), np.diff(a_off))
            symbols = part.column("symbol")
            step = max(1, STEP_CELLS // int(length.max()))
            for lo in range(0, end.size, step):
                sl = slice(lo, lo + step)
                passed = flat if record_all else a_flat.slice(lo, step)
                yield _chunk(symbols, values, passed, carry, b_off, owner_all[sl], end[sl], length[sl],
                             record_all)


def _parts(batch: pa.RecordBatch):
    """Runs of whole rows with at most about :data:`STEP_CELLS` bars each."""
    ends = _offsets(batch.column("_bars"))
    row = 0
    while row < batch.num_rows:
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + STEP_CELLS, side="right")) - 1)
        yield batch.slice(row, after - row)
        row = after


# Prefix of passed-through fields inside ``_bars`` (keeps them apart from the inputs).
CARRY_PREFIX = "_c_"

# Values per matrix and bars per part of a batch.
STEP_CELLS = 1 << 17


def _chunk(symbols, values, passed, carry, b_off, owner, end, length, record_all):
    start = b_off[owner] + end - length + 1
    width = int(length.max())
    cols = np.arange(width)[None, :]
    live = cols < length[:, None]
    idx = np.where(live, start[:, None] + cols, 0)
    mats = {f: np.where(live, v[idx], np.nan) if v.size else np.full(idx.shape, np.nan)
            for f, v in values.items()}
    res = recurrences(mats, length, record_all=record_all)
    # flattened, since the fields of a slice start at its first row only then
    columns = dict(zip((f.name for f in passed.type), passed.flatten()))
    if record_all:
        rows_owner = np.repeat(owner, length)
        bar_index = (end - length + 1)[:, None] + cols
        positions = idx[live]
        out = [symbols.take(pa.array(rows_owner)), pa.array(bar_index[live].astype(np.int32))]
        out += [columns[CARRY_PREFIX + c].take(pa.array(positions)) for c in carry]
        out += [_nullable(res[f][live]) for f in OUTPUT_FIELDS]
    else:
        out = [symbols.take(pa.array(owner)), pa.array(end.astype(np.int32))]
        out += [columns[CARRY_PREFIX + c] for c in carry]
        out += [_nullable(res[f]) for f in OUTPUT_FIELDS]
    return pa.RecordBatch.from_arrays(out, names=["symbol", "bar_index", *carry, *OUTPUT_FIELDS])
