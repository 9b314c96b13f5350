"""Property tests of the vectorised recurrence kernel against plain Python loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from marketfold.functions import recursive
from marketfold.functions.recursive import OUTPUT_FIELDS, recurrences


def _inputs(h, lo, c):
    n = len(c)
    gain, loss, tr, pdm, mdm = (np.full(n, np.nan) for _ in range(5))
    for i in range(1, n):
        d = c[i] - c[i - 1]
        gain[i], loss[i] = max(d, 0.0), max(-d, 0.0)
        tr[i] = max(h[i], c[i - 1]) - min(lo[i], c[i - 1])
        up, down = h[i] - h[i - 1], lo[i - 1] - lo[i]
        pdm[i] = up if (up > down and up > 0) else 0.0
        mdm[i] = down if (down > up and down > 0) else 0.0
    return {"close": np.array(c), "gain": gain, "loss": loss, "tr": tr, "pdm": pdm, "mdm": mdm}


series = st.lists(st.tuples(st.floats(1, 100), st.floats(0, 3), st.floats(0, 3)),
                  min_size=1, max_size=80)


@settings(max_examples=60, deadline=None)
@given(series, st.lists(st.integers(1, 80), min_size=1, max_size=6))
def test_lookbacks_restart_like_plain_loops(rows, lengths):
    c = [r[0] for r in rows]
    h = [r[0] + r[1] for r in rows]
    lo = [r[0] - r[2] for r in rows]
    full = _inputs(h, lo, c)
    n = len(c)
    lengths = [min(L, n) for L in lengths]
    width = max(lengths)
    mats = {}
    for f, v in full.items():
        m = np.full((len(lengths), width), np.nan)
        for r, L in enumerate(lengths):
            m[r, :L] = v[n - L:]
        mats[f] = m
    res = recurrences(mats, np.array(lengths))
    for r, L in enumerate(lengths):
        sl = slice(n - L, n)
        expected = {
            "RSI": brute.rsi(c[sl])[-1], "ADX": brute.adx(h[sl], lo[sl], c[sl])[-1],
        }
        m_line, sig, hist = brute.macd(c[sl])
        expected.update({"MACD": m_line[-1], "MACD_signal": sig[-1], "MACD_hist": hist[-1]})
        for f in OUTPUT_FIELDS:
            got = res[f][r]
            got = None if np.isnan(got) else float(got)
            assert brute.close_enough(expected[f], got, 1e-9, 1e-9), (f, L, expected[f], got)


def test_large_batches_are_folded_in_parts_of_bounded_size(monkeypatch):
    rnd = np.random.default_rng(3)
    series, bars = 700, 500
    x = {f: rnd.random(series * bars) for f in recursive.INPUT_FIELDS}
    flat = pa.StructArray.from_arrays([pa.array(v) for v in x.values()], list(x))
    anchors = pa.StructArray.from_arrays([pa.array([bars - 1] * series), pa.array([bars] * series)], ["end", "len"])
    batch = pa.RecordBatch.from_arrays(
        [pa.array([f"S{k}" for k in range(series)]), pa.ListArray.from_arrays(pa.array(range(0, series * bars + 1, bars), pa.int32()), flat),
         pa.ListArray.from_arrays(pa.array(range(series + 1), pa.int32()), anchors)], ["symbol", "_bars", "_anchors"])
    whole = recursive.recurrences({f: v.reshape(series, bars) for f, v in x.items()}, np.full(series, bars), record_all=True)
    fold, sizes = recursive.recurrences, []
    monkeypatch.setattr(recursive, "recurrences", lambda m, *a, **k: sizes.append(m["close"].size) or fold(m, *a, **k))
    found = pa.Table.from_batches(recursive.series_batches([batch], record_all=True))
    assert max(sizes) <= 1 << 17 and sum(sizes) == series * bars
    assert found["symbol"].to_pylist()[::bars] == batch["symbol"].to_pylist()
    for f in recursive.OUTPUT_FIELDS:
        np.testing.assert_array_equal(found[f].to_numpy(), whole[f].ravel())
