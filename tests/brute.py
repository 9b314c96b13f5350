"""Plain-Python computations written straight from the indicator definitions.

Slow on purpose: loops over one series at a time, no shared code with the
library, used only to check it.
"""

from __future__ import annotations

import math


def _nan():
    return None


def sma(xs, n):
    return [None if i < n - 1 else sum(xs[i - n + 1:i + 1]) / n for i in range(len(xs))]


def ratio(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def rsi(close, n=14):
    out = [None] * len(close)
    g = lo = 0.0
    for i in range(1, len(close)):
        d = close[i] - close[i - 1]
        gain, loss = max(d, 0.0), max(-d, 0.0)
        if i < n:
            g += gain
            lo += loss
        elif i == n:
            g = (g + gain) / n
            lo = (lo + loss) / n
        else:
            g = (g * (n - 1) + gain) / n
            lo = (lo * (n - 1) + loss) / n
        if i >= n:
            out[i] = 0.0 if g + lo == 0 else 100 * g / (g + lo)
    return out


def ema_seeded(xs, n, start):
    """EMA(n) of xs seeded at index start + n - 1 with the mean of xs[start..start+n-1]."""
    out = [None] * len(xs)
    if len(xs) < start + n:
        return out
    e = sum(xs[start:start + n]) / n
    out[start + n - 1] = e
    for i in range(start + n, len(xs)):
        e = e + (xs[i] - e) * 2 / (n + 1)
        out[i] = e
    return out


def macd(close):
    n = len(close)
    e26 = ema_seeded(close, 26, 0)
    e12 = ema_seeded(close, 12, 14)
    line = [None if (e12[i] is None or e26[i] is None) else e12[i] - e26[i] for i in range(n)]
    sig = [None] * n
    if n >= 34:
        s = sum(line[25:34]) / 9
        sig[33] = s
        for i in range(34, n):
            s = s + (line[i] - s) * 2 / 10
            sig[i] = s
    m = [line[i] if i >= 33 else None for i in range(n)]
    hist = [None if sig[i] is None else m[i] - sig[i] for i in range(n)]
    return m, sig, hist


def adx(high, low, close, n=14):
    size = len(close)
    out = [None] * size
    s_tr = s_p = s_m = 0.0
    a = 0.0
    for i in range(1, size):
        up = high[i] - high[i - 1]
        down = low[i - 1] - low[i]
        pdm = up if (up > down and up > 0) else 0.0
        mdm = down if (down > up and down > 0) else 0.0
        tr = max(high[i], close[i - 1]) - min(low[i], close[i - 1])
        if i < n:
            s_tr += tr
            s_p += pdm
            s_m += mdm
            continue
        s_tr = s_tr - s_tr / n + tr
        s_p = s_p - s_p / n + pdm
        s_m = s_m - s_m / n + mdm
        degenerate = s_tr == 0 or (s_p + s_m) == 0
        dx = None if degenerate else 100 * abs(s_p - s_m) / (s_p + s_m)
        if i < 2 * n - 1:
            a += 0.0 if dx is None else dx
        elif i == 2 * n - 1:
            a = (a + (0.0 if dx is None else dx)) / n
        elif dx is not None:
            a = (a * (n - 1) + dx) / n
        if i >= 2 * n - 1:
            out[i] = a
    return out


def mfi(high, low, close, volume, n=14):
    size = len(close)
    tp = [(high[i] + low[i] + close[i]) / 3 for i in range(size)]
    out = [None] * size
    for i in range(n, size):
        pos = neg = 0.0
        for j in range(i - n + 1, i + 1):
            f = tp[j] * volume[j]
            if tp[j] > tp[j - 1]:
                pos += f
            elif tp[j] < tp[j - 1]:
                neg += f
        out[i] = 0.0 if pos + neg < 1 else 100 * pos / (pos + neg)
    return out


def stochastic(high, low, close):
    size = len(close)
    raw = [None] * size
    for i in range(13, size):
        hh, ll = max(high[i - 13:i + 1]), min(low[i - 13:i + 1])
        raw[i] = 0.0 if hh == ll else 100 * (close[i] - ll) / (hh - ll)
    k = [None if i < 15 else sum(raw[i - 2:i + 1]) / 3 for i in range(size)]
    d = [None if i < 17 else sum(k[i - 2:i + 1]) / 3 for i in range(size)]
    return [None if i < 17 else x for i, x in enumerate(k)], d


def all_features(o, h, lo, c, v, penny=False):
    """Every feature column at every index of one series, as a list of dicts."""
    size = len(c)
    mas = {p: sma(c, p) for p in (7, 9, 14, 18, 20, 26, 50, 52)}
    vm = {p: sma(v, p) for p in (7, 20, 50)}
    r = rsi(c)
    m, s, hist = macd(c)
    a = adx(h, lo, c)
    mf = mfi(h, lo, c, v)
    k, d = stochastic(h, lo, c)
    rows = []
    for i in range(size):
        row = {"volume": v[i], "open": o[i], "close": c[i],
               "price_change_ratio": ratio(c[i] - o[i], o[i]),
               "RSI": r[i], "MACD": m[i], "MACD_signal": s[i], "MACD_hist": hist[i],
               "Stoch_K": k[i], "Stoch_D": d[i], "ADX": a[i], "MFI": mf[i]}
        for p in (7, 20, 50):
            row[f"volume_mean_{p}_days_ratio"] = ratio(v[i], vm[p][i])
        if penny:
            for p in (7, 20, 50):
                row[f"MA{p}"] = ratio(c[i], mas[p][i])
        else:
            for p in (7, 9, 14, 18, 20, 26, 50, 52):
                row[f"MA{p}"] = mas[p][i]
            for x, y in ((9, 26), (9, 50), (26, 50)):
                row[f"MA{x}_MA{y}_ratio"] = ratio(mas[x][i], mas[y][i])
            for p in (9, 26, 50):
                row[f"MA{p}_trend"] = ratio(mas[p][i], mas[p][i - 7] if i >= 7 else None)
        rows.append(row)
    return rows


def close_enough(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
