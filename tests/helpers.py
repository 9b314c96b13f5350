"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume double"


def weekdays(start: dt.date, n: int) -> list:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series_rows(symbol: str, dates, closes, spread: float = 1.0, volumes=None, opens=None):
    rows = []
    for i, (d, c) in enumerate(zip(dates, closes)):
        v = 1000.0 if volumes is None else volumes[i]
        o = c if opens is None else opens[i]
        rows.append((symbol, d, float(o), float(c + spread), float(c - spread), float(c), float(v)))
    return rows
