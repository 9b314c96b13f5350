"""Gaps, corrections, knowledge at a date, rebuilds and walk-forward training against plain loops."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from marketfold.models.metrics import metric_intervals
from marketfold.operators.gaps import bar_gaps
from marketfold.operators.lookback import bars_as_known
from marketfold.operators.selection import exact_quantiles
from marketfold.plans import daily
from marketfold.plans.features import features_as_known, stock_features
from marketfold.plans.walk_forward import walk_forward
from marketfold.profiles import STOCK
from marketfold.runs import seeded_warehouse
from marketfold.sources.equity import equity_bars_from_quotes

START = dt.date(2024, 1, 1)
QUOTES = "fetch_id long, symbol string, fetched_at timestamp, time timestamp, open double, high double, low double, close double, volume double"
BARS = "symbol string, date date, open double, high double, low double, close double, volume double"


def day(n):
    return START + dt.timedelta(days=n)


def test_gaps_equal_a_plain_loop(spark):
    rnd = random.Random(5)
    bars = set()
    for k in range(14):
        first, last = sorted(rnd.sample(range(60), 2))
        bars |= {("ab"[k % 2], f"S{k}", day(d)) for d in range(first, last) if rnd.random() < (0.8 if d % 7 < 5 else 0.2)}
    bars |= {("a", "LONE", day(5))}
    held = defaultdict(set)
    for source, symbol, date in bars:
        held[source, symbol].add(date)
    expected = set()
    for source in "ab":
        mine = {s: d for (x, s), d in held.items() if x == source}
        listed = lambda d: [s for s, dates in mine.items() if min(dates) <= d <= max(dates)]
        sessions = [d for d in map(day, range(60)) if listed(d) and sum(d in mine[s] for s in listed(d)) >= len(listed(d)) / 2]
        for symbol, dates in mine.items():
            run = []
            for d in [*(s for s in sessions if min(dates) <= s <= max(dates)), None]:
                if d is not None and d not in dates:
                    run.append(d)
                elif run:
                    expected.add((source, symbol, run[0], run[-1], len(run)))
                    run = []
    found = bar_gaps(spark.createDataFrame(sorted(bars), "source string, symbol string, date date"))
    assert expected and set(map(tuple, found.collect())) == expected


def test_bars_as_known_equal_a_plain_loop(spark):
    rnd = random.Random(7)
    noon = lambda d, hours: dt.datetime.combine(day(d), dt.time()) + dt.timedelta(hours=hours)
    quotes = []
    for fetch in range(150):
        seen = rnd.randint(0, 420)
        for d in rnd.sample(range(max(0, seen - 20), seen + 1), min(5, seen + 1)):
            value = rnd.choice([1.0, 1.0, 2.0, None])
            quotes.append((fetch % 140, rnd.choice(["AB", "ab ", "C"]), noon(seen, rnd.choice([11, 12, 13])), noon(d, 0), value, 1.0, 1.0, 1.0, float(d)))
    requests = [(s, day(rnd.randint(0, 430))) for s in ("AB", "C", "NONE") for _ in range(25)]
    expected = []
    for symbol, date in set(requests):
        best = {}
        for fetch, name, seen, time, *values in quotes:
            known = seen <= dt.datetime.combine(date, dt.time(12)) and date - dt.timedelta(days=200) <= time.date() <= date
            if name.strip().upper() == symbol and None not in values and known:
                best[time.date()] = max(best.get(time.date(), (dt.datetime.min,)), (seen, fetch, *values))
        expected += [(symbol, date, d, *v[2:]) for d, v in best.items()]
    found = bars_as_known(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(requests, "symbol string, date date"))
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_quantiles_narrow_down_to_few_values(spark):
    rng = np.random.default_rng(4)
    columns = {"a": rng.normal(size=6000), "b": np.where(rng.random(6000) < 0.6, 3.0, rng.normal(size=6000)), "c": np.full(6000, np.nan)}
    columns["a"][:50] = np.nan
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], "a double, b double, c double")
    found = exact_quantiles(df, list(columns), [0.25, 0.5, 1.0], task_values=40, accuracy=500)
    for name in "ab":
        assert found[name] == pytest.approx(np.nanquantile(columns[name], [0.25, 0.5, 1.0]), abs=1e-12)
    assert found["c"] == [None] * 3


def plain_walk(rows, month):
    """Metrics of one month with NumPy: fences, scaling and an exact fit by Newton's method."""
    past, test = (np.array([r[1:] for r in rows if keep(r[0].replace(day=1))], float) for keep in (lambda m: m < month, lambda m: m == month))
    q1, q3 = np.nanquantile(past[:, 1:], [0.25, 0.75], axis=0)
    out = (past[:, 1:] < q1 - 1.5 * (q3 - q1)) | (past[:, 1:] > q3 + 1.5 * (q3 - q1))
    train = past[~out.any(axis=1) & ~np.isnan(past).any(axis=1)]
    y, x = train[:, 0], train[:, 1:]
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    b, ridge = np.zeros(z.shape[1]), np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve(z.T @ (z * (w * p * (1 - p))[:, None]) + ridge, z.T @ (w * (p - y)) + ridge @ b)
    t = (np.where(np.isnan(test[:, 1:]), -1e11, test[:, 1:]) - mean) / scale
    with np.errstate(over="ignore"):
        p = 1 / (1 + np.exp(-(t @ b[:-1] + b[-1])))
    hit, y = p >= 0.5, test[:, 0] == 1
    pairs = p[y][:, None] - p[~y][None, :]
    return len(train), len(test), np.mean(hit == y), hit[y].mean(), np.mean((pairs > 0) + (pairs == 0) / 2)


def test_walk_forward_sees_the_past_alone(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(500):
        label = int(rnd.random() < 0.4)
        rows.append((day(k // 4), label, rnd.gauss(label, 1) if rnd.random() > 0.03 else None, rnd.choice([1, 1, 1, 40]) * rnd.gauss(0, 2)))
    run = lambda rows: {r.month: r for r in walk_forward(spark, spark.createDataFrame(rows, "date date, label int, x double, y double"), ["x", "y"]).collect()}
    found = run(rows)
    assert len(found) == 4
    for month, r in found.items():
        assert (r.n_train, r.n_test, r.accuracy, r.recall, r.auc) == pytest.approx(plain_walk(rows, month), abs=1e-9)
    early = run(random.Random(1).sample([r for r in rows if r[0] < dt.date(2024, 4, 1)], sum(r[0] < dt.date(2024, 4, 1) for r in rows)))
    assert len(early) == 2
    for month, r in early.items():
        assert tuple(r)[1:] == pytest.approx(tuple(found[month])[1:], abs=1e-9)


def test_missed_predictions_are_added_once(spark, data_dir):
    folder, date = f"{data_dir}/sf0.001", dt.date(2024, 12, 31)
    wh = seeded_warehouse(spark, folder, "test-predictions", ["prediction_results"])
    before = set(map(repr, wh.read("prediction_results").collect()))
    added = daily.prediction_backfill(spark, folder, wh, date).select("symbol", "date", "version", "type", "prediction").collect()
    assert added and set(map(repr, wh.read("prediction_results").collect())) == before | set(map(repr, added))
    assert daily.prediction_backfill(spark, folder, wh, date, markets=(STOCK,)).isEmpty()


def test_intervals_are_those_of_resampling(spark):
    rng = np.random.default_rng(8)
    groups = {"small": 40, "large": 3000, "one class": 30}
    rows = []
    for name, n in groups.items():
        label = np.zeros(n, int) if name == "one class" else (rng.random(n) < 0.4).astype(int)
        score = np.round(np.clip(rng.normal(0.45 + 0.2 * label, 0.25), 0, 1), 2 if name == "small" else 6)
        rows += [(name, int(y), float(p)) for y, p in zip(label, score)]
    found = {(r.name, r.metric): r for r in metric_intervals(spark.createDataFrame(rows, "name string, label int, p1 double"), ["name"], 0.94, cells=100).collect()}
    assert len(found) == 18

    def plain(y, p):
        told, signal = p >= 0.5, p >= 0.94
        tp, share = (told & (y == 1)).sum(), lambda a, b: a / b if b else 0.0
        precision, recall = share(tp, told.sum()), share(tp, (y == 1).sum())
        pairs = p[y == 1][:, None] - p[y == 0][None, :]
        return {"accuracy": (told == (y == 1)).mean(), "precision": precision, "recall": recall, "f1": share(2 * precision * recall, precision + recall),
                "roc_auc": np.mean((pairs > 0) + (pairs == 0) / 2) if pairs.size else None, "signal_precision": share((signal & (y == 1)).sum(), signal.sum())}

    for name, n in groups.items():
        y, p = (np.array([r[k] for r in rows if r[0] == name]) for k in (1, 2))
        drawn = [plain(y[at], p[at]) for at in rng.integers(0, n, (1500, n))]
        for metric, value in plain(y, p).items():
            r = found[name, metric]
            assert r.n_rows == n and (r.value is None if value is None else r.value == pytest.approx(value, abs=1e-9))
            some = [d[metric] for d in drawn if d[metric] is not None]
            if value is None:
                assert r.lower is None and r.upper is None
            else:
                slack = 1e-9 if name != "large" else 2e-4  # score ranges stand for their rows
                assert np.quantile(some, 0.008) - slack <= r.lower <= np.quantile(some, 0.045) + slack
                assert np.quantile(some, 0.955) - slack <= r.upper <= np.quantile(some, 0.992) + slack


def test_lookbacks_as_known_are_not_shuffled(spark):
    """Only quotes and requests are dealt to tasks, not the many rows that they make together."""
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    quotes = spark.createDataFrame([(1, "AAA", day, day, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                   "fetch_id long, symbol string, fetched_at timestamp, time timestamp, open double, high double, low double, close double, volume double")
    found = features_as_known(quotes, spark.createDataFrame([("AAA", day.date())], "symbol string, date date"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
