"""Scoring, training and watch-list jobs against plain NumPy and pandas versions over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketfold.models import prep
from marketfold.plans import train
from marketfold.profiles import PENNY_COIN, STOCK, TOP_COIN, TREND_INPUTS, profile
from marketfold.runs import SNAPSHOT_DATE, daily, learning, tables
from marketfold.sources.tables import read_features, read_labels

MARKETS = {STOCK: "StockLogisticRegression", TOP_COIN: "TopCoinLogisticRegression", PENNY_COIN: "PennyCoinLogisticRegression"}
FEATURES = {STOCK: "stock_feature", TOP_COIN: "top_coin_feature", PENNY_COIN: "penny_coin_feature"}
DAY = SNAPSHOT_DATE.strftime("%Y%m%d")


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _table(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def _model(base, name, version=None):
    """A logistic model's registry row: the given version, or the latest in production."""
    r = _table(base, "model_registry")
    r = r[r.model_name == name]
    r = r[r.version == version] if version else r[r.stage == "Production"]
    return r.sort_values("version").iloc[-1]


def _scores(rows, model, market):
    """(type, symbol, date) to probability, row by row."""
    found = {}
    for row in rows.to_dict("records"):
        z = float(model.intercept)
        values = [row[i["feature"]] for i in model.inputs]
        if market != STOCK and any(pd.isna(v) for v in values):
            continue
        for i, v in zip(model.inputs, values):
            z += i["coef"] * ((-1e11 if pd.isna(v) else v) - i["mean"]) / i["scale"]
        with np.errstate(over="ignore"):
            found[market, row["symbol"], row["date"]] = float(1 / (1 + np.exp(-z)))
    return found


def _assert_scores(df, expected):
    rows = df.collect()
    found = {(r.type, r.symbol, r.date.strftime("%Y%m%d")): r.prediction for r in rows}
    assert len(found) == len(rows) and {r.version for r in rows} == {"v1"}
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-12)


def _active(base, market):
    t = _table(base, "watch_targets")
    return set(t[(t.type == market) & (t.status == 1)].symbol)


def test_every_stored_row_is_scored(spark, small):
    _assert_scores(learning.batch_score(spark, small),
                   _scores(_table(small, "stock_feature"), _model(small, MARKETS[STOCK], 2), STOCK))


def test_latest_rows_are_scored_with_the_production_models(spark, small):
    expected = {}
    for market, name in MARKETS.items():
        rows = _table(small, FEATURES[market])
        expected |= _scores(rows[rows.date == rows.date.max()], _model(small, name), market)
    _assert_scores(learning.staged_model_score(spark, small), expected)


@pytest.mark.parametrize("market, job", [(TOP_COIN, daily.top_coin_daily_scoring), (PENNY_COIN, daily.penny_coin_daily_scoring)])
def test_active_coins_are_scored(spark, small, market, job):
    rows = _table(small, FEATURES[market])
    rows = rows[(rows.date == DAY) & rows.symbol.isin(_active(small, market))]
    _assert_scores(job(spark, small), _scores(rows, _model(small, MARKETS[market]), market))


def test_the_daily_run_scores_what_it_built(spark, small):
    expected = {}
    jobs = {STOCK: daily.stock_daily_features, TOP_COIN: daily.top_coin_daily_features, PENNY_COIN: daily.penny_coin_daily_features}
    for market, job in jobs.items():
        rows = job(spark, small).toPandas()
        rows["date"] = pd.to_datetime(rows["date"]).dt.strftime("%Y%m%d")
        if market != STOCK:  # stocks replace the date, coins keep stored rows that the run doesn't build
            rows = pd.concat([_table(small, FEATURES[market]), rows]).drop_duplicates(["date", "symbol"], keep="last")
        rows = rows[(rows.date == DAY) & rows.symbol.isin(_active(small, market))]
        expected |= _scores(rows, _model(small, MARKETS[market]), market)
    assert {market for market, _, _ in expected} == set(MARKETS)
    _assert_scores(daily.daily_run_all_markets(spark, small), expected)


def test_missing_inputs_take_the_sentinel(spark, small):
    rows = _table(small, "stock_feature")
    rows = rows[(rows.date == DAY) & rows.symbol.isin(_active(small, STOCK))].set_index("symbol")[list(TREND_INPUTS)]
    found = tables.sentinel_fill(spark, small).toPandas().set_index("symbol")[list(TREND_INPUTS)]
    pd.testing.assert_frame_equal(found.sort_index(), rows.fillna(-1e11).sort_index())


def test_the_refresh_replaces_penny_coins_alone(spark, data_dir):
    base = f"{data_dir}/sf0.1"  # smaller tables have no pair that passes the screen
    before = _table(base, "watch_targets")
    kept = {tuple(r) for r in before[before.type != PENNY_COIN][["symbol", "type", "status"]].to_numpy()}
    screened = {(r.symbol, PENNY_COIN, 1) for r in tables.penny_universe(spark, base).collect()}
    found = [(r.symbol, r.type, r.status) for r in daily.penny_universe_refresh(spark, base).collect()]
    assert screened and set(found) == kept | screened and len(found) == len(set(found))


def test_the_sample_is_the_first_rows(spark, small):
    clean = train.cleaned_training_set(read_labels(spark, small), read_features(spark, small, "stock_feature"), STOCK).toPandas()
    first = clean.sort_values(["date", "symbol"]).head(5).reset_index(drop=True)
    found = learning.ordered_sample(spark, small).toPandas().sort_values("rank").reset_index(drop=True)
    assert list(found["rank"]) == [1, 2, 3, 4, 5]
    pd.testing.assert_frame_equal(found[clean.columns], first)


def test_approximate_quartiles_keep_their_rank(spark, small):
    rows = learning.training_set_rows(spark, small).toPandas()
    found = learning.approx_iqr_bounds(spark, small).collect()
    assert {r.feature for r in found} == set(TREND_INPUTS)
    for r in found:
        values = np.sort(rows[r.feature].dropna().to_numpy())
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            first, last = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
            exact = p * (len(values) - 1)
            assert first <= last and first - 0.001 * len(values) - 1 < exact < last + 0.001 * len(values) + 1
        reach = 1.5 * (r.q3 - r.q1)
        assert (r.lower, r.upper) == pytest.approx((r.q1 - reach, r.q3 + reach))


def _newton(x, y, c):
    """Class-balanced L2 logistic regression by Newton's method with halved steps; intercept last."""
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    x1 = np.c_[x, np.ones(len(x))]
    penalty = np.r_[np.full(x.shape[1], 1 / c), 0.0]

    def loss(b):
        return (w * np.logaddexp(0, np.where(y == 1, -1, 1) * (x1 @ b))).sum() + (penalty * b * b).sum() / 2

    b = np.zeros(x1.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x1 @ b)))
        step = np.linalg.solve((x1 * (w * p * (1 - p))[:, None]).T @ x1 + np.diag(penalty), x1.T @ (w * (p - y)) + penalty * b)
        size = 1.0
        while loss(b - size * step) > loss(b) and size > 1e-10:
            size /= 2
        b = b - size * step
        if np.abs(size * step).max() < 1e-10:
            break
    return b


@pytest.mark.parametrize("market", list(MARKETS))
def test_training_equals_an_exact_fit(spark, small, market):
    labels, features = read_labels(spark, small), read_features(spark, small, FEATURES[market])
    inputs = list(profile(market).model_inputs)
    result = train.train_logistic(spark, labels, features, market)
    clean = train.cleaned_training_set(labels, features, market)
    test = result["test_rows"].toPandas()
    held_out = set(zip(test.symbol, test.date))
    split = clean.toPandas()
    split = split[[k not in held_out for k in zip(split.symbol, split.date)]]
    assert (len(split), len(test)) == (result["n_train"], result["n_test"])

    # Population deviation of the training rows alone.
    mean, scale = split[inputs].mean().to_numpy(), split[inputs].std(ddof=0).to_numpy()
    assert [s["mean"] for s in result["scaler"]] == pytest.approx(list(mean))
    assert [s["scale"] for s in result["scaler"]] == pytest.approx(list(scale))

    # Every candidate's accuracy on the held-out folds.
    folds = prep.stratified_folds(spark.createDataFrame(split)).toPandas()
    x, y = (folds[inputs].to_numpy() - mean) / scale, folds["label"].to_numpy()
    means = {}
    for g in result["grid"]:
        c, hits = g["candidate"]["C"], []
        for k in sorted(folds.fold.unique()):
            out = (folds.fold == k).to_numpy()
            b = _newton(x[~out], y[~out], c)
            hits.append((((x[out] @ b[:-1] + b[-1]) > 0) == y[out]).mean())
        means[c] = np.mean(hits)
        assert (g["mean_accuracy"], g["std_accuracy"]) == pytest.approx((np.mean(hits), np.std(hits)), abs=1e-9)
    best = min(means, key=lambda c: (-round(means[c], 12), c))
    assert [g["candidate"]["C"] for g in result["grid"] if g["is_best"]] == [best]

    # Metrics of the chosen model on the test rows.
    b = _newton(x, y, best)
    z, truth = ((test[inputs].to_numpy() - mean) / scale) @ b[:-1] + b[-1], test["label"].to_numpy() == 1
    hit, said = (truth & (z > 0)).sum(), (z > 0).sum()
    pairs = z[truth][:, None] - z[~truth][None, :]
    expected = {"accuracy": ((z > 0) == truth).mean(), "precision": hit / said, "recall": hit / truth.sum(),
                "f1": 2 * hit / (said + truth.sum()), "roc_auc": ((pairs > 0) + (pairs == 0) / 2).mean()}
    assert {k: result[k] for k in expected} == pytest.approx(expected, abs=1e-9)
