"""Keyed Parquet stores, outlier fences, splits, weights, metrics and model fits."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfold import schemas
from marketfold.models import metrics, prep
from marketfold.operators.store import KeyViolation, ParquetTable
from marketfold.session import workspace

D1, D2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31)


def _preds(spark, rows):
    return spark.createDataFrame(rows, schemas.PREDICTIONS)


def _table(spark):
    return ParquetTable(spark, f"{workspace(spark, 'test-store')}/preds", schemas.PREDICTIONS,
                        ["symbol", "date", "version", "type"], "date",
                        ["symbol", "date", "version", "type", "prediction"])


def _rows(t):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted(tuple(norm(v) for v in r) for r in t.read().collect())


def test_store_upsert_delete_replace(spark):
    t = _table(spark).create(_preds(spark, [("A", D1, "v1", "1", 0.1), ("B", D1, "v1", "1", float("nan")),
                                            ("A", D2, "v1", "1", 0.3)]))
    batch = _preds(spark, [("A", D1, "v1", "1", 0.9), ("C", D2, "v1", "1", 0.5)])
    t.upsert(batch)
    once = _rows(t)
    t.upsert(batch)
    assert _rows(t) == once  # idempotent
    got = {(r[0], r[1]): r[4] for r in once}
    assert got[("A", D1)] == 0.9 and got[("B", D1)] == "NaN" and got[("C", D2)] == 0.5

    keys = _preds(spark, [("A", D2, "v1", "1", 0.0), ("A", D2, "v1", "1", 0.0), ("Z", D2, "v1", "1", 0.0)])
    t.delete_keys(keys)
    after = _rows(t)
    t.delete_keys(keys)
    assert _rows(t) == after and ("A", D2) not in {(r[0], r[1]) for r in after}

    t.replace_partition(D2, _preds(spark, []))  # an empty batch empties the date
    assert {r[1] for r in _rows(t)} == {D1}


def test_store_append_is_all_or_nothing(spark):
    t = _table(spark).create(_preds(spark, [("A", D1, "v1", "1", 0.1)]))
    before = _rows(t)
    for bad in ([("A", D1, "v1", "1", 0.2)],                                  # key already stored
                [("B", D1, "v1", "1", 0.2), ("B", D1, "v1", "1", 0.3)],      # repeated in batch
                [("C", D1, "v1", "1", None)]):                              # missing prediction
        with pytest.raises(KeyViolation):
            t.append(_preds(spark, bad))
        assert _rows(t) == before
    t.append(_preds(spark, [("D", D2, "v3", "1", 0.4)]))
    assert len(_rows(t)) == 2


def test_store_computes_a_batch_once(spark):
    table, made = _table(spark), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    def batch(day):
        rows = _preds(spark, [("A", day, "v1", "1", 0.1), ("B", day, "v1", "1", 0.2)])
        return rows.mapInArrow(count, rows.schema)

    table.upsert(batch(D1))
    assert made.value == 2
    table.append(batch(D2))
    assert made.value == 4 and len(_rows(table)) == 4


def test_iqr_example_and_exact_quantiles(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, 4.0, 8.0, 100.0, None)], "x double")
    b = prep.iqr_bounds(df, ["x"]).first()
    assert (b["q1"], b["q3"], b["lower"], b["upper"]) == pytest.approx((2.25, 7.0, -4.875, 14.125))
    kept = prep.iqr_filter(df, ["x"]).collect()
    assert sorted(r["x"] for r in kept if r["x"] is not None) == [1, 2, 3, 4, 8]
    assert sum(1 for r in kept if r["x"] is None) == 1  # missing is never an outlier

    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(5003)] + [5.0] * 40  # ties
    big = spark.createDataFrame([(v, -v) for v in vals], "a double, b double").repartition(7)
    got = {r["feature"]: r for r in prep.iqr_bounds(big, ["a", "b"]).collect()}
    for name, arr in (("a", np.array(vals)), ("b", -np.array(vals))):
        q1, q3 = np.quantile(arr, [0.25, 0.75])
        assert got[name]["q1"] == pytest.approx(q1, abs=1e-12)
        assert got[name]["q3"] == pytest.approx(q3, abs=1e-12)
    empty = spark.createDataFrame([(None,)], "x double")
    assert prep.iqr_bounds(empty, ["x"]).first()["q1"] is None


def _labelled(spark, n=2000, pos_share=0.3, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < pos_share else 0
        x1 = rnd.gauss(1.0 if y else 0.0, 1.0)
        x2 = rnd.gauss(0.0, 1.0)
        rows.append((f"S{i % 50:03d}", dt.date(2023, 1, 1) + dt.timedelta(days=i // 50), y, x1, x2))
    return spark.createDataFrame(rows, "symbol string, date date, label int, x1 double, x2 double")


def test_stratified_split_counts_and_determinism(spark):
    df = _labelled(spark)
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    split = prep.stratified_split(df)
    test_counts = {r["label"]: r["count"] for r in split.where("is_test").groupBy("label").count().collect()}
    for lab, n in counts.items():
        assert math.floor(0.2 * n) <= test_counts[lab] <= math.ceil(0.2 * n)
    assert abs(sum(test_counts.values()) - 0.2 * sum(counts.values())) <= 1
    again = prep.stratified_split(df.repartition(5).orderBy(F.rand(9)))
    a = {(r["symbol"], r["date"]) for r in split.where("is_test").collect()}
    b = {(r["symbol"], r["date"]) for r in again.where("is_test").collect()}
    assert a == b

    folds = prep.stratified_folds(df).groupBy("fold", "label").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r["label"], []).append(r["count"])
    for lab, sizes in per.items():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1

    hashed = prep.hashed_split(df).where("is_test").groupBy("label").count().collect()
    for r in hashed:
        n = counts[r["label"]]
        assert abs(r["count"] / n - 0.2) <= 0.01 + 3 / math.sqrt(n)


def test_class_weights_and_metrics(spark):
    df = _labelled(spark)
    w = {r["label"]: r for r in prep.class_weights(df).collect()}
    n = sum(r["n_rows"] for r in w.values())
    for r in w.values():
        assert r["weight"] == pytest.approx(n / (2 * r["n_rows"]))

    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.4), (0, 0.8)]
    scored = spark.createDataFrame(rows, "label int, p1 double").withColumn(
        "predicted", metrics.predicted_from(F.col("p1")))
    pairs = [(p, q) for lp, p in rows if lp == 1 for lq, q in rows if lq == 0]
    expected = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in pairs) / len(pairs)
    assert metrics.roc_auc(scored).first()["auc"] == pytest.approx(expected)
    assert abs(metrics.approx_roc_auc(scored).first()["auc"] - expected) <= 0.005
    cm = {(r["actual"], r["predicted"]): r["n_rows"] for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 1}
    none = spark.createDataFrame([(0, 0.2, 0)], "label int, p1 double, predicted int")
    m = metrics.classification_metrics(none).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    assert metrics.roc_auc(none).first()["auc"] is None


def _newton_logistic(x, y, w, c):
    """Minimise 0.5|b|^2 + C sum w_i logloss_i (intercept unpenalised) by Newton steps."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + pen @ beta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_exact_quantiles_with_heavy_ties(spark):
    vals = [0.0] * 3000 + [float(i) for i in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    q1, q3 = np.quantile(np.array(vals), [0.25, 0.75])
    got = prep.iqr_bounds(df, ["x"]).first()
    assert (got["q1"], got["q3"]) == pytest.approx((q1, q3), abs=1e-12)
