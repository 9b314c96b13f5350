"""Evaluation of scored labelled rows: confusion matrix, accuracy family, ROC AUC.

Inputs are DataFrames with ``label`` (0/1), ``p1`` (probability of class 1)
and ``predicted`` (0/1).  Counts come from one aggregation; the exact ROC AUC
uses Spark ML's evaluator without binning, which sorts distinct scores with a
range-partitioned sort and accumulates per partition (no single-task ranking).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def predicted_from(p1: Column, threshold: float = 0.5) -> Column:
    return F.when(p1 >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def confusion_counts(scored: DataFrame) -> dict:
    """{(actual, predicted): rows} with all four cells."""
    r = scored.agg(*[F.count_if((F.col("label") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
                     for a in (0, 1) for p in (0, 1)]).first()
    return {(a, p): int(r[f"c{a}{p}"]) for a in (0, 1) for p in (0, 1)}


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per (actual, predicted) in {0, 1}^2, zero cells included."""
    cells = scored.sparkSession.createDataFrame(
        [(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = scored.groupBy(F.col("label").cast("int").alias("actual"),
                            F.col("predicted").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def _safe(num: float, den: float) -> float:
    return float(num) / float(den) if den else 0.0


def metric_values(cells: dict) -> dict:
    tp, fp, fn, tn = cells[(1, 1)], cells[(0, 1)], cells[(1, 0)], cells[(0, 0)]
    n = tp + fp + fn + tn
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    return {"n_rows": n, "accuracy": _safe(tp + tn, n), "precision": precision, "recall": recall,
            "f1": _safe(2 * precision * recall, precision + recall)}


def classification_metrics(scored: DataFrame) -> DataFrame:
    """One row: n_rows, accuracy, precision, recall and F1 of class 1 (0 on a zero denominator)."""
    v = metric_values(confusion_counts(scored))
    return scored.sparkSession.createDataFrame(
        [(v["n_rows"], v["accuracy"], v["precision"], v["recall"], v["f1"])],
        "n_rows bigint, accuracy double, precision double, recall double, f1 double")


def roc_auc_value(scored: DataFrame, num_bins: int = 0) -> float | None:
    """Area under the ROC curve of ``p1``; ties count one half; None if a class is absent."""
    present = scored.agg(F.count_if(F.col("label") == 1).alias("pos"),
                         F.count_if(F.col("label") == 0).alias("neg")).first()
    if not present["pos"] or not present["neg"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="_y",
                                       metricName="areaUnderROC", numBins=num_bins)
    return float(ev.evaluate(scored.select(F.col("p1").cast("double").alias("p1"),
                                           F.col("label").cast("double").alias("_y"))))


def auc_frame(spark: SparkSession, auc: float | None) -> DataFrame:
    return spark.createDataFrame([(auc,)], "auc double")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC as a one-row DataFrame."""
    return auc_frame(scored.sparkSession, roc_auc_value(scored, 0))


def approx_roc_auc(scored: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC AUC with scores grouped into ``bins`` equal-count bins."""
    return auc_frame(scored.sparkSession, roc_auc_value(scored, bins))


def score_cells(scored: DataFrame, groups: list, cells: int, cuts: tuple) -> DataFrame:
    """Rows of each label by range of score: ``groups``, cell, high, label and n.

    A group's scores are cut into about ``cells`` ranges of equal counts, and at
    each of ``cuts``, which begin a range; ``high`` is the largest score in it.
    Groups of fewer distinct scores have a range for each.
    """
    shares = [k / cells for k in range(cells + 1)]
    found = scored.groupBy(*groups).agg(F.percentile_approx("p1", shares, 10 * cells).alias("at")).collect()
    # a range ends with its quantile, so the next one begins just above it
    edges = {tuple(r[g] for g in groups): np.unique([*np.nextafter(r["at"], np.inf), *cuts]) for r in found}

    def run(batches):
        for batch in batches:
            keys = list(zip(*(batch.column(g).to_pylist() for g in groups)))
            p1, cell = batch.column("p1").to_numpy(), np.zeros(batch.num_rows, np.int32)
            for key in set(keys):
                mine = np.fromiter((k == key for k in keys), bool, len(keys))
                cell[mine] = np.searchsorted(edges[key], p1[mine], side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    rows = scored.select(*groups, "label", F.col("p1").cast("double").alias("p1"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return (rows.mapInArrow(run, f"{schema}, cell int").groupBy(*groups, "cell", "label")
            .agg(F.max("p1").alias("high"), F.count("*").alias("n")))


def resampled_metrics(high: np.ndarray, counts: np.ndarray, limit: float) -> dict:
    """Each metric of many resamples: ``counts`` is resamples x labels x cells, cells in order of score."""
    negative, positive = counts[:, 0].astype(float), counts[:, 1].astype(float)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    told = high >= 0.5
    tp, fp, p, n = positive[:, told].sum(1), negative[:, told].sum(1), positive.sum(1), negative.sum(1)
    precision, recall = ratio(tp, tp + fp), ratio(tp, p)
    signals = high >= limit
    right = positive[:, signals].sum(1)
    below = np.cumsum(negative, axis=1) - negative / 2
    auc = np.where((p > 0) & (n > 0), ratio((positive * below).sum(1), p * n), np.nan)
    return {"accuracy": ratio(tp + n - fp, p + n), "precision": precision, "recall": recall,
            "f1": ratio(2 * precision * recall, precision + recall), "roc_auc": auc,
            "signal_precision": ratio(right, right + negative[:, signals].sum(1))}


def metric_intervals(scored: DataFrame, groups: list, limit: float, resamples: int = 4000, cells: int = 500, seed: int = 5) -> DataFrame:
    """Metrics of each group with 95% intervals: ``groups``, metric, n_rows, value, lower and upper.

    ``scored`` has label and p1.  Intervals are those of resampling a group's rows
    with replacement.  Resampled counts of the score ranges are all that a metric
    needs, so the rows are read once and the draws cost the same at any size.  The
    area under the curve itself is exact; ranges only give its spread.
    """
    held: dict = {}
    for r in score_cells(scored, groups, cells, (0.5, limit)).collect():
        held.setdefault(tuple(r[g] for g in groups), []).append((r["cell"], int(r["label"]), r["high"], r["n"]))
    rows = []
    for key in sorted(held):
        numbers = sorted({x[0] for x in held[key]})
        counts, high = np.zeros((2, len(numbers)), np.int64), np.zeros(len(numbers))
        for cell, label, top, n in held[key]:
            at = numbers.index(cell)
            counts[label, at], high[at] = n, max(high[at], top)
        total = int(counts.sum())
        drawn = np.random.default_rng(seed).multinomial(total, counts.ravel() / total, resamples).reshape(resamples, *counts.shape)
        values, spread = resampled_metrics(high, counts[None], limit), resampled_metrics(high, drawn, limit)
        exact = roc_auc_value(scored.where(_all_equal(groups, key)))
        for metric, (value,) in values.items():
            some = spread[metric][~np.isnan(spread[metric])]
            if metric == "roc_auc":
                some, value = some + ((exact or 0.0) - value), exact
            low, top = (None, None) if value is None else map(float, np.quantile(some, [0.025, 0.975], method="inverted_cdf"))
            rows.append((*key, metric, total, None if value is None else float(value), low, top))
    kinds = ", ".join(f"`{g}` {scored.schema[g].dataType.simpleString()}" for g in groups)
    return scored.sparkSession.createDataFrame(rows, f"{kinds}, metric string, n_rows bigint, value double, lower double, upper double")


def _all_equal(columns: list, values: tuple) -> Column:
    same = F.lit(True)
    for c, v in zip(columns, values):
        same = same & F.col(c).eqNullSafe(F.lit(v))
    return same
