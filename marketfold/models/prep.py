"""Training-set preparation: outlier fences, class weights, splits and scaling.

Everything that needs an order statistic (exact quartiles, exact per-class
split sizes, exact fold cuts) goes through
:func:`marketfold.operators.selection.select_ranks`, so no class or feature is
ever ranked inside a single task.  Fitted parameters (fences, means, scales)
are a handful of numbers per input and come back to the driver as the
"model" they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.operators.filters import is_missing
from marketfold.operators.selection import exact_quantiles, select_ranks
from marketfold.profiles import CV_FOLDS, IQR_THRESHOLD, SPLIT_SEED, TEST_FRACTION
from marketfold.session import fixed

BOUNDS_SCHEMA = "feature string, q1 double, q3 double, lower double, upper double"


def _long_values(df: DataFrame, inputs) -> DataFrame:
    """(feature, value) for every present, non-NaN input value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in inputs])).alias("fv")).select("fv.feature", "fv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _with_fences(q: DataFrame, threshold: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select("feature", "q1", "q3", (F.col("q1") - threshold * iqr).alias("lower"),
                    (F.col("q3") + threshold * iqr).alias("upper"))


def _all_features(spark: SparkSession, inputs, q: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(i, c) for i, c in enumerate(inputs)], "_pos int, feature string")
    return names.join(q, "feature", "left").orderBy("_pos").drop("_pos")


def iqr_bounds(df: DataFrame, inputs, threshold: float = IQR_THRESHOLD) -> DataFrame:
    """Exact interpolated quartiles (position p(n-1)) and 1.5 IQR fences per input.

    The inputs are checkpointed first: several passes read them, and what ``df``
    is made from is evaluated once.
    """
    quartiles = exact_quantiles(fixed(df.select(*inputs)), list(inputs), [0.25, 0.75])
    rows = [(c, *quartiles[c]) for c in inputs]
    return _with_fences(df.sparkSession.createDataFrame(rows, "feature string, q1 double, q3 double"), threshold)


def iqr_fences(df: DataFrame, inputs, threshold: float = IQR_THRESHOLD) -> dict:
    """{input: (lower, upper)} of ``iqr_bounds``, for a ``df`` that is cheap to read several times."""
    found = {}
    for c, (q1, q3) in exact_quantiles(df, list(inputs), [0.25, 0.75]).items():
        found[c] = (None, None) if q1 is None else (q1 - threshold * (q3 - q1), q3 + threshold * (q3 - q1))
    return found


def approx_iqr_bounds(df: DataFrame, inputs, threshold: float = IQR_THRESHOLD,
                      accuracy: int = 10000) -> DataFrame:
    """Fences from sketch quartiles (rank error at most n / accuracy)."""
    long = _long_values(df, inputs)
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("qs")).select(
        "feature", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))
    return _all_features(df.sparkSession, inputs, _with_fences(q, threshold))


def fences(bounds: DataFrame) -> dict:
    """Fences as {feature: (lower, upper)}; one row per input, so a bounded collect."""
    return {r["feature"]: (r["lower"], r["upper"]) for r in bounds.collect()}


def outside_fences(f: dict) -> Column:
    """True when some input is strictly outside its fences (missing values never are)."""
    cond = F.lit(False)
    for c, (lo, hi) in f.items():
        if lo is None or hi is None:
            continue
        x = F.col(c)
        cond = cond | F.coalesce(~is_missing(c) & ((x < F.lit(lo)) | (x > F.lit(hi))), F.lit(False))
    return cond


def iqr_filter(df: DataFrame, inputs, bounds: DataFrame | None = None) -> DataFrame:
    """Rows with no input strictly outside its fences (fitted on ``df`` unless given)."""
    b = bounds if bounds is not None else iqr_bounds(df, inputs)
    return df.where(~outside_fences(fences(b)))


def class_weights(df: DataFrame) -> DataFrame:
    """Rows per label and the balanced weight n / (2 n_class)."""
    c = df.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class after the aggregation, so an unpartitioned total is tiny.
    n = F.sum("n_rows").over(Window.partitionBy())
    return c.select("label", "n_rows", (n / (2 * F.col("n_rows"))).alias("weight"))


def weight_column(counts: dict) -> Column:
    """Balanced weight per row from {label: count} (two numbers)."""
    n = sum(counts.values())
    expr = None
    for lab, n_c in counts.items():
        w = F.lit(n / (2.0 * n_c))
        expr = F.when(F.col("label") == lab, w) if expr is None else expr.when(F.col("label") == lab, w)
    return expr if expr is not None else F.lit(1.0)


def label_counts(df: DataFrame) -> dict:
    """{label: rows}; one entry per class."""
    return {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}


def row_hash(seed: int, cols=("symbol", "date")) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def test_sizes(counts: dict, fraction: float = TEST_FRACTION) -> dict:
    """Per-class test sizes: floor or ceil of fraction * n_c, totalling ceil(fraction * n)."""
    total = math.ceil(fraction * sum(counts.values()) - 1e-9)
    base = {c: math.floor(fraction * n + 1e-9) for c, n in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    for c in order[:max(rest, 0)]:
        if base[c] < counts[c]:
            base[c] += 1
    return base


def _threshold_rows(df: DataFrame, key_cols, seed: int, ks: dict, fractions: list) -> DataFrame:
    """Rows at the given ranks of each class in the order (hash, key)."""
    spark = df.sparkSession
    rows = [(lab, name, float(p), int(k)) for lab, items in ks.items() for name, p, k in items]
    if not rows:
        return None
    lab_type = df.schema["label"].dataType.simpleString()
    targets = spark.createDataFrame(rows, f"label {lab_type}, target string, p double, k long")
    hashed = df.select("label", *key_cols, row_hash(seed, key_cols).alias("_h"))
    return select_ranks(hashed, ["label"], "_h", targets, fractions, tuple(key_cols))


def stratified_split(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION,
                     key_cols=("symbol", "date")) -> DataFrame:
    """Add ``is_test``: per class exactly the chosen count of rows, lowest by seeded hash.

    Depends only on the seed and each row's key, not on order or partitioning.
    """
    counts = label_counts(df)
    sizes = test_sizes(counts, fraction)
    ks = {lab: [("cut", fraction, k - 1)] for lab, k in sizes.items() if k > 0}
    key = F.struct(row_hash(seed, key_cols).alias("_h"), *[F.col(c) for c in key_cols])
    thr = _threshold_rows(df, key_cols, seed, ks, [fraction])
    if thr is None:
        return df.withColumn("is_test", F.lit(False))
    cut = thr.select("label", F.struct("_h", *key_cols).alias("_cut"))
    out = df.join(F.broadcast(cut), "label", "left")
    return out.withColumn("is_test", F.coalesce(key <= F.col("_cut"), F.lit(False))).drop("_cut")


def stratified_folds(df: DataFrame, folds: int = CV_FOLDS, seed: int = SPLIT_SEED + 1,
                     key_cols=("symbol", "date")) -> DataFrame:
    """Add ``fold`` in 0..folds-1, each class cut into near-equal parts by seeded hash."""
    counts = label_counts(df)
    fr = [j / folds for j in range(1, folds)]
    ks = {lab: [(f"cut{j}", j / folds, round(j * n / folds)) for j in range(1, folds)
                if 0 < round(j * n / folds) < n] for lab, n in counts.items()}
    key = F.struct(row_hash(seed, key_cols).alias("_h"), *[F.col(c) for c in key_cols])
    thr = _threshold_rows(df, key_cols, seed, ks, fr)
    if thr is None:
        return df.withColumn("fold", F.lit(0))
    cuts = thr.groupBy("label").agg(F.collect_list(F.struct("_h", *key_cols)).alias("_cuts"))
    out = df.join(F.broadcast(cuts), "label", "left")
    fold = F.aggregate(F.coalesce(F.col("_cuts"), F.array().cast(cuts.schema["_cuts"].dataType)),
                       F.lit(0), lambda acc, c: acc + F.when(key >= c, 1).otherwise(0))
    return out.withColumn("fold", fold).drop("_cuts")


def hashed_split(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION,
                 key_cols=("symbol", "date")) -> DataFrame:
    """Add ``is_test`` from the row hash alone: approximate share, no counting pass."""
    u = F.abs(row_hash(seed, key_cols) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("is_test", u < F.lit(fraction))


def fit_standardizer(df: DataFrame, inputs) -> list:
    """[{feature, mean, scale}] with the population deviation; a constant input scales by 1."""
    aggs = []
    for c in inputs:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    out = []
    for c in inputs:
        s = r[f"s_{c}"]
        out.append({"feature": c, "mean": r[f"m_{c}"],
                    "scale": 1.0 if (s is None or s == 0 or math.isnan(s)) else s})
    return out


def standardize(df: DataFrame, params: list) -> DataFrame:
    """Apply z = (x - mean) / scale in place, keeping every other column."""
    return df.withColumns({p["feature"]: (F.col(p["feature"]) - F.lit(p["mean"])) / F.lit(p["scale"])
                           for p in params})


def standardizer_frame(spark: SparkSession, params: list) -> DataFrame:
    rows = [(i, p["feature"], float(p["mean"]) if p["mean"] is not None else None, float(p["scale"]))
            for i, p in enumerate(params)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("mean", T.DoubleType()),
                           T.StructField("scale", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
