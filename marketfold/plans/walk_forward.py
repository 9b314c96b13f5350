"""Training on a growing past: how a model would have done had it been retrained every month.

Each month is tested on a model that saw earlier months only.  Outlier fences,
means and deviations come from those months too, so nothing of the tested month,
or of a later one, reaches the model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.models import metrics, prep, registry, training
from marketfold.operators.filters import complete_cases, sentinel_fill
from marketfold.profiles import STOCK_SENTINEL
from marketfold.session import fixed

SCHEMA = ("month date, n_train bigint, n_test bigint, accuracy double, precision double, recall double, "
          "f1 double, auc double")


def _tested(past: DataFrame, month: DataFrame, inputs: list, c: float) -> tuple | None:
    train = complete_cases(past.where(~prep.outside_fences(prep.iqr_fences(past, inputs))), inputs)
    counts = prep.label_counts(train)
    if len(counts) < 2:
        return None
    scaler = prep.fit_standardizer(train, inputs)
    model = training.fit_logistic(prep.standardize(train, scaler), inputs, c, counts)
    fitted = {"model_name": "walk forward", "intercept": model.intercept,
              "inputs": [s | {"coef": b} for s, b in zip(scaler, model.coefficients.toArray().tolist())]}
    scored = sentinel_fill(month, inputs, STOCK_SENTINEL).select("label", registry.logistic_probability(fitted).alias("p1"))
    scored = scored.withColumn("predicted", metrics.predicted_from(F.col("p1")))
    found = metrics.metric_values(metrics.confusion_counts(scored))
    return (sum(counts.values()), found["n_rows"], found["accuracy"], found["precision"], found["recall"], found["f1"],
            metrics.roc_auc_value(scored))


def walk_forward(spark: SparkSession, rows: DataFrame, inputs: list, c: float = 1.0,
                 parallelism: int = training.DEFAULT_PARALLELISM) -> DataFrame:
    """Test metrics by calendar month of ``rows`` (date, label, inputs).

    A month gets a row if the cleaned rows before it hold both classes.  Outliers
    and rows with a missing input are left out of training only; when a month is
    tested, a missing input takes the sentinel, as in live scoring.  The months'
    fits run as concurrent Spark jobs over one checkpointed table.
    """
    rows = fixed(rows.select(F.trunc("date", "month").alias("month"), "label", *inputs))
    months = sorted(r[0] for r in rows.where("month is not null").select("month").distinct().collect())
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(lambda m: _tested(rows.where(F.col("month") < m), rows.where(F.col("month") == m), inputs, c), months[1:]))
    return spark.createDataFrame([(m, *r) for m, r in zip(months[1:], results) if r], SCHEMA)
