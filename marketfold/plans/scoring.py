"""Scoring feature rows with registry models, and the signal digest.

A registry logistic model is applied as a column expression
(:func:`marketfold.models.registry.logistic_probability`), so scoring is a
narrow projection with no Python and no shuffle; the watch-list join in front
of it is an equi-join on symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.dates import heading
from marketfold.models.registry import fetch_model, logistic_probability, model_inputs
from marketfold.operators.filters import complete_cases, sentinel_fill
from marketfold.profiles import PREDICTION_VERSION, SIGNAL_LIMIT, STOCK, STOCK_SENTINEL, profile


def score_rows(rows: DataFrame, model: dict, market: str, fill: float | None = None,
               version: str = PREDICTION_VERSION) -> DataFrame:
    """Prediction rows (date, symbol, version, type, prediction) for feature rows.

    With ``fill`` missing inputs take that value first; without it rows with a
    missing input are skipped.
    """
    inputs = model_inputs(model)
    r = sentinel_fill(rows, inputs, fill) if fill is not None else complete_cases(rows, inputs)
    return r.select("date", "symbol", F.lit(version).alias("version"),
                    F.lit(market).alias("type"), logistic_probability(model).alias("prediction"))


def market_scores(rows: DataFrame, registry: DataFrame, market: str, stage: str = "Production",
                  version: str = PREDICTION_VERSION) -> DataFrame:
    """Score rows with the market's latest logistic model in ``stage``."""
    prof = profile(market)
    model = fetch_model(registry, prof.logistic_model, stage)
    fill = STOCK_SENTINEL if prof.fill_missing_at_scoring else None
    return score_rows(rows, model, market, fill, version)


def signal_flags(scores: DataFrame, limit: float = SIGNAL_LIMIT) -> DataFrame:
    """symbol, date, prediction and ``is_signal`` (prediction >= limit; NaN never signals)."""
    sig = ~F.isnan("prediction") & (F.col("prediction") >= F.lit(limit))
    return scores.select("symbol", "date", "prediction", F.coalesce(sig, F.lit(False)).alias("is_signal"))


def signal_digest(predictions: DataFrame, market: str = STOCK, limit: float = SIGNAL_LIMIT,
                  version: str | None = None) -> DataFrame:
    """One row per date of the market: heading, sorted distinct signalling symbols, count."""
    p = predictions.where(F.col("type") == F.lit(market))
    if version is not None:
        p = p.where(F.col("version") == F.lit(version))
    sig = F.when(~F.isnan("prediction") & (F.col("prediction") >= F.lit(limit)), F.col("symbol"))
    d = p.groupBy("date").agg(F.array_sort(F.collect_set(sig)).alias("symbols"))
    return d.select("date", heading("date").alias("heading"), "symbols",
                    F.size("symbols").cast("int").alias("n_signals"))
