"""The model registry: selection by name and stage, scoring from a registry row, registration.

A registry row keeps a fitted logistic model as data: its inputs in order with
the standardiser's mean and scale and the coefficient, plus the intercept.
Scoring from it is a plain column expression (no Python in the hot path),

    z_j = (x_j - mean_j) / scale_j,   p = 1 / (1 + exp(-(intercept + sum_j coef_j z_j)))

evaluated in double precision: a huge exponent gives exactly 0 or 1.
"""

from __future__ import annotations

import datetime as _dt
import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketfold import schemas

STAGES = ("None", "Staging", "Production", "Archived")
SELECTABLE_STAGES = ("Production", "Staging")


def latest_in_stage(registry: DataFrame, stages=SELECTABLE_STAGES) -> DataFrame:
    """Per (model_name, stage) the row with the highest version, for the asked stages."""
    for s in stages:
        if s not in SELECTABLE_STAGES:
            raise ValueError(f"unknown stage {s!r}")
    w = Window.partitionBy("model_name", "stage").orderBy(F.col("version").desc())
    r = registry.where(F.col("stage").isin(list(stages)))
    return r.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def model_version_select(registry: DataFrame, stages=SELECTABLE_STAGES) -> DataFrame:
    return latest_in_stage(registry, stages).select(
        "model_name", "stage", "version", "type", "artifact_uri")


def fetch_model(registry: DataFrame, name: str, stage: str | None = "Production",
                version: int | None = None) -> dict:
    """One model's registry row as a dict (inputs, intercept, version, type).

    By ``version`` when given, else the highest version in ``stage``.  An
    unknown name, stage or version is an error.  The row is one model's
    coefficients, so bringing it to the driver is bounded by the input count.
    """
    r = registry.where(F.col("model_name") == F.lit(name))
    if version is not None:
        rows = r.where(F.col("version") == F.lit(int(version))).limit(1).collect()
    else:
        if stage not in SELECTABLE_STAGES:
            raise ValueError(f"unknown stage {stage!r}")
        rows = (r.where(F.col("stage") == F.lit(stage)).orderBy(F.col("version").desc())
                .limit(1).collect())
    if not rows:
        raise ValueError(f"no model {name!r} (stage {stage!r}, version {version!r}) in registry")
    row = rows[0].asDict(recursive=True)
    row["inputs"] = [dict(i) for i in row["inputs"]]
    return row


def logistic_probability(model: dict) -> Column:
    """P(class 1) of a registry logistic model as a column expression over its inputs."""
    if model["intercept"] is None:
        raise ValueError(f"{model['model_name']!r} is no logistic model; score it from its artifact")
    margin = F.lit(float(model["intercept"]))
    for i in model["inputs"]:
        scale = i["scale"] if i["scale"] not in (None, 0) else 1.0
        z = (F.col(i["feature"]) - F.lit(float(i["mean"]))) / F.lit(float(scale))
        margin = margin + F.lit(float(i["coef"])) * z
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def artifact_probability(model: dict, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``, P(class 1) of the fitted pipeline that the registry row points to."""
    fitted = PipelineModel.load(model["artifact_uri"])
    scored = fitted.transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("prediction"))


def model_inputs(model: dict) -> list:
    return [i["feature"] for i in model["inputs"]]


def registry_row(name: str, version: int, stage: str, market: str, intercept: float | None,
                 inputs: list, params: dict, artifact_uri: str,
                 registered_at: _dt.datetime | None = None) -> dict:
    """A registry row for a fitted model (inputs: feature, mean, scale, coef)."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}")
    def clean(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)

    return {
        "model_name": name, "version": int(version), "stage": stage, "type": market,
        "registered_at": registered_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        "intercept": clean(intercept),
        "inputs": [{"feature": i["feature"], "mean": clean(i.get("mean")),
                    "scale": clean(i.get("scale")), "coef": clean(i.get("coef"))} for i in inputs],
        "params": json.dumps(params, sort_keys=True), "artifact_uri": artifact_uri,
    }


def model_record(params: dict, result: dict, test: DataFrame, inputs) -> dict:
    """What is kept with a registered model: parameters, test metrics, input schema and an example.

    The example is the first test row by date and symbol.
    """
    kinds = dict(test.select(*inputs).dtypes)
    row = test.orderBy("date", "symbol").select(*inputs).first()
    measured = {k: result[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}
    return params | {"metrics": measured, "input_schema": [{"name": i, "type": kinds[i]} for i in inputs],
                     "input_example": row.asDict() if row else None}


def next_version(registry: DataFrame, name: str) -> int:
    row = registry.where(F.col("model_name") == F.lit(name)).agg(F.max("version")).first()
    return int(row[0] or 0) + 1


def rows_to_registry(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schemas.MODEL_REGISTRY)
