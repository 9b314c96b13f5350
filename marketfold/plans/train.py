"""Training jobs: clean, split, search, evaluate and register a market's model.

Order of work, per market profile:

1. the labelled set is the market's labels joined to its stored features;
2. rows with an input strictly outside its 1.5 IQR fences are dropped
   (fences fitted on the whole joined set; not for top coins), then rows with
   a missing input;
3. an exact stratified 80/20 split, seeded; a significance report (Wald
   tests of an unpenalised logit) on the training rows, or variance inflation
   when that logit is singular;
4. logistic: a population-deviation standardiser fitted on the training rows,
   a 5-fold stratified grid search over C, refit on all training rows;
   tree: a 5-fold grid search over depth, leaf size and impurity on raw inputs;
5. test metrics (accuracy, precision, recall, F1, ROC AUC, confusion
   matrix), then registration of the fitted model with its parameters.

The cleaned set is checkpointed once and reused by every fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.models import metrics, prep, registry, training
from marketfold.operators.filters import complete_cases
from marketfold.operators.joins import training_set
from marketfold.operators.store import ParquetTable
from marketfold.profiles import CV_FOLDS, LOGISTIC_C_GRID, STOCK_TREE_MODEL, profile
from marketfold.session import fixed, workspace

SUMMARY_SCHEMA = ("model_name string, n_clean bigint, n_train bigint, n_test bigint, "
                  "best_params string, accuracy double, precision double, recall double, "
                  "f1 double, roc_auc double")


def cleaned_training_set(labels: DataFrame, features: DataFrame, market: str,
                         outlier_filter: bool | None = None) -> DataFrame:
    """symbol, date, label and the model inputs of the market's clean labelled rows."""
    prof = profile(market)
    inputs = list(prof.model_inputs)
    ts = training_set(labels, features, market, list(prof.feature_columns))
    use_filter = prof.outlier_filter if outlier_filter is None else outlier_filter
    if use_filter:
        ts = prep.iqr_filter(ts, inputs)
    return complete_cases(ts, inputs).select("symbol", "date", "label", *inputs)


def registry_scored(rows: DataFrame, model: dict) -> DataFrame:
    """Rows with ``p1`` from a registry logistic model and ``predicted`` = p1 >= 0.5."""
    p1 = registry.logistic_probability(model)
    return rows.withColumn("p1", p1).withColumn("predicted", metrics.predicted_from(F.col("p1")))


def ordered_sample(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by date then symbol, ranked from 1 (a top-k, not a full sort)."""
    top = rows.orderBy("date", "symbol").limit(n)
    # At most n rows remain, so ranking them without a partition is cheap.
    w = Window.orderBy("date", "symbol")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *rows.columns)


def _evaluate(scored: DataFrame) -> dict:
    cells = metrics.confusion_counts(scored)
    v = metrics.metric_values(cells)
    v["roc_auc"] = metrics.roc_auc_value(scored)
    v["confusion"] = cells
    return v


def _register(spark: SparkSession, registry_table: ParquetTable | None, row: dict) -> None:
    if registry_table is not None:
        registry_table.append(registry.rows_to_registry(spark, [row]))


def train_logistic(spark: SparkSession, labels: DataFrame, features: DataFrame, market: str,
                   c_grid=LOGISTIC_C_GRID, folds: int = CV_FOLDS,
                   registry_table: ParquetTable | None = None, stage: str = "None",
                   artifact_root: str | None = None) -> dict:
    """Train, evaluate and (optionally) register the market's logistic model."""
    prof = profile(market)
    inputs = list(prof.model_inputs)
    clean = fixed(cleaned_training_set(labels, features, market))
    n_clean = clean.count()
    split = fixed(prep.stratified_split(clean))
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where("is_test").drop("is_test")
    significance = training.feature_significance(train, inputs) if prof.outlier_filter else None
    vif = None
    if prof.outlier_filter and significance is None:
        vif = training.vif_from_gram(training.gram_matrix(train, inputs))
    scaler = prep.fit_standardizer(train, inputs)
    train_z = fixed(prep.stratified_folds(prep.standardize(train, scaler), folds))
    grid = training.logistic_grid(train_z, inputs, c_grid, folds)
    best = next(g for g in grid if g["is_best"])["candidate"]
    model = training.fit_logistic(train_z, inputs, best["C"])
    scored = training.predict(model, prep.standardize(test, scaler), inputs)
    ev = _evaluate(scored)
    n_train, n_test = train.count(), test.count()
    coefs = model.coefficients.toArray().tolist()
    artifact = f"{artifact_root or workspace(spark, 'models')}/{prof.logistic_model}"
    _save_logistic(scaler, model, inputs, artifact)
    params = {"C": best["C"], "max_iter": 1000, "solver": "lbfgs"}
    if registry_table is not None:
        version = registry.next_version(registry_table.read(), prof.logistic_model)
        _register(spark, registry_table, registry.registry_row(
            prof.logistic_model, version, stage, market, float(model.intercept),
            [{"feature": f, "mean": s["mean"], "scale": s["scale"], "coef": c}
             for f, s, c in zip(inputs, scaler, coefs)],
            registry.model_record(params, ev, test, inputs), artifact))
    return {"model_name": prof.logistic_model, "n_clean": n_clean, "n_train": n_train,
            "n_test": n_test, "best_params": training.best_params_json(best), "grid": grid,
            "significance": significance, "vif": vif, "scaler": scaler, "model": model,
            "test_rows": test, "scored": scored, **ev}


def _save_logistic(scaler: list, model, inputs, path: str) -> None:
    """Keep scaler and model as one Spark ML pipeline that scores raw feature rows.

    Stages: a SQL standardiser, the input assembler, the fitted model.
    """
    expr = ", ".join(f"(`{s['feature']}` - {s['mean']!r}) / {s['scale']!r} AS `{s['feature']}`"
                     for s in scaler)
    others = "symbol, date"
    std = SQLTransformer(statement=f"SELECT {others}, {expr} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=training.FEATURES)
    PipelineModel(stages=[std, assembler, model]).write().overwrite().save(path)


def train_tree(spark: SparkSession, labels: DataFrame, features: DataFrame, market: str,
               candidates=None, folds: int = CV_FOLDS, artifact_root: str | None = None,
               registry_table: ParquetTable | None = None, stage: str = "None") -> dict:
    """Train, evaluate and (optionally) register the class-balanced decision tree on raw inputs.

    Both importance reports, by impurity and by permutation on the test rows,
    are kept with the registered tree.
    """
    prof = profile(market)
    inputs = list(prof.model_inputs)
    clean = fixed(cleaned_training_set(labels, features, market))
    n_clean = clean.count()
    split = fixed(prep.stratified_split(clean))
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where("is_test").drop("is_test")
    significance = training.feature_significance(train, inputs)
    vif = None if significance is not None else training.vif_from_gram(
        training.gram_matrix(train, inputs))
    train_f = fixed(prep.stratified_folds(train, folds))
    grid = training.tree_grid(train_f, inputs, candidates, folds)
    best = next(g for g in grid if g["is_best"])["candidate"]
    model = training.fit_tree(train_f, inputs, best["max_depth"], best["min_samples_leaf"],
                              best["criterion"])
    scored = training.predict(model, test, inputs)
    ev = _evaluate(scored)
    artifact = f"{artifact_root or workspace(spark, 'models')}/{STOCK_TREE_MODEL}"
    assembler = VectorAssembler(inputCols=inputs, outputCol=training.FEATURES)
    PipelineModel(stages=[assembler, model]).write().overwrite().save(artifact)
    importance = training.tree_importance(model, inputs)
    permuted = [r.asDict() for r in training.permutation_importance(model, test, inputs).collect()]
    if registry_table is not None:
        version = registry.next_version(registry_table.read(), STOCK_TREE_MODEL)
        record = registry.model_record(dict(best), ev, test, inputs) | {
            "impurity_importance": dict(importance), "permutation_importance": permuted}
        _register(spark, registry_table, registry.registry_row(
            STOCK_TREE_MODEL, version, stage, market, None, [{"feature": f} for f in inputs], record, artifact))
    return {"model_name": STOCK_TREE_MODEL, "n_clean": n_clean, "n_train": train.count(),
            "n_test": test.count(), "best_params": training.best_params_json(best), "grid": grid,
            "significance": significance, "vif": vif, "model": model, "test_rows": test,
            "importance": importance, "permutation_importance": permuted, "artifact": artifact,
            "scored": scored, **ev}


def summary_frame(spark: SparkSession, result: dict) -> DataFrame:
    return spark.createDataFrame([(
        result["model_name"], int(result["n_clean"]), int(result["n_train"]), int(result["n_test"]),
        result["best_params"], float(result["accuracy"]), float(result["precision"]),
        float(result["recall"]), float(result["f1"]),
        None if result["roc_auc"] is None else float(result["roc_auc"]))], SUMMARY_SCHEMA)

