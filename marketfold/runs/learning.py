"""Training-set preparation, evaluation, model fitting and registry jobs over a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.models import metrics, prep, registry, training
from marketfold.operators.filters import complete_cases as _complete_cases
from marketfold.operators.filters import sentinel_fill
from marketfold.operators.joins import scoring_set, training_set
from marketfold.plans import train
from marketfold.plans.scoring import score_rows
from marketfold.profiles import (OSCILLATOR_INPUTS, PENNY_COIN, STOCK, STOCK_FEATURE_COLUMNS,
                                 STOCK_SENTINEL, TOP_COIN, TREND_INPUTS, profile)
from marketfold.runs import resolve_run_date, seeded_warehouse
from marketfold.session import fixed
from marketfold.sources.tables import read_features, read_labels, read_registry, read_targets

INPUT_COLS = ["symbol", "date", "label", *TREND_INPUTS]


def _stock_training(spark: SparkSession, base: str) -> DataFrame:
    return training_set(read_labels(spark, base), read_features(spark, base, "stock_feature"),
                        STOCK, STOCK_FEATURE_COLUMNS)


def _clean(spark: SparkSession, base: str, market: str = STOCK) -> DataFrame:
    prof = profile(market)
    return train.cleaned_training_set(read_labels(spark, base),
                                      read_features(spark, base, prof.feature_table), market)


def training_set_rows(spark: SparkSession, base: str) -> DataFrame:
    return _stock_training(spark, base)


def iqr_bounds(spark: SparkSession, base: str) -> DataFrame:
    return prep.iqr_bounds(_stock_training(spark, base), TREND_INPUTS)


def approx_iqr_bounds(spark: SparkSession, base: str) -> DataFrame:
    return prep.approx_iqr_bounds(_stock_training(spark, base), TREND_INPUTS)


def iqr_filter(spark: SparkSession, base: str) -> DataFrame:
    return prep.iqr_filter(_stock_training(spark, base), TREND_INPUTS).select(*INPUT_COLS)


def complete_cases(spark: SparkSession, base: str) -> DataFrame:
    return _complete_cases(_stock_training(spark, base), TREND_INPUTS).select(*INPUT_COLS)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Share of stored feature values outside the training fences, per market, date and model input.

    Only markets that train with fences are watched.  A missing value counts as
    a row but is never outside; an input without labelled values has no fences
    and a null count.
    """
    parts = []
    for market in (STOCK, PENNY_COIN):
        prof = profile(market)
        inputs = list(prof.model_inputs)
        stored = read_features(spark, base, prof.feature_table)
        bounds = prep.fences(prep.iqr_bounds(training_set(read_labels(spark, base), stored, market, inputs), inputs))
        outside = [F.lit(None).cast("bigint") if bounds[i][0] is None
                   else F.count_if(prep.outside_fences({i: bounds[i]})) for i in inputs]
        by_date = stored.groupBy("date").agg(F.count("*").alias("n_rows"), F.array(*outside).alias("outside"))
        parts.append(by_date.select(
            F.lit(market).alias("type"), "date", F.explode(F.arrays_zip(
                F.array(*map(F.lit, inputs)).alias("feature"), F.col("outside").alias("n_outside"))).alias("x"), "n_rows")
            .select("type", "date", "x.feature", "n_rows", "x.n_outside", (F.col("x.n_outside") / F.col("n_rows")).alias("share_outside")))
    return parts[0].unionByName(parts[1])


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return prep.class_weights(_clean(spark, base))


def ordered_sample(spark: SparkSession, base: str) -> DataFrame:
    return train.ordered_sample(_clean(spark, base))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return prep.stratified_split(_clean(spark, base)).select("symbol", "date", "label", "is_test")


def hashed_split(spark: SparkSession, base: str) -> DataFrame:
    return prep.hashed_split(_clean(spark, base)).select("symbol", "date", "label", "is_test")


def standardize(spark: SparkSession, base: str) -> DataFrame:
    return prep.standardizer_frame(spark, prep.fit_standardizer(_clean(spark, base), TREND_INPUTS))


def _registry_scored(spark: SparkSession, base: str) -> DataFrame:
    model = registry.fetch_model(read_registry(spark, base), profile(STOCK).logistic_model)
    return train.registry_scored(_clean(spark, base), model)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_matrix(_registry_scored(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_metrics(_registry_scored(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(_registry_scored(spark, base))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_roc_auc(_registry_scored(spark, base))


def _standardized_clean(spark: SparkSession, base: str) -> DataFrame:
    clean = fixed(_clean(spark, base))
    return prep.standardize(clean, prep.fit_standardizer(clean, TREND_INPUTS))


def logistic_fit(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    model = training.fit_logistic(_standardized_clean(spark, base), TREND_INPUTS, c)
    return spark.createDataFrame(training.logistic_terms(model, TREND_INPUTS), "term string, coef double")


def cv_grid_search(spark: SparkSession, base: str) -> DataFrame:
    folds = fixed(prep.stratified_folds(_standardized_clean(spark, base)))
    grid = training.logistic_grid(folds, TREND_INPUTS)
    return spark.createDataFrame(
        [(g["candidate"]["C"], g["mean_accuracy"], g["std_accuracy"], g["is_best"]) for g in grid],
        "c double, mean_accuracy double, std_accuracy double, is_best boolean")


def feature_significance(spark: SparkSession, base: str) -> DataFrame:
    rows = training.feature_significance(_clean(spark, base), TREND_INPUTS) or []
    return spark.createDataFrame(
        rows, "position int, term string, coef double, std_err double, z double, p_value double")


def vif(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation of the penny-coin inputs on its cleaned labelled rows."""
    clean = _clean(spark, base, PENNY_COIN)
    values = training.vif_from_gram(training.gram_matrix(clean, OSCILLATOR_INPUTS))
    return spark.createDataFrame([(i, f, v) for i, (f, v) in enumerate(zip(OSCILLATOR_INPUTS, values))],
                                 "position int, feature string, vif double")


def _tree(spark: SparkSession, base: str):
    clean = fixed(_clean(spark, base))
    return clean, training.fit_tree(clean, TREND_INPUTS, max_depth=5, min_leaf=1, impurity="gini")


def tree_fit(spark: SparkSession, base: str) -> DataFrame:
    clean, model = _tree(spark, base)
    return training.predict(model, clean, TREND_INPUTS).select("symbol", "date", "label", "predicted", "p1")


def tree_importance(spark: SparkSession, base: str) -> DataFrame:
    _, model = _tree(spark, base)
    return spark.createDataFrame(training.tree_importance(model, TREND_INPUTS),
                                 "feature string, importance double")


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    clean, model = _tree(spark, base)
    test = prep.stratified_split(clean).where("is_test").drop("is_test")
    return training.permutation_importance(model, test, TREND_INPUTS)


def _train_summary(spark: SparkSession, base: str, market: str, job: str) -> DataFrame:
    wh = seeded_warehouse(spark, base, job, ["model_registry"])
    prof = profile(market)
    res = train.train_logistic(spark, read_labels(spark, base),
                               read_features(spark, base, prof.feature_table), market,
                               registry_table=wh.table("model_registry"),
                               artifact_root=f"{wh.root}/artifacts")
    return train.summary_frame(spark, res)


def train_stock_logistic(spark: SparkSession, base: str) -> DataFrame:
    return _train_summary(spark, base, STOCK, "train_stock_logistic")


def train_top_coin_logistic(spark: SparkSession, base: str) -> DataFrame:
    return _train_summary(spark, base, TOP_COIN, "train_top_coin_logistic")


def train_penny_coin_logistic(spark: SparkSession, base: str) -> DataFrame:
    return _train_summary(spark, base, PENNY_COIN, "train_penny_coin_logistic")


def _registered_tree(spark: SparkSession, base: str, job: str) -> tuple[dict, dict]:
    """Train and register the stock tree; the training result and the registry row."""
    wh = seeded_warehouse(spark, base, job, ["model_registry"])
    result = train.train_tree(spark, read_labels(spark, base), read_features(spark, base, "stock_feature"), STOCK,
                              registry_table=wh.table("model_registry"), artifact_root=f"{wh.root}/artifacts")
    stored = wh.read("model_registry")
    version = registry.next_version(stored, result["model_name"]) - 1
    return result, registry.fetch_model(stored, result["model_name"], version=version)


def train_stock_tree(spark: SparkSession, base: str) -> DataFrame:
    return train.summary_frame(spark, _registered_tree(spark, base, "train_stock_tree")[0])


def stock_tree_scoring(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """One date's active stocks scored with the newly trained tree, read back from the registry."""
    day = resolve_run_date(run_date)
    _, model = _registered_tree(spark, base, "stock_tree_scoring")
    inputs = registry.model_inputs(model)
    rows = scoring_set(read_features(spark, base, "stock_feature"), read_targets(spark, base), day, STOCK, inputs)
    scored = registry.artifact_probability(model, sentinel_fill(rows, inputs).select("date", "symbol", *inputs))
    return scored.select("date", "symbol", F.lit(STOCK).alias("type"), "prediction")


def model_version_select(spark: SparkSession, base: str) -> DataFrame:
    return registry.model_version_select(read_registry(spark, base))


def model_register(spark: SparkSession, base: str) -> DataFrame:
    """Train the stock logistic model and register it in Staging; the registry afterwards."""
    wh = seeded_warehouse(spark, base, "model_register", ["model_registry"])
    train.train_logistic(spark, read_labels(spark, base), read_features(spark, base, "stock_feature"),
                         STOCK, registry_table=wh.table("model_registry"), stage="Staging",
                         artifact_root=f"{wh.root}/artifacts")
    return wh.read("model_registry")


def batch_score(spark: SparkSession, base: str, version: int = 2) -> DataFrame:
    """Every stored stock feature row scored with one registry version of the stock model."""
    model = registry.fetch_model(read_registry(spark, base), profile(STOCK).logistic_model,
                                 version=version)
    return score_rows(read_features(spark, base, "stock_feature"), model, STOCK, STOCK_SENTINEL)


def staged_model_score(spark: SparkSession, base: str) -> DataFrame:
    """Each market's latest stored date scored with that market's Production model."""
    reg = read_registry(spark, base)
    out = None
    for market in (STOCK, TOP_COIN, PENNY_COIN):
        prof = profile(market)
        model = registry.fetch_model(reg, prof.logistic_model, "Production")
        feats = read_features(spark, base, prof.feature_table)
        last = feats.agg(F.max("date")).first()[0]
        rows = feats.where(F.col("date") == F.lit(last))
        fill = STOCK_SENTINEL if prof.fill_missing_at_scoring else None
        part = score_rows(rows, model, market, fill)
        out = part if out is None else out.unionByName(part)
    return out


# What some preparation jobs return, stated in SQL over the landed tables
# (tests compare the jobs with them).
_TRAINING = ("(SELECT l.symbol, l.label, f.* EXCLUDE (symbol) FROM "
             "(SELECT * REPLACE (CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date) FROM trade_labels) l "
             "JOIN (SELECT * REPLACE (CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date) FROM stock_feature) f "
             "USING (symbol, date) WHERE l.type = '1')")

IQR_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, q[1] AS q1, q[2] AS q3, q[1] - 1.5 * (q[2] - q[1]) AS lower, "
    f"q[2] + 1.5 * (q[2] - q[1]) AS upper FROM (SELECT quantile_cont({c}, [0.25, 0.75]) "
    f"FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS q FROM {_TRAINING})"
    for c in TREND_INPUTS)

COMPLETE_CASES_SQL = (f"SELECT symbol, date, label, {', '.join(TREND_INPUTS)} FROM {_TRAINING} WHERE "
                      + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in TREND_INPUTS))

MODEL_VERSION_SELECT_SQL = """
SELECT model_name, stage, version, type, artifact_uri FROM model_registry
WHERE stage IN ('Production', 'Staging')
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY version DESC) = 1
"""
