"""Filter, join and table-maintenance jobs over a snapshot.

Table-maintenance jobs (append, delete, upsert, date and type replacement)
run against a warehouse seeded from the snapshot and return the table as it
stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import filters, joins
from marketfold.plans.daily import daily_scoring
from marketfold.plans.feature_jobs import daily_features
from marketfold.plans.scoring import signal_digest as _signal_digest
from marketfold.profiles import MARKET_TYPES, STOCK, TREND_INPUTS, profile
from marketfold.runs import resolve_run_date, seeded_warehouse
from marketfold.session import fixed
from marketfold.sources.catalog import catalog_pairs
from marketfold.sources.tables import read_features, read_labels, read_predictions, read_targets


def missing_labels(spark: SparkSession, base: str) -> DataFrame:
    return joins.missing_labels(read_labels(spark, base),
                                read_features(spark, base, "stock_feature"),
                                read_features(spark, base, "top_coin_feature"),
                                read_features(spark, base, "penny_coin_feature"))


def scoring_set(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    prof = profile(STOCK)
    return joins.scoring_set(read_features(spark, base, prof.feature_table),
                             read_targets(spark, base), d, STOCK, list(prof.feature_columns))


def sentinel_fill(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    rows = scoring_set(spark, base, run_date)
    return filters.sentinel_fill(rows, TREND_INPUTS).select("symbol", "date", *TREND_INPUTS)


def daily_requests(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    return filters.daily_requests(read_targets(spark, base), d, MARKET_TYPES)


def penny_universe(spark: SparkSession, base: str) -> DataFrame:
    return filters.penny_universe(catalog_pairs(spark, base))


def threshold_signals(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    return filters.threshold_signals(read_predictions(spark, base), d, STOCK).select(
        "symbol", "date", "version", "type", "prediction")


def signal_digest(spark: SparkSession, base: str) -> DataFrame:
    return _signal_digest(read_predictions(spark, base), STOCK)


def _scored_batch(spark: SparkSession, base: str, job: str, run_date=None):
    """A warehouse for ``job`` and the stock scoring batch of the run date (not stored)."""
    d = resolve_run_date(run_date)
    wh = seeded_warehouse(spark, base, job, ["prediction_results"])
    return wh, daily_scoring(wh, STOCK, d, store=False)


def prediction_append(spark: SparkSession, base: str, run_date=None, version: str = "v3") -> DataFrame:
    wh, batch = _scored_batch(spark, base, "prediction_append", run_date)
    wh.table("prediction_results").append(batch.withColumn("version", F.lit(version)))
    return wh.read("prediction_results")


def prediction_delete_by_key(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    wh, batch = _scored_batch(spark, base, "prediction_delete_by_key", run_date)
    wh.table("prediction_results").delete_keys(batch)
    return wh.read("prediction_results")


def prediction_upsert(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    wh, batch = _scored_batch(spark, base, "prediction_upsert", run_date)
    wh.table("prediction_results").upsert(batch)
    return wh.read("prediction_results")


def feature_date_replace(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    d = resolve_run_date(run_date)
    wh = seeded_warehouse(spark, base, "feature_date_replace", ["stock_feature"])
    daily_features(spark, base, wh, STOCK, d)
    return wh.read("stock_feature")


def target_type_replace(spark: SparkSession, base: str) -> DataFrame:
    wh = seeded_warehouse(spark, base, "target_type_replace", ["watch_targets"])
    new = fixed(penny_universe(spark, base))
    wh.table("watch_targets").replace_partition("3", new)
    return wh.read("watch_targets")


# What the filter and join jobs return, stated in SQL over the landed tables
# (tests compare the jobs with them).  The run date is the snapshot's last equity session.
RUN_DATE_SQL = "(SELECT max(CAST(time AT TIME ZONE 'UTC' AS DATE)) FROM equity_quotes)"


def _parsed(table: str) -> str:
    return (f"(SELECT * REPLACE (CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date) "
            f"FROM {table})")


MISSING_LABELS_SQL = f"""
SELECT l.symbol, l.date, l.type, l.label FROM {_parsed('trade_labels')} l
WHERE (l.type = '1' AND NOT EXISTS (SELECT 1 FROM {_parsed('stock_feature')} f
                                     WHERE f.symbol = l.symbol AND f.date = l.date))
   OR (l.type = '2' AND NOT EXISTS (SELECT 1 FROM {_parsed('top_coin_feature')} f
                                     WHERE f.symbol = l.symbol AND f.date = l.date))
   OR (l.type = '3' AND NOT EXISTS (SELECT 1 FROM {_parsed('penny_coin_feature')} f
                                     WHERE f.symbol = l.symbol AND f.date = l.date))
"""

TRAINING_SET_SQL = f"""
SELECT l.symbol, l.date, l.label, f.* EXCLUDE (symbol, date)
FROM {_parsed('trade_labels')} l JOIN {_parsed('stock_feature')} f USING (symbol, date)
WHERE l.type = '1'
"""

SCORING_SET_SQL = f"""
SELECT t.type, f.symbol, f.date, f.* EXCLUDE (symbol, date)
FROM {_parsed('stock_feature')} f
JOIN (SELECT DISTINCT symbol, type FROM watch_targets WHERE type = '1' AND status = 1) t USING (symbol)
WHERE f.date = {RUN_DATE_SQL}
"""

DAILY_REQUESTS_SQL = f"""
SELECT DISTINCT symbol, type, {RUN_DATE_SQL} AS date FROM watch_targets WHERE type IN ('1', '2', '3')
"""

THRESHOLD_SIGNALS_SQL = f"""
SELECT symbol, date, version, type, prediction FROM {_parsed('prediction_results')}
WHERE date = {RUN_DATE_SQL} AND type = '1' AND NOT isnan(prediction) AND prediction >= 0.94
"""

SIGNAL_DIGEST_SQL = f"""
SELECT date, heading, symbols, CAST(len(symbols) AS INTEGER) AS n_signals
FROM (
  SELECT date, strftime(date, '%d/%m/%Y') AS heading,
         coalesce(list_sort(list_distinct(
           list(symbol) FILTER (WHERE NOT isnan(prediction) AND prediction >= 0.94))), [])
           AS symbols
  FROM {_parsed('prediction_results')} WHERE type = '1' GROUP BY date
)
"""

PENNY_UNIVERSE_SQL = """
SELECT DISTINCT left(symbol, length(symbol) - 4) AS symbol, '3' AS type, 1 AS status
FROM (
  SELECT *, list_filter(filters, lambda f: f.filterType = 'PRICE_FILTER')[1] AS pf,
            list_filter(filters, lambda f: f.filterType = 'LOT_SIZE')[1] AS ls
  FROM instrument_catalog
)
WHERE status = 'TRADING' AND quoteAsset = 'USDT' AND coalesce(isSpotTradingAllowed, false)
  AND pf IS NOT NULL AND ls IS NOT NULL
  AND coalesce(TRY_CAST(pf.tickSize AS DOUBLE), 0) <= 0.0001
  AND NOT (coalesce(TRY_CAST(ls.minQty AS DOUBLE), 0) = 1
           AND coalesce(TRY_CAST(ls.stepSize AS DOUBLE), 0) = 1
           AND coalesce(TRY_CAST(ls.maxQty AS DOUBLE), 0) = 10000000)
"""
