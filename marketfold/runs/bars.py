"""Source jobs: clean bars, quarantined rows, the flattened catalogue, label reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold import schemas
from marketfold.operators.filters import label_lookup
from marketfold.session import workspace
from marketfold.sources import catalog, equity, klines, landing
from marketfold.sources.tables import read_labels, read_landed

# Example lookups replayed against a snapshot: (lookup name, symbol, date, market).
EXAMPLE_LOOKUPS = (("symbol_date", "ZXH", "2024-03-18", None),
                   ("symbol", "ZXH", None, None),
                   ("type", None, None, "2"))


def write_bar_table(bars: DataFrame, path: str, schema) -> DataFrame:
    """Write bars clustered by symbol and sorted by date, the order every feature job reads.

    One symbol has at most one bar a day, so clustering by symbol cannot
    overload a task; row-group statistics on symbol and date let readers skip.
    """
    bars.repartition("symbol").sortWithinPartitions("symbol", "date").write.parquet(path)
    return bars.sparkSession.read.schema(schema).parquet(path)


def equity_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily equity bars, written as a table; incomplete rows go to the rejects table."""
    quotes = read_landed(spark, base, "equity_quotes")
    root = workspace(spark, "equity_bars")
    equity.equity_rejects(quotes).write.parquet(f"{root}/rejects")
    return write_bar_table(equity.equity_bars_from_quotes(quotes), f"{root}/bars", schemas.BARS)


def kline_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily coin bars, written as a table; unparsable payloads go to the rejects table."""
    payloads = read_landed(spark, base, "kline_payloads")
    root = workspace(spark, "kline_bars")
    klines.payload_rejects(payloads).write.parquet(f"{root}/rejects")
    return write_bar_table(klines.kline_bars_from_payloads(payloads), f"{root}/bars",
                           schemas.COIN_BARS)


def catalog_pairs(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_pairs(spark, base)


def landing_rejects(spark: SparkSession, base: str) -> DataFrame:
    return landing.landing_rejects(spark, base)


def latest_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    return equity.latest_per_symbol(equity.equity_bars(spark, base))


def label_scan(spark: SparkSession, base: str) -> DataFrame:
    return read_labels(spark, base)


def label_lookups(spark: SparkSession, base: str, lookups=EXAMPLE_LOOKUPS) -> DataFrame:
    """Union of equality lookups on labels, tagged with the lookup's name."""
    labels = read_labels(spark, base)
    out = None
    for name, symbol, date, market in lookups:
        d = F.to_date(F.lit(date)) if date is not None else None
        part = label_lookup(labels, symbol, d, market).select(
            F.lit(name).alias("lookup"), "symbol", "date", "label", "type")
        out = part if out is None else out.unionByName(part)
    return out


# What the source jobs return, stated in SQL over the landed tables (used as
# tests compare the jobs with them; dates are UTC).
EQUITY_BARS_SQL = """
SELECT '1' AS type, symbol, date, open, high, low, close, volume
FROM (
  SELECT upper(trim(symbol)) AS symbol, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
         open, high, low, close, volume,
         row_number() OVER (PARTITION BY upper(trim(symbol)), CAST(time AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM equity_quotes
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
) WHERE rn = 1
"""

LATEST_PER_SYMBOL_SQL = f"""
SELECT symbol, date, open, high, low, close, volume
FROM ({EQUITY_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
"""

CATALOG_PAIRS_SQL = """
SELECT symbol, status, quoteAsset, isSpotTradingAllowed,
       pf IS NOT NULL AS has_price_filter, TRY_CAST(pf.tickSize AS DOUBLE) AS tick_size,
       ls IS NOT NULL AS has_lot_size, TRY_CAST(ls.minQty AS DOUBLE) AS min_qty,
       TRY_CAST(ls.stepSize AS DOUBLE) AS step_size, TRY_CAST(ls.maxQty AS DOUBLE) AS max_qty
FROM (
  SELECT *, list_filter(filters, lambda f: f.filterType = 'PRICE_FILTER')[1] AS pf,
            list_filter(filters, lambda f: f.filterType = 'LOT_SIZE')[1] AS ls
  FROM instrument_catalog
)
"""

LABEL_SCAN_SQL = """
SELECT symbol, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, label, type FROM trade_labels
"""

LABEL_LOOKUP_SQL = f"""
SELECT 'symbol_date' AS lookup, * FROM ({LABEL_SCAN_SQL}) WHERE symbol = 'ZXH' AND date = DATE '2024-03-18'
UNION ALL SELECT 'symbol' AS lookup, * FROM ({LABEL_SCAN_SQL}) WHERE symbol = 'ZXH'
UNION ALL SELECT 'type' AS lookup, * FROM ({LABEL_SCAN_SQL}) WHERE type = '2'
"""

LANDING_REJECTS_SQL = """
SELECT 'equity_quotes' AS source, fetch_id, symbol, fetched_at, time AS bar_time,
       'missing_value' AS reason
FROM equity_quotes
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
UNION ALL
SELECT 'kline_payloads', fetch_id, pair, fetched_at, NULL, 'bad_payload'
FROM kline_payloads WHERE NOT json_valid(payload)
"""
