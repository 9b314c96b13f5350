"""Equity quote fetches to clean daily bars.

Vendor fetches overlap, are sometimes landed twice, carry a provisional last
bar, and now and then spell the symbol in lower case or with white space.  A
clean bar is the complete row of the latest fetch for its (symbol, UTC date).

The reduction is a single hash aggregation on (symbol, date) whose ``max`` of a
struct runs map-side first, so overlapping fetches collapse before the shuffle
and a symbol fetched far more often than the rest only adds rows that are
combined away; the key spreads over dates, so no single task owns a symbol.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.dates import utc_date_of_timestamp
from marketfold.profiles import STOCK
from marketfold.sources.tables import read_landed

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]


def normalise_symbol(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def complete_quote() -> Column:
    """True when none of the five bar values is missing."""
    cond = F.lit(True)
    for c in PRICE_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def versioned_equity_bars(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, date) holding the latest complete fetch.

    Keeps ``fetched_at`` and ``fetch_id`` so later batches can be merged by
    version (see the streaming ingest).
    """
    rows = quotes.where(complete_quote()).select(
        normalise_symbol("symbol").alias("symbol"),
        utc_date_of_timestamp("time").alias("date"),
        F.struct("fetched_at", "fetch_id", *PRICE_FIELDS).alias("v"))
    latest = rows.groupBy("symbol", "date").agg(F.max("v").alias("v"))
    return latest.select("symbol", "date", "v.fetched_at", "v.fetch_id",
                         *[F.col(f"v.{c}").alias(c) for c in PRICE_FIELDS])


def equity_bars_from_quotes(quotes: DataFrame) -> DataFrame:
    """Clean bars: type '1', symbol, date and the five values of the winning row."""
    v = versioned_equity_bars(quotes)
    return v.select(F.lit(STOCK).alias("type"), "symbol", "date", *PRICE_FIELDS)


def equity_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily equity bars from the landed ``equity_quotes`` table."""
    return equity_bars_from_quotes(read_landed(spark, base, "equity_quotes"))


def equity_rejects(quotes: DataFrame) -> DataFrame:
    """Landed quote rows that cannot become bars, one per input row."""
    return quotes.where(~complete_quote()).select(
        F.lit("equity_quotes").alias("source"), "fetch_id", "symbol", "fetched_at",
        F.col("time").alias("bar_time"), F.lit("missing_value").alias("reason"))


def latest_per_symbol(bars: DataFrame) -> DataFrame:
    """The bar with the greatest date of each symbol.

    ``max`` of a struct led by the date is a map-side combinable aggregate, so
    this needs no sort and no window over a whole symbol.
    """
    latest = bars.groupBy("symbol").agg(F.max(F.struct("date", *PRICE_FIELDS)).alias("b"))
    return latest.select("symbol", "b.date", *[F.col(f"b.{c}").alias(c) for c in PRICE_FIELDS])


def _utc_midnight(day) -> Column:
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def quotes_between(quotes: DataFrame, start, end) -> DataFrame:
    """Quote rows whose bar session falls on UTC dates ``start`` .. ``end``.

    The bounds fold to timestamp literals on ``time``, so the Parquet scan
    skips row groups outside the range before any cleaning.
    """
    q = quotes
    if start is not None:
        q = q.where(F.col("time") >= _utc_midnight(start))
    if end is not None:
        q = q.where(F.col("time") < _utc_midnight(end + _dt.timedelta(days=1)))
    return q


def equity_bars_between(spark: SparkSession, base: str, start, end) -> DataFrame:
    """Clean equity bars dated ``start`` .. ``end`` (either may be None)."""
    return equity_bars_from_quotes(quotes_between(read_landed(spark, base, "equity_quotes"), start, end))
