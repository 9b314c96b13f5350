"""Lookbacks: which bars each feature request sees.

A request is ``(symbol, date D)``.  Stocks look back over calendar days (the
bars dated ``D - 200`` to ``D``); coins look back over bars (the latest 150
bars opening on or before ``D``, an as-of join).

Both are answered by one pass over the union of bars and requests,
partitioned by symbol and ordered by ``ord = 2 * day + is_request`` so a bar
sorts just before the requests of its own day.  Over that order a running
count numbers the bars, ``last(..., ignorenulls)`` finds each request's
anchor bar, a range frame counts the bars of the last 200 days, and ``lead``
tells a bar whether a request follows it.  One shuffle by symbol serves all
of it; a symbol holds at most one bar per day, so no group outgrows the
calendar however often the symbol was fetched.

Explicit (request, bar) pairs are produced by a binned range join: requests
are exploded to the (at most two) sequence buckets their lookback touches and
equi-joined to bars on (symbol, bucket), so no symbol-wide cross product is
ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.dates import utc_date_of_timestamp
from marketfold.profiles import COIN_LOOKBACK_BARS, STOCK_LOOKBACK_DAYS, STOCK_MIN_BARS
from marketfold.sources.equity import PRICE_FIELDS, complete_quote, normalise_symbol

ORD = "_ord"


def _day(col: str = "date") -> Column:
    return F.unix_date(F.col(col))


def union_requests(bars: DataFrame, requests: DataFrame, extra: tuple = ()) -> DataFrame:
    """Bars and distinct requests in one frame with the shared ``_ord`` key.

    ``extra`` names request columns (such as ``type``) carried on request rows.
    """
    b = bars.select("symbol", "date", *PRICE_FIELDS,
                    *[F.lit(None).cast("string").alias(e) for e in extra],
                    F.lit(0).alias("_is_req"))
    r = requests.select("symbol", "date", *extra).distinct().select(
        "symbol", "date", *[F.lit(None).cast("double").alias(c) for c in PRICE_FIELDS],
        *extra, F.lit(1).alias("_is_req"))
    u = b.unionByName(r)
    return u.withColumn(ORD, _day() * 2 + F.col("_is_req"))


def mark_requests(union: DataFrame) -> DataFrame:
    """Annotate the union in one window pass (partitioned by symbol, ordered by ``_ord``).

    Adds for every row: ``seq`` (bars so far minus one, so a bar's own index
    and a request's anchor index), ``anchor_date`` (date of the latest bar on
    or before the row), ``n_days`` (bars in the last 200 calendar days
    including the row's day), ``next_is_req`` and ``next_same_day`` (does a
    request follow this row, on the same day) and ``symbol_has_req``.
    """
    w = Window.partitionBy("symbol").orderBy(ORD)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    is_bar = F.col("_is_req") == 0
    bar_flag = F.when(is_bar, F.lit(1)).otherwise(F.lit(0))
    return union.select(
        "*",
        (F.sum(bar_flag).over(running) - 1).alias("seq"),
        F.last(F.when(is_bar, F.col("date")), ignorenulls=True).over(running).alias("anchor_date"),
        F.sum(bar_flag).over(w.rangeBetween(-2 * STOCK_LOOKBACK_DAYS - 1, 0)).alias("n_days"),
        (F.lead("_is_req", 1).over(w) == 1).alias("next_is_req"),
        (F.lead(ORD, 1).over(w) == F.col(ORD) + 1).alias("next_same_day"),
        (F.max("_is_req").over(Window.partitionBy("symbol")) == 1).alias("symbol_has_req"),
    )


def stock_request_rows(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Per stock request: bar on D?, bars in its 200-day lookback, first and last bar index."""
    m = mark_requests(union_requests(bars, requests)).where("_is_req = 1")
    return m.select(
        "symbol", "date",
        (F.col("anchor_date") == F.col("date")).alias("has_bar_on_date"),
        F.col("n_days").alias("n_bars"),
        (F.col("seq") - F.col("n_days") + 1).alias("first_seq"),
        F.col("seq").alias("last_seq"))


def history_gate(bars: DataFrame, requests: DataFrame, min_bars: int = STOCK_MIN_BARS) -> DataFrame:
    """Stock requests whose lookback has ``min_bars`` bars or more and ends on D."""
    r = stock_request_rows(bars, requests)
    return r.where(F.col("has_bar_on_date") & (F.col("n_bars") >= min_bars)).select(
        "symbol", "date", F.col("n_bars").cast("long").alias("n_bars"))


def coin_request_rows(bars: DataFrame, requests: DataFrame, lookback: int = COIN_LOOKBACK_BARS,
                      extra: tuple = ("type",)) -> DataFrame:
    """Per coin request: its anchor bar (latest on or before D) and lookback index range."""
    m = mark_requests(union_requests(bars, requests, extra)).where("_is_req = 1 AND seq >= 0")
    return m.select(
        "symbol", *extra, "date", "anchor_date",
        F.greatest(F.col("seq") - (lookback - 1), F.lit(0)).alias("first_seq"),
        F.col("seq").alias("last_seq"))


def _numbered_bars(bars: DataFrame, requests: DataFrame, extra: tuple = ()) -> DataFrame:
    m = mark_requests(union_requests(bars, requests, extra))
    return m.where("_is_req = 0 AND symbol_has_req").select(
        "symbol", F.col("date").alias("bar_date"), "seq", *PRICE_FIELDS)


def _pairs(req: DataFrame, bars: DataFrame, width: int) -> DataFrame:
    """Binned range join of requests [first_seq, last_seq] to bars by ``seq``."""
    buckets = F.sequence(F.floor(F.col("first_seq") / width).cast("long"),
                         F.floor(F.col("last_seq") / width).cast("long"))
    r = req.withColumn("_bucket", F.explode(buckets))
    b = bars.withColumn("_bucket", F.floor(F.col("seq") / width).cast("long"))
    return r.join(b, ["symbol", "_bucket"]).where(
        (F.col("seq") >= F.col("first_seq")) & (F.col("seq") <= F.col("last_seq")))


def stock_lookback(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """(request, bar) rows: the bars dated D - 200 to D of each stock request."""
    req = stock_request_rows(bars, requests).where("n_bars > 0")
    nb = _numbered_bars(bars, requests)
    p = _pairs(req, nb, STOCK_LOOKBACK_DAYS + 1)
    return p.select(
        "symbol", F.col("date").alias("request_date"), "bar_date",
        (F.col("seq") - F.col("first_seq")).cast("int").alias("bar_index"), *PRICE_FIELDS)


def coin_lookback(bars: DataFrame, requests: DataFrame, lookback: int = COIN_LOOKBACK_BARS) -> DataFrame:
    """(request, bar) rows: the latest ``lookback`` bars on or before D of each coin request."""
    req = coin_request_rows(bars, requests, lookback)
    nb = _numbered_bars(bars, requests, ("type",))
    p = _pairs(req, nb, lookback)
    return p.select(
        "symbol", "type", F.col("date").alias("request_date"), "bar_date",
        (F.col("seq") - F.col("first_seq")).cast("int").alias("bar_index"), "anchor_date",
        *PRICE_FIELDS)


def bars_as_known(quotes: DataFrame, requests: DataFrame, hour: int = 12, task_requests: int = 5000) -> DataFrame:
    """Each request's lookback as it could be seen on its date at ``hour`` UTC.

    A bar's versions follow each other in time, each from its fetch to the next
    one with other values, so exactly one of them was current at a request's
    moment.  ``quotes`` are landed rows and ``requests`` have symbol and date.
    Returns the request's date as ``request_date``, and symbol, date and the five
    values of the bars of the ``STOCK_LOOKBACK_DAYS`` up to it.

    Quotes and requests are dealt by symbol before they meet, about ``task_requests``
    requests to a task.  The lookbacks hold over a hundred times as many rows; they
    stay where they are made, for whatever is computed by symbol and request next.
    """
    parts = max(1, math.ceil(requests.count() / task_requests))
    bar = Window.partitionBy("symbol", "date").orderBy("fetched_at", "fetch_id", *PRICE_FIELDS)
    values = F.struct(*PRICE_FIELDS)
    fetched = quotes.where(complete_quote()).select(
        normalise_symbol("symbol").alias("symbol"), utc_date_of_timestamp("time").alias("date"), "fetched_at", "fetch_id", *PRICE_FIELDS).repartition(parts, "symbol")
    versions = (fetched.withColumn("_new", ~values.eqNullSafe(F.lag(values).over(bar))).where("_new")
                .withColumn("_until", F.lead("fetched_at").over(bar)))
    asked = requests.select("symbol", F.col("date").alias("request_date")).repartition(parts, "symbol").distinct()
    asked = asked.withColumn("_seen", F.timestamp_seconds(_day("request_date").cast("long") * 86400 + hour * 3600))
    known = (F.col("fetched_at") <= F.col("_seen")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_seen")))
    recent = F.col("date").between(F.date_sub("request_date", STOCK_LOOKBACK_DAYS), F.col("request_date"))
    return versions.join(asked, "symbol").where(known & recent).select("symbol", "request_date", "date", *PRICE_FIELDS)
