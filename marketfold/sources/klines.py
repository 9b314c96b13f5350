"""Exchange candle payloads to clean daily coin bars.

Each landed row holds one request's JSON array of 12-element candle arrays
(open time in epoch ms, open, high, low, close, volume, then fields the jobs do
not use).  Payloads overlap, a request made before a candle closed holds that
candle provisional, and some payloads are truncated.

An odd candle costs no other one: payloads that hold one are parsed element by
element.  Numbers keep their text until it is known to be
a plain number.  The reduction to one candle
per (symbol, date) is a map-side combinable ``max`` of a struct led by the
fetch time, as for equities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.dates import utc_date_of_epoch_millis
from marketfold.profiles import QUOTE_SUFFIX
from marketfold.sources.equity import PRICE_FIELDS
from marketfold.sources.tables import read_landed

# A number as JSON writes it, also inside quotes.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def base_asset(pair: str | Column) -> Column:
    """The pair without its final quote suffix."""
    c = F.col(pair) if isinstance(pair, str) else pair
    return F.regexp_replace(c, f"{QUOTE_SUFFIX}$", "")


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``candles`` (each candle's elements as text) and ``bad_payload`` for invalid JSON.

    One pass reads whole payloads.  It gives null where an element is no array; only
    then are the elements read one by one.  The parser stops after the first value;
    inside an object, text that follows the payload is an error too.
    """
    whole = F.concat(F.lit('{"v":['), "payload", F.lit("]}"))
    p = payloads.select("fetch_id", "pair", "fetched_at", whole.alias("whole"),
                        F.from_json(whole, "v array<array<array<string>>>")["v"].alias("regular"))
    values = F.from_json("whole", "v array<array<string>>")["v"]
    one_by_one = F.when(F.size(values) == 1, F.transform(values[0], lambda text: F.from_json(text, "array<string>")))
    candles = F.when(F.size("regular") == 1, F.col("regular")[0]).otherwise(one_by_one)
    return p.select(
        "fetch_id", "pair", "fetched_at", candles.alias("candles"),
        (candles.isNull() & (F.try_parse_json("whole").isNull() | (F.size(values) != 1))).alias("bad_payload"))


def versioned_kline_bars(payloads: DataFrame) -> DataFrame:
    """One row per (symbol, date) with the candle of the latest fetch, version kept.

    ``explode_outer`` keeps the optimiser from adding a filter that parses each payload again.
    """
    c = parsed_payloads(payloads).select("fetch_id", "fetched_at", base_asset("pair").alias("symbol"),
                                         F.explode_outer("candles").alias("e"))
    texts = [F.get(F.col("e"), k) for k in range(6)]
    nums = [F.when(t.rlike(NUMBER), t.try_cast("double")) for t in texts]
    usable = F.size("e") >= 6
    for n in nums:
        usable = usable & n.isNotNull()
    rows = c.where(usable).select(
        "symbol",
        utc_date_of_epoch_millis(nums[0].cast("long")).alias("date"),
        F.struct(F.col("fetched_at"), F.col("fetch_id"),
                 *[nums[k + 1].alias(name) for k, name in enumerate(PRICE_FIELDS)]).alias("v"))
    latest = rows.groupBy("symbol", "date").agg(F.max("v").alias("v"))
    return latest.select("symbol", "date", "v.fetched_at", "v.fetch_id",
                         *[F.col(f"v.{n}").alias(n) for n in PRICE_FIELDS])


def kline_bars_from_payloads(payloads: DataFrame) -> DataFrame:
    """Clean coin bars: symbol, date and the five values."""
    return versioned_kline_bars(payloads).select("symbol", "date", *PRICE_FIELDS)


def kline_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily coin bars from the landed ``kline_payloads`` table."""
    return kline_bars_from_payloads(read_landed(spark, base, "kline_payloads"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Landed payload rows whose text is not valid JSON, one per input row."""
    return parsed_payloads(payloads).where("bad_payload").select(
        F.lit("kline_payloads").alias("source"), "fetch_id", F.col("pair").alias("symbol"),
        "fetched_at", F.lit(None).cast("timestamp").alias("bar_time"),
        F.lit("bad_payload").alias("reason"))
