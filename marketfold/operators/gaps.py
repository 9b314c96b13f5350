"""Runs of trading sessions that a symbol lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(bars: DataFrame, share: float = 0.5) -> DataFrame:
    """Dates of each source with bars: ``is_session``, and ``n``, the sessions up to the date.

    No calendar is given.  A date is a session if at least ``share`` of the
    symbols listed on it have a bar; a symbol is listed from its first bar to its
    last.  One row per source and date, so the calendar never outgrows the dates.
    """
    listed = bars.groupBy("source", "symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    steps = (listed.groupBy("source", F.col("first").alias("date")).agg(F.count("*").alias("step"))
             .union(listed.groupBy("source", F.date_add("last", 1).alias("date")).agg(-F.count("*"))))
    present = bars.groupBy("source", "date").agg(F.count("*").alias("present"))
    days = steps.select("source", "date", "step", F.lit(0).alias("present")).union(present.select("source", "date", F.lit(0), "present"))
    days = days.groupBy("source", "date").agg(F.sum("step").alias("step"), F.sum("present").alias("present"))
    upto = Window.partitionBy("source").orderBy("date")
    days = days.select("source", "date", (F.col("present") >= share * F.sum("step").over(upto)).alias("_enough"), "present").where("present > 0")
    return days.select("source", "date", F.col("_enough").alias("is_session"), F.count_if("_enough").over(upto).alias("n"))


def bar_gaps(bars: DataFrame, share: float = 0.5) -> DataFrame:
    """Longest runs of sessions without a bar, between a symbol's first and last bar.

    ``bars`` has source, symbol and date, once each.  Dates that are no sessions
    neither interrupt nor lengthen a gap.  Returns source, symbol, first_missing,
    last_missing and n_sessions.
    """
    calendar = trading_calendar(bars, share)
    numbered = bars.join(F.broadcast(calendar), ["source", "date"])
    symbol = Window.partitionBy("source", "symbol")
    # The first and last bar bound the listing, even on dates that are no sessions.
    ends = numbered.select("*", F.min("date").over(symbol).alias("_first"), F.max("date").over(symbol).alias("_last"))
    at = (F.when(F.col("is_session"), F.col("n")).when(F.col("date") == F.col("_last"), F.col("n") + 1)
          .when(F.col("date") == F.col("_first"), F.col("n")))
    marks = ends.select("source", "symbol", "date", at.alias("n")).where("n is not null")
    after = marks.select("source", "symbol", (F.col("n") + 1).alias("from"), (F.lead("n").over(symbol.orderBy("date")) - 1).alias("to"))
    sessions = calendar.where("is_session")
    start = F.broadcast(sessions.select("source", F.col("n").alias("from"), F.col("date").alias("first_missing")))
    end = F.broadcast(sessions.select("source", F.col("n").alias("to"), F.col("date").alias("last_missing")))
    return (after.where("to >= from").join(start, ["source", "from"]).join(end, ["source", "to"])
            .select("source", "symbol", "first_missing", "last_missing", (F.col("to") - F.col("from") + 1).alias("n_sessions")))
