"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def utc_date_of_timestamp(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_epoch_millis(col: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(c / F.lit(_MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def heading(col: str | Column) -> Column:
    """A date rendered as ``dd/MM/yyyy`` for digests."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "dd/MM/yyyy")
