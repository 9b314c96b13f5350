"""Quarantine of landed rows that cannot become bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.sources.equity import equity_rejects
from marketfold.sources.klines import payload_rejects
from marketfold.sources.tables import read_landed


def landing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Equity rows missing a value and payloads that are not valid JSON, with the reason."""
    eq = equity_rejects(read_landed(spark, base, "equity_quotes"))
    kl = payload_rejects(read_landed(spark, base, "kline_payloads"))
    return eq.unionByName(kl)
