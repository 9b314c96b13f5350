"""Scans of the landed and stored tables with their declared schemas.

Every reader takes the folder that holds the tables and returns the internal
form: dates parsed from ``YYYYMMDD`` text to DATE (text that is not a valid
date becomes NULL), everything else copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold import schemas


def table_path(base: str, name: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (the ``table_scan`` operator).

    A declared column that the files lack raises an error; it would read as nulls.
    """
    declared, path = schemas.LANDED[name], table_path(base, name)
    landed = {c.lower() for c in spark.read.parquet(path).columns}
    if missing := [f.name for f in declared.fields if f.name.lower() not in landed]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return spark.read.schema(declared).parquet(path)


def parse_yyyymmdd(col: str | Column) -> Column:
    """``YYYYMMDD`` text to DATE; malformed text gives NULL instead of failing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")


def format_yyyymmdd(col: str | Column) -> Column:
    """DATE to the ``YYYYMMDD`` text used by the stored tables."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")


def with_parsed_date(df: DataFrame, column: str = "date") -> DataFrame:
    return df.withColumn(column, parse_yyyymmdd(column))


def read_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels (symbol, date, label, type) with the date parsed (``label_scan``)."""
    df = read_landed(spark, base, "trade_labels")
    return df.select("symbol", parse_yyyymmdd("date").alias("date"), "label", "type")


def read_targets(spark: SparkSession, base: str) -> DataFrame:
    """The watch list (symbol, type, status)."""
    return read_landed(spark, base, "watch_targets").select("symbol", "type", "status")


def read_features(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A stored feature table with the date parsed, columns in stored order."""
    df = read_landed(spark, base, table)
    cols = [c for c in df.columns if c != "date"]
    return df.select(parse_yyyymmdd("date").alias("date"), *cols)


def read_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Stored predictions with the date parsed."""
    df = read_landed(spark, base, "prediction_results")
    return df.select("symbol", parse_yyyymmdd("date").alias("date"), "version", "type",
                     "prediction")


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    """The model registry."""
    return read_landed(spark, base, "model_registry")
