"""The corpus pipeline: from raw documents to a deduplicated, mixed and sharded training set.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written as
Parquet and read back as the next stage's ``docs``, so a stage works on all that
its predecessor kept, and an interrupted run can go on from the last written
stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.decontamination import find_contaminated
from marketfold.llm.mixing import mix_sources
from marketfold.llm.ngram_join import JaccardJoin, near_duplicates
from marketfold.llm.sharding import place_documents
from marketfold.llm.tables import read_table, small_side
from marketfold.llm.toxicity import score_toxicity
from marketfold.session import workspace

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys``, a written table of one column."""
    return docs.join(small_side(keys.distinct(), 8), keys.columns, "left_anti")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` and ``_row``, a number of its own for every row.

    It is the doc_id where no two rows share one and none is null.  Otherwise
    rows are numbered, and written so that the numbers stay the same.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("bigint"))
    return kept_table(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def by_row(keyed: DataFrame) -> DataFrame:
    """Documents whose doc_id is the row's key."""
    return keyed.select(F.col("_row").alias("doc_id"), "source", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are predicted to be toxic; each row is judged by its own text."""
    keyed = with_row_keys(docs)
    scores = score_toxicity(keyed, read_table(spark, folder, "labels"), key="_row")
    return without(keyed, kept_table(scores.where("predicted = 1").select("_row"), "toxic")).drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word sequences.

    It is the one with the smallest doc_id; texts without words have no group.
    Every row is a document, also if its doc_id is null or not its own.
    """
    keyed = with_row_keys(docs)
    groups = near_duplicates(by_row(keyed), JaccardJoin(words=5, percent=80)).select(F.col("doc_id").alias("_row"), "component_id")
    groups = kept_table(groups.join(keyed.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = groups.join(small_side(kept, 16), "component_id").where("_row <> kept").select("_row")
    return without(keyed, kept_table(copies, "copies")).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain benchmark items; each row is judged by its own text."""
    keyed = with_row_keys(docs)
    leaks = find_contaminated(by_row(keyed), read_table(spark, folder, "benchmark"))
    return without(keyed, kept_table(leaks.select(F.col("doc_id").alias("_row")), "leaks")).drop("_row")


def repeat_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: each document as often as the mixture takes it.

    Texts without words weigh nothing and go.  Every row is a document, also if
    its doc_id is null or not its own.
    """
    keyed = with_row_keys(docs)
    copies = kept_table(mix_sources(by_row(keyed)).where("copies > 0").select(F.col("doc_id").alias("_row"), "copies"), "copies")
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return keyed.join(small_side(copies, 16), "_row").select(*docs.columns, times.alias("_copy")).drop("_copy")


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard of every document, beside its columns."""
    return place_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", repeat_by_weight),
    ("sharding", place_on_shards),
]


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, so that counting and joining it do not compute it twice."""
    path = workspace(df.sparkSession, f"pipeline-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, folder), name)
    return docs
