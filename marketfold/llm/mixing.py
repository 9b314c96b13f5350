"""Mix the sources of a corpus to target weights by repeating or leaving out documents.

Every source has a target number of words.  A document of a source whose target
is 1.3 times its size is taken once for certain and a second time with
probability 0.3.  Drawing each document on its own would miss the target by
chance; pivotal rounding does not.  It takes two documents with fractional
probabilities and moves words of expected text from one to the other, in a
direction drawn so that no probability changes on average, until one of them is
certain.  The other goes on to the next pair.  The expected number of words
stays the same at every step, so only the last document of a source is left to
round, and a few other documents of about the remaining size make up for it.

The pairs form a tree: documents are dealt into small groups, each group leaves
one open document, and these are dealt into groups again.  All of it is
DataFrame expressions; draws come from hashes, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.tables import Scratch

GROUP = 32
CORRECTIONS = 3


@dataclass(frozen=True)
class Mixture:
    """Weights, dealt to the sources in order and repeating, and how often a source may be used up."""

    weights: tuple[int, ...] = (5, 2, 1)
    most_repeats: int = 3
    seed: int = 17


def source_targets(sizes: DataFrame, how: Mixture) -> DataFrame:
    """Words to take of each source: (source, source_size) gains ``target``.

    Sources are in code point order, null last.  Their weights share out the
    size of the corpus; no target exceeds ``most_repeats`` times its source, and
    the excess goes to the others by weight.  That leaves one level at which
    every target is weight times level, or its limit.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, how.weights)), F.pmod(F.row_number().over(everything) - 1, F.lit(len(how.weights))) + 1)
    limited = sizes.select("source", "source_size", weight.cast("double").alias("weight"),
                           (F.col("source_size") * float(how.most_repeats)).alias("most"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = limited.withColumn("level", (total - before) / rest)
    fits = F.when(F.col("most") >= F.col("weight") * F.col("level"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("most", F.col("weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def _draw(how: Mixture, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(how.seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def _settle_pair(how: Mixture):
    """Fold step: the open document and the next one; one of them becomes certain."""
    def step(state: Column, item: Column) -> Column:
        a, b = state["open"], item
        a_words, b_words = a["chance"] * a["size"], b["chance"] * b["size"]
        a_room, b_room = a["size"] - a_words, b["size"] - b_words
        to_a, to_b = F.least(a_room, b_words), F.least(a_words, b_room)
        gives_a = _draw(how, a["doc_id"], b["doc_id"], a["size"], b["size"]) * (to_a + to_b) < to_b

        def doc(x: Column, chance: Column) -> Column:
            return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), chance.alias("chance"))

        def result(done: Column, left: Column) -> Column:
            return F.struct(left.alias("open"), F.array_append(state["done"], done).alias("done"))

        one, none = F.lit(1.0), F.lit(0.0)
        return (F.when(gives_a & (a_room <= b_words), result(doc(a, one), doc(b, (b_words - to_a) / b["size"])))
                .when(gives_a, result(doc(b, none), doc(a, (a_words + to_a) / a["size"])))
                .when(a_words <= b_room, result(doc(a, none), doc(b, (b_words + to_b) / b["size"])))
                .otherwise(result(doc(b, one), doc(a, (a_words - to_b) / a["size"]))))

    return step


def _round_groups(open_docs: DataFrame, groups: int, level: int, how: Mixture) -> DataFrame:
    """Deal each source's open documents into ``groups`` groups; one of each group stays open."""
    doc = F.struct("doc_id", "size", "chance")
    dealt = open_docs.groupBy("source", F.pmod(F.xxhash64("doc_id", "size", F.lit(level), F.lit(how.seed)), F.lit(groups)).alias("group"))
    folded = dealt.agg(F.array_sort(F.collect_list(doc)).alias("docs")).select("source", F.aggregate(
        F.slice("docs", 2, 1 << 30),
        F.struct(F.col("docs")[0].alias("open"), F.filter("docs", lambda x: F.lit(False)).alias("done")),
        _settle_pair(how)).alias("state"))
    return folded.select("source", F.explode(F.array_append(
        F.transform("state.done", lambda x: F.struct(x.alias("doc"), F.lit(False).alias("open"))),
        F.struct(F.col("state.open").alias("doc"), F.lit(True).alias("open")))).alias("x")).select("source", "x.doc.*", "x.open")


def _correct(settled: DataFrame, targets: DataFrame, whole: Column) -> DataFrame:
    """Take one document of each source more, or one less, if that brings it nearer to its target.

    The document is the one whose size comes closest to what is missing or over.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    excess = (settled.groupBy("source").agg(F.sum(F.col("extra") * F.col("size")).alias("extra_words")).join(targets, same)
              .select("of", (F.col("extra_words") + whole * F.col("source_size") - F.col("target")).alias("excess")))
    gap = F.abs(F.abs("excess") - F.col("size"))
    choice = (settled.join(excess, same)
              .where((F.col("extra") == (F.col("excess") > 0).cast("double")) & (gap < F.abs("excess")) & (F.abs("excess") >= 1))
              .groupBy("source").agg(F.min(F.struct(gap.alias("gap"), "doc_id", "size")).alias("best"))
              .select(F.col("source").alias("of"), F.col("best.doc_id").alias("flip_id"), F.col("best.size").alias("flip_size")))
    flip = F.col("flip_id").eqNullSafe(F.col("doc_id")) & (F.col("flip_size") == F.col("size"))
    return (settled.join(choice, same, "left")
            .select("source", "doc_id", "size", F.when(flip, 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra")))


def mix_sources(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """How often to take each document: one row per row of ``docs``.

    Columns: doc_id, source, size (words of the text), source_size, target (of
    the source, in words), copies and taken (copies times size).  ``docs`` needs
    doc_id, source and text.  Null and empty texts have size 0 and no copies.
    A null source is a source of its own.  Every row is a document of its own, also
    if its doc_id is null or repeated.  What separates a source from its target is less than a document; only
    a source of very few documents can be off by much.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = scratch.write(docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row")), "sizes")
    if sized.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _mix(sized.drop("row"), how, scratch)
    mixed = _mix(sized.select(F.col("row").alias("doc_id"), "source", "size"), how, scratch)
    return mixed.withColumnRenamed("doc_id", "row").join(sized.select("row", "doc_id"), "row").select(mixed.columns)


def _mix(sized: DataFrame, how: Mixture, scratch: Scratch) -> DataFrame:
    """``mix_sources`` for documents of known size, each with an id of its own."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    sources = scratch.write(sources, "sources")
    targets = source_targets(sources.drop("n"), how).withColumnsRenamed({"source": "of"})
    targets = scratch.write(targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "targets")
    same = F.col("source").eqNullSafe(F.col("of"))

    # a whole number of copies, up to rounding errors, leaves nothing to draw
    whole = F.floor(F.col("ratio") + 1e-9)
    chance = F.greatest(F.col("ratio") - whole, F.lit(0.0))
    start = sized.where("size > 0").join(targets, same).select("source", "doc_id", "size", chance.alias("chance"))
    left, level, rounded = sources.agg(F.max("n")).first()[0] or 0, 0, []
    open_docs = start
    while True:
        groups = -(-left // GROUP)
        table = scratch.write(_round_groups(open_docs, max(groups, 1), level, how), "rounded")
        rounded.append(table.where("not open"))
        open_docs, left, level = table.where("open").drop("open"), groups, level + 1
        if groups <= 1:
            break
    settled = open_docs.select("source", "doc_id", "size", F.round("chance").alias("extra"))
    for table in rounded:
        settled = settled.union(table.select("source", "doc_id", "size", F.col("chance").alias("extra")))
    for _ in range(CORRECTIONS):
        settled = scratch.write(_correct(settled, targets, whole), "settled")
    settled = settled.union(sized.where("size = 0").select("source", "doc_id", "size", F.lit(0.0)))
    copies = F.when(F.col("size") > 0, whole + F.col("extra")).otherwise(0).cast("bigint")
    return (settled.join(targets, same)
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
