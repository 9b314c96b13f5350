"""Toxicity scores from gradient-boosted trees over dense features of a text.

Features are rates, not words: how densely a text uses words of a fixed insult
list and stems that the labelled texts show to be toxic, how near those stand
to "you", how much is in capitals or punctuation, and how many words are
spelled with digits or signs in place of letters.  The labelled rows are split
three ways by hash: one part teaches the stems, one the trees, one the isotonic
calibration, so that none of them judges rows it has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.tables import Scratch

# Common English insults and slurs on ability, matched as whole words.
INSULTS = """
awful clown crap damn disgusting dumb dumbass fool freak garbage hate idiot idiotic idiots imbecile jerk kill
loser losers moron moronic morons pathetic pig psycho retard scum shit shut stupid sucker trash ugly useless vermin
worthless
""".split()
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself youre u ur du dich dir dein deine deinen deiner euch euer tu te toi ton ta tes vous votre vos
ti tus tuyo usted ustedes vosotros
""".split()
# Signs and digits that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
STEM_BYTES = range(4, 10)
NEAR_WORDS = 5

FEATURES = ("length", "insult_rate", "insults", "stem_rate", "stems", "strong_stem_rate", "strong_stems",
            "near_you_rate", "capital_rate", "punctuation_rate", "exclamation_rate", "disguised_rate", "digit_rate")


@dataclass(frozen=True)
class ToxicityModel:
    """``train_rows`` bounds the labelled documents that are read for training."""

    train_rows: int = 24_000
    trees: int = 30
    depth: int = 4
    threshold: float = 0.7
    least_ratio: float = 3.0
    strong_ratio: float = 12.0


def _hash_words(words: list[str]) -> np.ndarray:
    column = pa.array(words)
    return np.sort(np.concatenate([ta.word_hashes(data, offsets)[0] for _, _, data, offsets in ta.text_blocks(column)]))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    low = np.zeros(1 << 16, bool)
    low[known & np.uint64(0xFFFF)] = True
    found = low[values & np.uint64(0xFFFF)]
    at = np.flatnonzero(found)
    found[at] = known[np.minimum(np.searchsorted(known, values[at]), len(known) - 1)] == values[at]
    return found


def text_features(data: np.ndarray, offsets: np.ndarray, weak: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """The features of each text of a block, one row per feature."""
    insults, you = _hash_words(INSULTS), _hash_words(SECOND_PERSON)
    words, bounds = ta.word_hashes(data, offsets, gaps=ta.NOT_ALNUM)
    insulting = _is_in(words, insults)
    stems, _ = ta.stem_hashes(data, offsets, STEM_BYTES)
    is_weak, is_strong = (np.logical_or.reduce([_is_in(s, known) for s in stems.values()]) for known in (weak, strong))
    # words within reach of a second-person word of the same text
    before = np.concatenate((np.zeros(1, np.int64), np.cumsum(_is_in(words, you))))
    at, own = np.arange(len(words)), np.diff(bounds)
    reach = before[np.minimum(at + NEAR_WORDS + 1, np.repeat(bounds[1:], own))] > before[np.maximum(at - NEAR_WORDS, np.repeat(bounds[:-1], own))]
    spaced, spaced_bounds = ta.word_hashes(data, offsets, alike=LOOKALIKES)
    plain, _ = ta.word_hashes(data, offsets)
    disguised = _is_in(spaced, insults) & (spaced != plain)

    capitals = (data >= ord("A")) & (data <= ord("Z"))
    letters = capitals | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0xC0)
    digits = (data >= ord("0")) & (data <= ord("9"))
    marks = ta.NOT_ALNUM[data] & ~ta.SPACE[data]
    size = np.diff(offsets)
    n = np.maximum(np.diff(bounds), 1)
    count = lambda m, b=bounds: ta.per_text(m, b)
    hits = [count(insulting), count(is_weak), count(is_strong)]
    return np.stack((
        np.log1p(np.diff(bounds)), hits[0] / n, hits[0], hits[1] / n, hits[1], hits[2] / n, hits[2],
        count((insulting | is_strong) & reach) / n,
        count(capitals, offsets) / np.maximum(count(letters, offsets), 1),
        count(marks, offsets) / np.maximum(size, 1), count(data == ord("!"), offsets) / np.maximum(size, 1),
        count(disguised, spaced_bounds) / n, count(digits, offsets) / np.maximum(size, 1))).astype(np.float64)


def with_features(docs: DataFrame, keep: list[str], weak: np.ndarray, strong: np.ndarray) -> DataFrame:
    """The columns ``keep`` and the features of every whole text."""
    def run(batches):
        for batch in batches:
            found = [text_features(data, offsets, weak, strong) for _, _, data, offsets in ta.text_blocks(batch.column(0))]
            values = np.concatenate(found, axis=1) if found else np.zeros((len(FEATURES), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, values)], [*keep, *FEATURES])

    kept = docs.select("text", *keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]] + [f"{m} double" for m in FEATURES])
    return kept.mapInArrow(run, schema)


def learn_stems(labelled: DataFrame, least_ratio: float, strong_ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Word beginnings that toxic texts hold more often than others, by how much more.

    ``labelled`` has text and toxic (0 or 1).  A stem's ratio compares the share
    of toxic texts that hold it with that of the others, smoothed; it must also
    occur in enough toxic texts.
    """
    def run(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            seen = ([], [])
            for first, last, data, offsets in ta.text_blocks(batch.column(0)):
                stems, bounds = ta.stem_hashes(data, offsets, STEM_BYTES)
                for k in range(last - first):
                    own = np.unique(np.concatenate([s[bounds[k]:bounds[k + 1]] for s in stems.values()]))
                    seen[int(toxic[first + k])].append(own[own != 0])
            for label, sets in enumerate(seen):
                if sets:
                    stem, n = np.unique(np.concatenate(sets), return_counts=True)
                    counts = [np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)]
                    counts[label] = n
                    yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), *map(pa.array, counts)], ["stem", "clean", "toxic"])

    n_toxic, n = [x or 0 for x in labelled.agg(F.sum("toxic"), F.count("*")).first()]
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n - n_toxic + 1))
    found = (labelled.select("text", "toxic").mapInArrow(run, "stem bigint, clean bigint, toxic bigint")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= max(3, n_toxic // 200)).select("stem", ratio.alias("ratio"))
             .where(F.col("ratio") >= least_ratio).toPandas())
    stems, ratios = found["stem"].to_numpy(np.int64).view(np.uint64), found["ratio"].to_numpy()
    return np.sort(stems[ratios < strong_ratio]), np.sort(stems[ratios >= strong_ratio])


def score_toxicity(docs: DataFrame, labels: DataFrame, model: ToxicityModel = ToxicityModel(), key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its ``key``, score in 0 to 1, and predicted (1 from the threshold on).

    ``labels`` has doc_id and toxic; pass only rows that may be learned from.
    At most ``train_rows`` of them, chosen by hash, are used.  Null and empty
    texts get the score of a text without words.  If the labels hold fewer than
    two toxic or two clean texts in a part, there is nothing to learn from, and
    every score is 0.  Null labels are left out; equal texts score alike.  Further columns
    are not read.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(model.train_rows))
    # bounded by train_rows: a few hundred kilobytes
    sample = scratch.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                           .select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)).alias("part"))
                           .repartition(8, F.xxhash64("text")), "sample")
    parts = {"stems": F.col("part") < 4, "trees": F.col("part").between(4, 7), "calibration": F.col("part") > 7}
    sizes = sample.agg(*(F.count_if(p & (F.col("toxic") == y)) for p in parts.values() for y in (0, 1))).first()
    if min(sizes) < 2:
        return docs.select(key, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    weak, strong = learn_stems(sample.where(parts["stems"]), model.least_ratio, model.strong_ratio)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = vector.transform(scratch.write(with_features(sample.where(~parts["stems"]), ["toxic", "part"], weak, strong), "features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=model.trees, maxDepth=model.depth, stepSize=0.2, seed=1,
                          minInstancesPerNode=3).fit(known.where(parts["trees"]))
    raw = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        trees.transform(known.where(parts["calibration"])).select(raw.alias("raw"), F.col("toxic").cast("double").alias("toxic")))
    scratch.drop(sample)

    scored = trees.transform(vector.transform(with_features(docs, [key], weak, strong))).select(key, raw.alias("raw"))
    # the trees' own order decides within a level of the calibration
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("calibrated") + 0.02 * F.col("raw")))
    return calibration.transform(scored).select(
        key, score.alias("score"), (score >= model.threshold).cast("int").alias("predicted"))
