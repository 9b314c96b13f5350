"""Text quality without labels: heuristic labellers, their accuracies, and a linear scorer.

Several simple labellers look at every text and vote good, bad or nothing.  How
far each can be trusted is not known beforehand; expectation-maximisation finds
it from how the votes of all documents agree.  The resulting probabilities are
the labels of a logistic model over hashed features of the text's characters,
which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.tables import Scratch

# Per labeller: the measure, and the values up to which it votes good and from which it votes bad.
LABELLERS = {
    "signs": (0.06, 0.12),
    "symbols": (0.01, 0.06),
    "sign_runs": (0.02, 0.2),
    "capitals": (0.15, 0.5),
    "repeats": (0.02, 0.2),
    "same_triples": (0.1, 0.4),
    "few_words": (0.4, 0.8),
    "loose_signs": (0.02, 0.2),
    "shouting": (0.004, 0.03),
    "same_lines": (0.2, 0.6),
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BUCKETS = 1 << 10


@dataclass(frozen=True)
class QualityModel:
    """``train_rows`` bounds the distinct texts that the linear scorer is fitted on."""

    train_rows: int = 8_000
    rounds: int = 60
    least_score: float = 0.5


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, 5)
    for k, some in enumerate((range(48, 58), range(65, 91), range(97, 123), (0x20,), range(9, 14))):
        kinds[list(some)] = k
    kinds[0x80:] = 6
    for k, sign in enumerate(b".,;:!?'\"()-|#*$%&<>/"):
        kinds[sign] = 7 + k
    return kinds


KINDS = _character_kinds()


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What the labellers look at, one row each."""
    words, bounds = ta.word_hashes(data, offsets)
    starts = ta.word_starts(data, offsets)
    lines, _, line_bounds = ta.line_hashes(data, offsets)
    n, size = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(offsets), 1)
    signs = ta.NOT_ALNUM[data] & ~ta.SPACE[data]
    capitals = (data >= 65) & (data <= 90)
    letters = capitals | ((data >= 97) & (data <= 122))
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    inner = bounds[:-1][bounds[:-1] < len(words)]
    again[inner] = False
    gap_after = np.append(ta.SPACE[data], True)
    gap_after[offsets] = True
    alone = signs[starts] & gap_after[starts + 1]
    distinct = lambda values, b: np.array([len(np.unique(values[x:y])) for x, y in zip(b[:-1], b[1:])])
    runs_of_three = [ta.ngram_hashes(words[a:b], 3) for a, b in zip(bounds[:-1], bounds[1:])]
    triples = np.array([1 - len(np.unique(x)) / len(x) if len(x) else 0.0 for x in runs_of_three])
    # long texts repeat words by nature: compare with the square root that natural text follows
    expected = np.minimum(n, 4 * np.sqrt(n))
    symbols = SYMBOLS[data]
    runs = np.zeros(len(data), bool)
    runs[2:] = signs[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    for k in range(2):  # a run lies within one text
        runs[np.minimum(offsets[:-1] + k, offsets[1:])[np.diff(offsets) > k]] = False
    # a few characters more below the line, so that one sign does not condemn a short text
    return np.stack((
        ta.per_text(signs, offsets) / (size + 30), ta.per_text(symbols, offsets) / (size + 30), ta.per_text(runs, offsets) / n,
        ta.per_text(capitals, offsets) / (ta.per_text(letters, offsets) + 20),
        ta.per_text(again, bounds) / n, triples,
        1 - np.minimum(distinct(words, bounds) / expected, 1), ta.per_text(alone, bounds) / n,
        ta.per_text(data == ord("!"), offsets) / size,
        1 - distinct(lines, line_bounds) / np.maximum(np.diff(line_bounds), 1)))


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, 2 for bad, 0 for no vote, one row per labeller."""
    low, high = np.array(list(LABELLERS.values())).T[:, :, None]
    return np.where(values <= low, 1, np.where(values >= high, 2, 0))


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for each three neighbouring characters of a text, by their kinds."""
    kinds = KINDS[data].astype(np.uint64)
    codes = np.zeros(len(data), np.uint64)
    codes[:-2] = (kinds[:-2] * np.uint64(32) + kinds[1:-1]) * np.uint64(32) + kinds[2:]
    ends = offsets[1:][offsets[1:] > 0]
    codes[ends - 1] = codes[np.maximum(ends - 2, 0)] = 0
    return _bucket_of_code[codes]


_bucket_of_code = (ta.mix(np.arange(1 << 15, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def estimate_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
    """Probability of a good text for each pattern of votes.

    ``patterns`` has one row per pattern and one column per labeller; ``counts``
    says how many documents show it.  Labellers are taken as independent given
    the truth, and as right more often than not at the start.
    """
    good = ((patterns == 1).sum(1) + 1) / ((patterns > 0).sum(1) + 2)
    good = np.where((patterns == 2).any(1), np.minimum(good, 0.3), good)
    shown = np.stack([patterns == v for v in range(3)])
    for _ in range(rounds):
        weights = np.stack((good, 1 - good)) * counts
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        # per truth, vote and labeller
        rates = (np.einsum("tp,vpl->tvl", weights, shown) + 0.5) / (weights.sum(1)[:, None, None] + 1.5)
        odds = np.log(prior)[:, None] + np.einsum("vpl,tvl->tp", shown, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
    return good


def _pattern(found: np.ndarray) -> np.ndarray:
    return (found * 3 ** np.arange(len(found))[:, None]).sum(0)


def score_quality(docs: DataFrame, model: QualityModel = QualityModel()) -> DataFrame:
    """Per row of ``docs``: doc_id, weak_label, score and kept.

    ``weak_label`` is the labellers' joint probability that the text is good,
    ``score`` that of the linear model, and ``kept`` says whether the score
    reaches the limit.  The votes of all documents are counted; a bounded sample
    of distinct texts, chosen by their hash, trains the linear model.  A score depends
    on its own text alone.  Further columns are not read.  Null and empty texts score 0.  Where all texts have one weak label, the score is that label.
    """
    scratch, columns = Scratch(docs.sparkSession, "quality"), docs.select(F.col("doc_id").cast("bigint"), "text")

    def vote(batches):
        for batch in batches:
            found = [_pattern(votes(measures(data, offsets))) for _, _, data, offsets in ta.text_blocks(batch.column(0))]
            pattern, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(pattern.astype(np.int64)), pa.array(n.astype(np.int64))], ["pattern", "n"])

    texts = columns.where(F.length("text") > 0)
    # at most three votes of each labeller, so a few thousand patterns
    seen = texts.select("text").mapInArrow(vote, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n")).collect()
    if not seen:
        return columns.select("doc_id", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    codes, counts = np.array(sorted(map(tuple, seen))).T
    good = np.zeros(3 ** len(LABELLERS))
    good[codes] = estimate_labellers(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, counts, model.rounds)

    def features(batches):
        for batch in batches:
            rows, labels = [], []
            for _, _, data, offsets in ta.text_blocks(batch.column(0)):
                labels += good[_pattern(votes(measures(data, offsets)))].tolist()
                buckets = hashed_features(data, offsets)
                rows += [np.bincount(buckets[a:b], minlength=BUCKETS) / (b - a) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([ta.list_column(rows, pa.float64()), pa.array(labels, pa.float64())], ["x", "good"])

    hashed = texts.select("text", F.xxhash64("text").alias("h"))
    chosen = hashed.select("h").distinct().orderBy("h").limit(model.train_rows)
    sample = hashed.join(F.broadcast(chosen), "h").dropDuplicates(["h"]).select("text").repartition(8)
    known = scratch.write(sample.mapInArrow(features, "x array<double>, good double"), "sample")
    both = known.select(array_to_vector("x").alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("y")).select("features", "y.*").where("weight > 1e-6")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(both)
    weights, constant = fitted.coefficients.toArray(), float(np.clip(fitted.intercept, -50, 50))

    def score(batches):
        for batch in batches:
            weak, scores = [], []
            for _, _, data, offsets in ta.text_blocks(batch.column(1)):
                size = np.diff(offsets)
                weak.append(np.where(size > 0, good[_pattern(votes(measures(data, offsets)))], 0.0))
                linear = np.zeros(len(size))
                if len(data):  # each text is summed by itself, so that its neighbours don't change the rounding
                    linear[size > 0] = np.add.reduceat(weights[hashed_features(data, offsets)], offsets[:-1][size > 0])
                linear = linear / np.maximum(size, 1) + constant
                scores.append(np.where(size > 0, 1 / (1 + np.exp(-np.clip(linear, -50, 50))), 0.0))
            weak, scores = (np.concatenate(x) if x else np.zeros(0) for x in (weak, scores))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weak), pa.array(scores), pa.array(scores >= model.least_score)],
                                             ["doc_id", "weak_label", "score", "kept"])

    return columns.mapInArrow(score, "doc_id bigint, weak_label double, score double, kept boolean")
