"""Labeller accuracies from simulated votes, held-out quality, and odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.jobs import document_quality
from marketfold.llm.weak_quality import QualityModel, estimate_labellers, hashed_features, measures, score_quality


def test_labellers_are_weighed_by_agreement():
    rnd = np.random.default_rng(5)
    good = rnd.random(40_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.55])
    agrees = rnd.random((len(good), 4)) < right
    votes = np.where(agrees == good[:, None], 1, 2)
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = estimate_labellers(patterns, counts, 60)[inverse.ravel()]
    assert ((found > 0.5) == good).mean() > 0.95
    assert abs(found.mean() - 0.8) < 0.03


def test_quality_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labelled = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept_good, kept_bad = labelled.groupBy().agg(F.avg(F.expr("if(quality = 1, int(kept), null)")), F.avg(F.expr("if(quality = 0, int(kept), null)"))).first()
    assert kept_good > 0.98 and kept_bad < 0.2


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (2, "Only a few words here, and all is well with them."), (2, "Only a few words here, and all is well with them.")]
    found = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and {r.kept for r in found if r.doc_id != 2} == {False}
    assert score_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_do_not_fill_the_sample(spark):
    # all texts are made up for this test, the garbled ones too
    good = [f"The {a} mill by the {b} has stood for years, and people still like to visit it in spring."
            for a in ("old", "red", "small", "tall", "quiet", "broken") for b in ("river", "lake", "road", "wood", "hill")]
    bad = [f"### $$$ {k} *** BUY BUY BUY ||| &&& !!!! <<<>>> $$$ ### {k} %%% !!!!" for k in range(30)]
    order = spark.createDataFrame([(t,) for t in good + bad], "text string").orderBy(F.xxhash64("text"))
    texts = [r.text for r in order.collect()]
    first = next(k for k, t in enumerate(texts) if t in good)
    rows = list(enumerate(texts[first:] + [texts[first]] * 100))
    found = score_quality(spark.createDataFrame(rows, "doc_id long, text string"), QualityModel(train_rows=50)).collect()
    assert all(r.kept == (rows[r.doc_id][1] in good) for r in found)


def test_measures_and_features_depend_on_their_own_text():
    rnd = random.Random(3)
    texts = ["Hi!", "!!!", "a", "", "mill -", "- mill", "##", "Who? Me. Me. Me.", "line\nline\n", "é..", "  x"]

    def found(some):
        ((_, _, data, offsets),) = ta.text_blocks(pa.array(some))
        buckets = hashed_features(data, offsets)
        return [(m.tolist(), buckets[a:b].tolist()) for m, a, b in zip(measures(data, offsets).T, offsets, offsets[1:])]

    alone = {t: found([t])[0] for t in texts}
    for _ in range(50):
        some = rnd.choices(texts, k=10)
        assert found(some) == [alone[t] for t in some]
