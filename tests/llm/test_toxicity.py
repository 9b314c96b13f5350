"""Toxicity scores on held-out labels and on odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.jobs import document_toxicity
from marketfold.llm.toxicity import score_toxicity, text_features


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = document_toxicity(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    scores = scores.cache()
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scores.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.7)").count() == 0
    held = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    caught, toxic, wrong, clean = held.agg(
        F.sum(F.expr("toxic * predicted")), F.sum("toxic"), F.sum(F.expr("(1 - toxic) * predicted")), F.sum(F.expr("1 - toxic"))).first()
    assert caught / toxic > 0.85 and wrong / clean < 0.01


def test_odd_rows(spark):
    # Made-up insults, for the test only.
    rude, kind = "you are a {} idiot and a loser", "the {} weather is mild and dry today"
    rows = [(i, (rude if i % 3 == 0 else kind).format(f"w{i}"), "x") for i in range(300)]
    rows += [(None, None, None), (301, "", "x"), (302, None, "x"), (303, "!?", "x"), (300, "what an 1d!ot you are", "x"), (300, "what an 1d!ot you are", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(250)] + [(None, 1), (260, None), (5, 0)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[270].predicted == 1 and by_id[271].predicted == 0 and by_id[301].predicted == 0
    assert by_id[301].score == by_id[302].score == by_id[None].score


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in score_toxicity(docs, labels).collect()] == [(1, 0.0, 0)]
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_features_depend_on_their_own_text(spark):
    rnd = random.Random(3)
    texts = ["stupid old mill", "you", "", "See you!", "it is you, idiot", "1d10t", "YOU and the long way to the stupid mill " * 3, "é you"]
    known = np.zeros(0, np.uint64)

    def features(some):
        found = [text_features(data, offsets, known, known) for _, _, data, offsets in ta.text_blocks(pa.array(some))]
        return np.concatenate(found, axis=1).T.tolist()

    alone = {t: features([t])[0] for t in texts}
    for _ in range(30):
        some = rnd.choices(texts, k=12)
        assert features(some) == [alone[t] for t in some]
