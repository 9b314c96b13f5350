"""The n-gram join against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from marketfold.llm import ngram_join
from marketfold.llm.ngram_join import JaccardJoin, count_overlaps, near_duplicates
from marketfold.llm.tables import Scratch

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, component_id string, lang string"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected(rows, n, percent):
    sets = [(i, shingles(t, n)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, s in sets)


def corpus(seed):
    """Made-up texts: families with few to many edits, copies, a shared passage, odd texts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"W{k}" for k in range(400)]
    passage = [rnd.choice(vocabulary) for _ in range(30)]
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "ONE", "one two", "Two one", "\x1cone\x85 \xa0 two"]
    for _ in range(14):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice((6, 12, 40, 90, 300)))]
        for _ in range(rnd.randint(1, 9)):
            words = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 30))):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts.append(rnd.choice((" ", "\n", "  ")).join(words))
        texts.append(" ".join(base[: len(base) // 2] + passage))
    texts += ["the same words " * 2000] * 3
    ids = rnd.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("words, percent, blocks", [(3, 90, 1024), (5, 80, 3)])
def test_components_equal_those_of_all_pairs(spark, words, percent, blocks):
    rows = corpus(words)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    found = near_duplicates(docs, JaccardJoin(words, percent, block_members=blocks, block_sketches=2 * blocks))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == expected(rows, words, percent)


def test_repeated_rows_and_null_ids(spark):
    rows = [(7, "a b c d e f", None, None)] * 2 + [(3, "A B C D E F", None, None), (None, "a b c d e f", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 3), (7, 2, 3), (7, 2, 3), (None, 2, None)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_overlaps_of_rare_and_common_ngrams():
    rnd = np.random.default_rng(1)
    sets = [np.unique(rnd.integers(0, 300, rnd.integers(1, 200)).astype(np.uint64) << np.uint64(40)) for _ in range(60)]
    truth = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    assert (count_overlaps(sets, None, 64) == np.triu(truth, 1)).all()
    assert (count_overlaps(sets[:20], sets[20:], 1000) == truth[:20, 20:]).all()


def test_texts_that_share_an_id_are_compared_each_by_its_own(spark):
    long = [f"w{k}" for k in range(60)]
    rows = [(5, " ".join(long)), (6, " ".join(long[:-1] + ["x"])), (5, "a short one"), (5, "a short one"), (9, "a short one"), (6, " ".join(long[::-1])),
            (4, " ".join(long[::-1])), (None, " ".join(long))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), JaccardJoin(words=3, percent=90)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 58, 5), (6, 58, 5), (5, 1, 5), (5, 1, 5), (9, 1, 5), (6, 58, 4), (4, 58, 4), (None, 58, None)], key=str)


def test_a_common_passage_brings_no_texts_together(spark):
    """Made-up texts of their own words around one passage, and near copies of one of them."""
    passage = " ".join(f"p{k}" for k in range(40))
    texts = [" ".join(f"t{i}w{k}" for k in range(200)) + " " + passage for i in range(80)]
    near = [texts[0].replace(f"t0w{k} ", "other ") for k in (50, 120)]
    docs = spark.createDataFrame([(t,) for t in texts + near], "text string")
    join = JaccardJoin(5, 80)
    marks = ngram_join._telling_marks(ngram_join._marks(docs, join), Scratch(spark, "marks"))
    assert marks.select("node").distinct().count() <= 2 * (1 + len(near))
    assert marks.groupBy("mark").count().where(f"count >= {1 + len(near)}").count() > 0
