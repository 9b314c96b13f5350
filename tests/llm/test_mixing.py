"""Targets by the rule as stated, and rounding that meets them."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketfold.llm.mixing import Mixture, mix_sources


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, target, capped = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        share = sum(weight[s] for s in free)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / share for s in order}
        above = {s for s in free if target[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        capped |= above


def check(rows, found, slack):
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for source, text in rows:
        sizes[source] += len((text or "").split())
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    for source, target in expected_targets(sizes).items():
        assert abs(targets[source] - target) <= 1e-6 * target + 1e-6
        assert abs(taken[source] - target) <= slack, source


def test_sources_meet_their_targets(spark):
    rnd = random.Random(3)
    rows = [(s, "w " * min(int(rnd.paretovariate(1.1) * 5), 3000)) for s, n in
            (("a", 900), ("b", 40), ("B", 300), ("é", 500), (None, 60), ("z", 200), ("zz", 2000)) for _ in range(n)]
    docs = spark.createDataFrame([(i, s, t, 1) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, size int")
    found = mix_sources(docs).collect()
    check(rows, found, 15)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)


def test_odd_rows(spark):
    rows = [("a", None), ("a", ""), ("a", "one two"), ("a", "one two"), ("b", " "), (None, "x\x0by")]
    docs = spark.createDataFrame([(None, s, t) for s, t in rows], "doc_id long, source string, text string")
    check(rows, mix_sources(docs).collect(), 2)
    assert mix_sources(docs.limit(0)).count() == 0


def test_chances_hold_on_average(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20, "a").otherwise("b").alias("source"),
                                  F.repeat(F.lit("w "), (F.col("id") % 20 + 1).cast("int")).alias("text"))
    mean = defaultdict(float)
    for seed in range(12):
        for r in mix_sources(docs, Mixture(seed=seed)).collect():
            mean[r.source, r.size > 10] += r.copies / 120
    assert all(abs(mean["a", large] - 10 / 7) < 0.2 for large in (True, False))


def test_rows_without_an_id_of_their_own(spark):
    rows = [(None, "a b c " * 10, "x")] * 3000 + [(7, f"w{k} " * 20, "y") for k in range(2000)] + [(k, "a b c", "z") for k in range(500)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((i, s) for i, _, s in rows)
    for source, size in (("x", 30), ("y", 20), ("z", 3)):
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= size
