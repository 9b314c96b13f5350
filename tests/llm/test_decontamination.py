"""Benchmark search against a plain scoring of every passage, and planted items."""

import random

import numpy as np

from marketfold.llm.decontamination import Decontamination, ItemIndex, _words, find_contaminated, split_answer


def texts(seed, n, length):
    rnd = random.Random(seed)
    common, rare = [f"c{k}" for k in range(30)], [f"r{k}" for k in range(4000)]
    return [" ".join(rnd.choice(common if rnd.random() < 0.6 else rare) for _ in range(rnd.randint(*length))) for _ in range(n)]


def test_blocks_skip_nothing_above_the_threshold():
    items, how = list(enumerate(texts(1, 90, (3, 150)))), Decontamination(least_score=0.3)
    index = ItemIndex(items, how)
    queries = [_words(t) for t in ["", *texts(2, 20, (1, 900)), "", " ".join(t for _, t in items[:5])]]
    found = index.retrieve(np.concatenate(queries), np.concatenate(([0], np.cumsum([len(q) for q in queries]))))
    best = {}
    for n, words in enumerate(queries):
        for begin in range(0, max(len(words) - 64, 1), 64):
            held = set(words[begin:begin + 128].tolist())
            for k, item in enumerate(index.part_item):
                span = slice(index.starts[k], index.starts[k + 1])
                score = sum(s for t, s in zip(index.terms[span], index.scores[span]) if int(index.vocabulary[t]) in held)
                best[n, int(item)] = max(best.get((n, int(item)), 0), score)
    best = {k: s for k, s in best.items() if s >= 0.3}
    assert found.keys() == best.keys() and len(best) > 5
    assert np.allclose([found[k] for k in best], list(best.values()))


def test_planted_items(spark):
    items = texts(3, 40, (12, 60)) + ["What is the capital of the moon? It has none at all.", "édité " + texts(4, 1, (400, 400))[0], "", None]
    clean = texts(5, 60, (0, 2000))
    rows = [(i, t, "x") for i, t in enumerate(clean)] + [(None, clean[0], None), (900, None, None)]
    planted = {(100 + i, i) for i in range(42)}
    rows += [(d, f"{clean[i % 60]} {items[i].upper()}, {clean[i % 7]}", "x") for d, i in planted]
    rows.append((500, "What is the capital of the moon? Nobody knows the answer to that.", "x"))
    found = find_contaminated(spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contaminated(docs, items).count() == 0
    assert find_contaminated(docs.limit(0), spark.createDataFrame([(1, "a b c")], items.schema)).count() == 0


def test_answers():
    assert split_answer("Who? Me.") == ("Who?", " Me.")
    assert split_answer("One thing. Another one. ") == ("One thing.", " Another one. ")
    assert split_answer("One sentence only") == ("One sentence only", "")


def test_short_answers_stand_near_the_question(spark):
    items = spark.createDataFrame([(1, "What is the old capital of the river country? Paris"), (2, "Which of the mills stands by the lake? The red")], "item_id long, text string")
    filler = " ".join(f"w{k}" for k in range(400))
    question = "What is the old capital of the river country?"
    rows = [(1, f"{question} Paris."), (2, f"{question} Nobody knows."), (3, f"{question} {filler} Paris"), (4, f"{filler} {question} It is said to be paris"),
            (5, "Which of the mills stands by the lake? The blue one, not a red one"), (6, "Which of the mills stands by the lake? the RED")]
    found = find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (4, 1), (6, 2)}
