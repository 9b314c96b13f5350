"""Aligned tokens against plain loops over the same tokenizers."""

import os
import random
import sys
from collections import Counter

import numpy as np
import pytest

from marketfold.llm import token_alignment as ta


@pytest.fixture(scope="module")
def how():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", held_bytes=20_000)


def spans(ids, pieces):
    end, found = 0, []
    for i in ids:
        found.append((i, end, end + len(pieces[i])))
        end += len(pieces[i])
    return found


def expected(rows, how):
    both = ta.Vocabularies(how)
    a_bytes, b_bytes = both.a_bytes.to_pylist(), both.b_bytes.to_pylist()
    links, groups = [], []
    for _, text in rows:
        want = f" {text}".encode()
        a = both.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        if not text or b"".join(a_bytes[i] for i in a) != want or b"".join(b_bytes[i] for i in b) != want:
            a, b = [], []
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups.append((len(a), len(b), [tuple([i for i, s, e in side if low <= s and e <= high] for side in (a, b)) for low, high in zip([0, *cuts], cuts)]))
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    text = lambda found: ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
    return [(doc_id, n_a, n_b, len(found), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), text(found))
            for (doc_id, _), pairs, (n_a, n_b, found) in zip(rows, links, groups)]


def test_equals_plain_loops(spark, how, monkeypatch):
    monkeypatch.setattr(ta, "FAN", 2)
    rnd = random.Random(6)
    words = ["the mill", " river", "é", "Häuser", "\n", "  ", "漢字", "😀", "<|endoftext|>", "<s>", "▁", "12,5", "'s", "naïve", "unbelievable", "\t", "x" * 9]
    texts = [" ".join(rnd.choices(words, [9, 9, 3, 3, 1, 0.3, 1, 1, 0.3, 0.3, 0.1, 2, 2, 2, 2, 1, 1], k=rnd.randint(1, 40))) for _ in range(150)]
    rows = [*enumerate(texts), (None, "the mill"), (None, None), (3, ""), (3, texts[5]), (3, texts[5]), (900, "a river runs " * 300), (901, " starts with a space")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, a string").repartition(6)
    found = [tuple(r) for r in ta.align_documents(docs, how).collect()]
    assert sum(r[1] > 0 for r in found) > 100
    assert sorted(found, key=repr) == sorted(expected(rows, how), key=repr)


def test_no_documents(spark, how):
    assert ta.align_documents(spark.createDataFrame([], "doc_id long, text string"), how).count() == 0


def test_every_pair_has_a_slot():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 63, 1000, 200_000):
        keys = np.unique(rng.integers(0, 2**50, n, dtype=np.uint64))
        assert sorted(ta.PairSlots.build(keys)(keys)) == list(range(len(keys)))


def test_pieces_have_the_ids_of_the_whole_text(how):
    both, rnd = ta.Vocabularies(how), random.Random(9)
    signs = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u200b", "a", "Mill", "'s", "'", "7", "é", "e\u0301", "漢", "😀", "...", "<|endoftext|>", "\x00"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 15))) for _ in range(4000)]
    assert [x.tolist() for x in both._byte_level_ids(texts)] == [both.a.encode(t, add_special_tokens=False).ids for t in texts]


def test_remembered_words_take_little_memory(how):
    both = ta.Vocabularies(how)
    both.encode([" ".join(f"wörd{k}x{k * k}" for k in range(2000))])
    assert len(both.known) == 2000
    assert all(sys.getsizeof(ids) <= 40 + 4 * len(both.a.encode(piece).ids) for piece, ids in both.known.items())
