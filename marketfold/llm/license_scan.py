"""Find license notices in documents by patience alignment.

A notice in the wild is reflowed, cut or slightly reworded, so it is aligned word
by word with the known text.  Words that both hold exactly once are anchors; the
longest run of anchors that is in order in both fixes the alignment, and the gaps
between them are aligned the same way, down to gaps without anchors, where equal
words at their edges still count.  The share of the known text that is matched is
its coverage.

Before anything is aligned, a bound is taken: words that a stretch of text lacks
cannot be matched.  Most texts fall to it at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.license_texts import LICENSES, NAMES


def increasing_run(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tails, ends, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        before.append(ends[k - 1] if k else -1)
        if k == len(tails):
            tails.append(value)
            ends.append(i)
        else:
            tails[k], ends[k] = value, i
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions in ``a`` and ``b`` that hold equal words, in order in both."""
    pairs, open_gaps = [], [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, where[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in where]
        fixed = [anchors[k] for k in increasing_run([j for _, j in anchors])]
        if fixed:
            pairs += fixed
            edges = [(a0 - 1, b0 - 1), *fixed, (a1, b1)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


class LicenseIndex:
    """Word hashes of the known texts, and how many of a text's words each known word accounts for."""

    def __init__(self, texts: dict[str, str], required: dict[str, str]):
        self.names = list(texts)
        self.words = _word_lists(list(texts.values()))
        self.required = [x.tolist() for x in _word_lists([required.get(name, "") for name in self.names])]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.share = np.zeros((len(self.words), len(self.vocabulary)))
        for k, words in enumerate(self.words):
            np.add.at(self.share[k], np.searchsorted(self.vocabulary, words), 1 / len(words))
        self.known = np.zeros(1 << 16, bool)
        self.known[self.vocabulary & np.uint64(0xFFFF)] = True

    def _named(self, k: int, matched: list) -> bool:
        """Whether a match holds the words that text ``k`` requires."""
        name = self.required[k]
        return not name or any(matched[i:i + len(name)] == name for i in range(len(matched) - len(name) + 1))

    def find(self, words: np.ndarray, least: float) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first and last word of the best match of each text that is covered enough."""
        at = np.flatnonzero(self.known[words & np.uint64(0xFFFF)])
        terms = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        right = self.vocabulary[terms] == words[at]
        at, terms = at[right], terms[right]
        held = np.zeros(len(self.vocabulary), bool)
        held[terms] = True
        found = []
        for k in np.flatnonzero(self.share @ held >= least - 1e-9):
            known, best = self.words[k].tolist(), (0.0, 0, 0)
            size = len(known)
            for begin in range(0, max(len(words) - size, 1), size):
                inside = slice(*np.searchsorted(at, (begin, begin + 2 * size)))
                if self.share[k][np.unique(terms[inside])].sum() >= max(least - 1e-9, best[0] + 1e-9):
                    near = words[begin:begin + 2 * size].tolist()
                    pairs = align(known, near)
                    if len(pairs) / size > best[0] and self._named(k, near[pairs[0][1]:pairs[-1][1] + 1]):
                        best = (len(pairs) / size, begin + pairs[0][1], begin + pairs[-1][1])
            if best[0] >= least:
                found.append((self.names[k], best[0], int(best[1]), int(best[2])))
        return found


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    lists = []
    for _, _, data, offsets in ta.text_blocks(pa.array(texts)):
        words, bounds = ta.word_hashes(data, offsets, gaps=ta.NOT_ALNUM)
        lists += [words[a:b] for a, b in zip(bounds, bounds[1:])]
    return lists


def scan_licenses(docs: DataFrame, texts: dict[str, str] = LICENSES, least_coverage: float = 0.8,
                  required: dict[str, str] = NAMES) -> DataFrame:
    """One row per document and license text that it holds.

    Columns: doc_id, license, coverage (share of the known text's words that are
    matched in order), first_word and last_word (positions of the match among the
    document's words).  ``required`` gives words that a match of a text must hold
    without others between them: they tell licenses of one family apart.  Words are runs of letters and digits, without regard to
    case.  Null and empty texts hold nothing; repeated rows repeat; further columns are
    not read.
    """
    index = LicenseIndex(texts, required)

    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0), []
            for first, last, data, offsets in ta.text_blocks(batch.column(1)):
                words, bounds = ta.word_hashes(data, offsets, gaps=ta.NOT_ALNUM)
                for k in range(last - first):
                    rows += [(ids[first + k].as_py(), *x) for x in index.find(words[bounds[k]:bounds[k + 1]], least_coverage)]
            kinds = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "first_word": pa.int64(), "last_word": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())], list(kinds))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, license string, coverage double, first_word bigint, last_word bigint")
