"""Find training documents that contain items of a benchmark.

The benchmark is the index and the corpus is the query.  Each item is an entry
of a BM25 inverted index; every document is read in overlapping passages, and
each passage asks for the items that score at least a given share of what they
would score against themselves.  Items stand in blocks, and for each word the
index keeps the largest score it adds in a block (block-max WAND): a passage
whose words cannot reach the threshold in a block never looks at its items.
What is retrieved is then verified: the document must hold enough of the item's
question and of its answer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta

INDEX_ITEMS = 1024
PASS_INDEXES = 16
BLOCK_ITEMS = 16


@dataclass(frozen=True)
class Decontamination:
    """Retrieval threshold, BM25 constants, words per passage, and least verified overlap."""

    least_score: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    passage_words: int = 128
    gram_words: int = 3
    least_overlap: float = 0.5


def split_answer(text: str) -> tuple[str, str]:
    """Question and answer of an item.

    The answer is what follows the last question mark, or else the last
    sentence; an item of one sentence is all question.
    """
    asked = text.rfind("?") + 1
    if asked and text[asked:].strip():
        return text[:asked], text[asked:]
    ends = [m.end() for m in re.finditer(r"[.!?](?=\s)", text.rstrip())]
    return (text[:ends[-1]], text[ends[-1]:]) if ends else (text, "")


def _words(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [
        ta.word_hashes(data, offsets, gaps=ta.NOT_ALNUM)[0] for _, _, data, offsets in ta.text_blocks(pa.array([text]))])


class ItemIndex:
    """BM25 index of at most ``INDEX_ITEMS`` items, with scores as shares of an item's own.

    An item longer than half a passage is indexed in parts of that length, so
    that each part lies whole in some passage.
    """

    def __init__(self, items: list[tuple[int, str]], how: Decontamination):
        self.how, half = how, how.passage_words // 2
        parts = []
        self.ids, self.grams, self.sizes, self.answers = [], [], [], []
        for item_id, text in items:
            words = _words(text)
            if len(words):
                question, answer = (_words(x) for x in split_answer(text))
                if len(question) < how.gram_words:
                    question = words
                self.sizes.append(min(how.gram_words, len(question)))
                self.grams.append([np.unique(ta.ngram_hashes(w, n)) for w, n in ((question, self.sizes[-1]), (answer, self.answer_words(answer)))])
                self.answers.append(self.answer_words(answer))
                self.ids.append(item_id)
                parts += [(len(self.ids) - 1, words[i:i + half]) for i in range(0, len(words), half)]
        parts.sort(key=lambda p: len(p[1]))
        self.part_item = np.array([p[0] for p in parts], np.int64)
        found = [np.unique(w, return_counts=True) for _, w in parts]
        self.vocabulary, held = np.unique(np.concatenate([w for w, _ in found] or [np.zeros(0, np.uint64)]), return_counts=True)
        idf = np.log(1 + (len(parts) - held + 0.5) / (held + 0.5))
        mean = np.mean([len(w) for _, w in parts]) if parts else 1
        self.terms, self.scores, self.starts = [], [], [0]
        self.block_max = np.zeros((len(self.vocabulary) + 1, -(-len(parts) // BLOCK_ITEMS)), np.float32)
        for k, ((words, tf), (_, whole)) in enumerate(zip(found, parts)):
            terms = np.searchsorted(self.vocabulary, words)
            score = idf[terms] * tf * (how.k1 + 1) / (tf + how.k1 * (1 - how.b + how.b * len(whole) / mean))
            score /= score.sum()
            block = self.block_max[:, k // BLOCK_ITEMS]
            block[terms] = np.maximum(block[terms], score)
            self.terms.append(terms)
            self.scores.append(score)
            self.starts.append(self.starts[-1] + len(terms))
        self.terms = np.concatenate(self.terms) if parts else np.zeros(0, np.int64)
        self.scores = np.concatenate(self.scores) if parts else np.zeros(0)
        self.starts = np.array(self.starts)
        # per block, its words and what each adds to each item; the first row is for other words
        self.blocks, self.row_of = [], np.zeros(len(self.vocabulary) + 1, np.int64)
        for low in range(0, len(parts), BLOCK_ITEMS):
            high = min(low + BLOCK_ITEMS, len(parts))
            span = slice(self.starts[low], self.starts[high])
            words = np.unique(self.terms[span])
            shares = np.zeros((len(words) + 1, high - low))
            item = np.repeat(np.arange(high - low), np.diff(self.starts[low:high + 1]))
            shares[np.searchsorted(words, self.terms[span]) + 1, item] = self.scores[span]
            self.blocks.append((words, shares))
        self.known = np.zeros(1 << 16, bool)
        self.known[self.vocabulary & np.uint64(0xFFFF)] = True

    def lookup(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the index knows, and their terms."""
        at = np.flatnonzero(self.known[words & np.uint64(0xFFFF)])
        terms = np.searchsorted(self.vocabulary, words[at])
        right = self.vocabulary[np.minimum(terms, len(self.vocabulary) - 1)] == words[at]
        return at[right], terms[right]

    def retrieve(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], float]:
        """Best score of each text and item for which a passage reaches the threshold.

        Text ``k`` has the words from ``bounds[k]`` on.  Passages begin every
        half passage, and count each distinct word once.
        """
        half, terms_in_all, best = self.how.passage_words // 2, len(self.vocabulary) + 1, {}
        at, terms = self.lookup(words)
        if not len(at):
            return best
        passages = -(-np.maximum(np.diff(bounds) - half, 1) // half)
        base = np.concatenate(([0], np.cumsum(passages)))
        text = np.searchsorted(bounds, at, side="right") - 1
        own = (at - bounds[text]) // half
        keys = np.concatenate([((base[text] + p) * terms_in_all + terms)[(p >= 0) & (p < passages[text])] for p in (own, own - 1)])
        keys.sort()
        passage, term = np.divmod(keys[np.diff(keys, prepend=-1) > 0], terms_in_all)
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        last = np.append(first[1:], len(passage))
        bound = np.add.reduceat(self.block_max[term], first, axis=0)
        size = last - first
        for block, (known, shares) in enumerate(self.blocks):
            rows = np.flatnonzero(bound[:, block] >= self.how.least_score - 1e-3)
            if not len(rows):
                continue
            self.row_of[known] = np.arange(1, len(known) + 1)
            inside = np.repeat(first[rows], size[rows]) + ta.count_up(size[rows])
            score = np.add.reduceat(shares[self.row_of[term[inside]]], np.cumsum(size[rows]) - size[rows], axis=0)
            self.row_of[known] = 0
            for row, part in zip(*np.nonzero(score >= self.how.least_score)):
                k = int(np.searchsorted(base, passage[first[rows[row]]], side="right")) - 1
                found = k, int(self.part_item[block * BLOCK_ITEMS + part])
                best[found] = max(best.get(found, 0.0), float(score[row, part]))
        return best

    def answer_words(self, answer: np.ndarray) -> int:
        """Words per sequence of an answer; one shorter than the usual sequence is looked for as a whole."""
        return min(self.how.gram_words, max(len(answer), 1))

    def verify(self, item: int, words: np.ndarray) -> tuple[float, float | None]:
        """Shares of the question's and the answer's word sequences that a text holds.

        An answer of one sequence may be a common word: it counts within a passage's
        length of the question only.
        """
        question, answer = self.grams[item]
        asked = ta.ngram_hashes(words, self.sizes[item])
        share = float(np.isin(question, asked).mean())
        if not len(answer):
            return share, None
        given = ta.ngram_hashes(words, self.answers[item])
        if len(answer) == 1:
            where = np.flatnonzero(np.isin(asked, question))
            at = np.flatnonzero(given == answer[0])
            low, high = (np.searchsorted(where, at + side * self.how.passage_words) for side in (-1, 1))
            return share, float((high > low).any())
        return share, float(np.isin(answer, given).mean())


def find_contaminated(docs: DataFrame, items: DataFrame, how: Decontamination = Decontamination()) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: doc_id, item_id, score (the best passage's share of the item's own
    BM25 score), question_overlap and answer_overlap (null if the item has no
    answer of its own).  ``items`` has item_id
    and text.  Null and empty texts, on either side, match nothing.  Repeated
    documents and items each give their rows.  Extra columns are ignored.

    Items are read in runs of bounded number, and the corpus is queried once
    for each run, so a benchmark of any size fits.
    """
    spark = docs.sparkSession
    run_items = INDEX_ITEMS * PASS_INDEXES
    texts = items.where(F.length(F.trim("text")) > 0).select("item_id", F.lower("text").alias("text"))
    runs = max(1, -(-texts.count() // run_items))
    found = None
    for k in range(runs):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(runs)) == k).collect()
        own.sort(key=lambda r: len(r.text))
        indexes = [ItemIndex([tuple(r) for r in own[i:i + INDEX_ITEMS]], how) for i in range(0, len(own), INDEX_ITEMS)]
        part = _query(docs, spark.sparkContext.broadcast(indexes), how)
        found = part if found is None else found.union(part)
    return found


def _query(docs: DataFrame, indexes, how: Decontamination) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0), []
            for first, _, data, offsets in ta.text_blocks(batch.column(1)):
                words, bounds = ta.word_hashes(data, offsets, gaps=ta.NOT_ALNUM)
                for index in indexes.value:
                    if not index.ids:
                        continue
                    for (k, item), score in index.retrieve(words, bounds).items():
                        question, answer = index.verify(item, words[bounds[k]:bounds[k + 1]])
                        if question >= how.least_overlap and (answer is None or answer >= how.least_overlap):
                            rows.append((ids[first + k].as_py(), index.ids[item], score, question, answer))
            kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64(), "question_overlap": pa.float64(), "answer_overlap": pa.float64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())], list(kinds))

    return docs.select(F.col("doc_id").cast("bigint"), F.lower("text")).mapInArrow(
        run, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")
