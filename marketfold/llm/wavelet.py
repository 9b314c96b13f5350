"""Token ids of a corpus in compressed shards that answer queries themselves.

A shard keeps the token ids of neighbouring documents as a wavelet matrix: one
bit-plane per bit of an id, highest bit first, where each plane is sorted by the
bits before it.  With counts of ones at regular steps, a plane answers how many
ones stand before a position, and from that the matrix gives the token at a
position, the number of occurrences of a token before it, and the place of its
k-th occurrence, all without unpacking the shard.

A table of shards is a Parquet table with one row per shard, compressed with
Zstandard and committed by Spark, so it lies on any file system that Spark
writes to, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta

STEP = 512  # bits between two counts of ones
SHARD_SCHEMA = ("part int, seq int, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, "
                "zeros array<int>, planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """Rank and select over ``size`` tokens."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], ones: list[np.ndarray]):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ones = [], [], []
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            plane = (tokens >> bit) & 1 == 1
            low = tokens[~plane]
            packed = np.packbits(plane)
            steps = np.add.reduceat(plane, np.arange(0, len(plane), STEP), dtype=np.uint32) if len(plane) else np.zeros(0, np.uint32)
            zeros.append(len(low))
            planes.append(packed)
            ones.append(np.concatenate((np.zeros(1, np.uint32), np.cumsum(steps, dtype=np.uint32))))
            tokens = np.concatenate((low, tokens[plane]))
        return cls(len(tokens), zeros, planes, ones)

    def _ones_before(self, level: int, i: int) -> int:
        step, start = i // STEP, i // STEP * STEP // 8
        inside = np.unpackbits(self.planes[level][start:start + STEP // 8], count=i - step * STEP) if i % STEP else ()
        return int(self.ones[level][step]) + int(np.sum(inside))

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level][i // 8] >> (7 - i % 8) & 1
            before = self._ones_before(level, i)
            i = zeros + before if one else i - before
            token = token << 1 | int(one)
        return token

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            one = token >> (len(self.zeros) - 1 - level) & 1
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """Occurrences of ``token`` from position ``low`` up to, but not with, ``high``."""
        first, last = self._range(token, low, self.size if high is None else high)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` of ``token``, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for level in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - level) & 1
            rank = i - self.zeros[level] if one else i
            counts = self.ones[level].astype(np.int64)
            if not one:
                counts = np.minimum(np.arange(len(counts)) * STEP, self.size) - counts
            step = int(np.searchsorted(counts, rank, side="right")) - 1
            bits = np.unpackbits(self.planes[level][step * STEP // 8:(step + 1) * STEP // 8])
            i = step * STEP + int(np.flatnonzero(bits == one)[rank - counts[step]])
        return i

    def positions(self, token: int) -> list[int]:
        """All positions of ``token``."""
        return [self.select(token, k) for k in range(self.count(token))]

    def tokens(self) -> np.ndarray:
        """All tokens, in order."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        found = np.zeros(self.size, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            plane = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(found)
            above[~plane] = found[:self.zeros[level]]
            above[plane] = found[self.zeros[level]:] | kind(1 << (len(self.zeros) - 1 - level))
            found = above
        return found


@dataclass(frozen=True)
class TokenShards:
    """Tokenizer file, id that ends a document, tokens per shard, and words whose ids a task remembers."""

    tokenizer: str
    end_id: int = 2
    shard_tokens: int = 1 << 20
    known_words: int = 3_000_000


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, and where a sign follows a letter or digit inside one.

    Tokenizers that keep letters and signs apart treat both alike as boundaries.
    The apostrophe is left out, since endings such as 's belong together.
    """
    starts = np.zeros(len(data), bool)
    starts[ta.word_starts(data, offsets)] = True
    letter = ~ta.NOT_ALNUM[data] & (data < 0x80)
    # two-byte letters from U+00C0 to U+00FF; among them are two signs
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts[1:] |= _SIGNS[data[1:]] & letter[:-1]
    return np.flatnonzero(starts)


_SIGNS = ta.NOT_ALNUM & ~ta.SPACE & (np.arange(256) > 0x20) & (np.arange(256) != ord("'"))


class WordIds:
    """Token ids by word: each distinct piece of a word goes to the tokenizer once in a worker's life.

    The tokenizer must ignore case, keep letters and signs apart, and leave no
    token for white space; a text's ids are then those of its pieces in turn.
    Pieces are looked up by 64-bit hash in sorted arrays.  Beyond ``limit`` pieces,
    all are forgotten and learned again.
    """

    _made: dict[str, WordIds] = {}

    def __init__(self, path: str, limit: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.bits = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.mark = self._ids("\x01")
        # tokens that end a word, if the vocabulary marks them
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    @classmethod
    def get(cls, path: str, limit: int) -> WordIds:
        if path not in cls._made:
            cls._made[path] = cls(path, limit)
        return cls._made[path]

    def forget(self) -> None:
        self.hashes, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.place = np.zeros(0, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _tokenize(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, from one call for all where their ends can be told apart.

        A word of letters alone is one unit for the tokenizer, and only its last
        token ends a word.  Other words get a mark between them.
        """
        letters = [k for k, w in enumerate(words) if w.isalpha()]
        if len(letters) > 1:
            ids = self._ids(" ".join(words[k] for k in letters))
            cuts = (np.flatnonzero(self.last[ids]) + 1).tolist()
            if len(cuts) == len(letters) and cuts[-1] == len(ids):
                found = dict(zip(letters, (ids[a:b] for a, b in zip([0, *cuts], cuts))))
                rest = iter(self._tokenize_marked([w for k, w in enumerate(words) if k not in found]))
                return [found[k] if k in found else next(rest) for k in range(len(words))]
        return self._tokenize_marked(words)

    def _tokenize_marked(self, words: list[str]) -> list[np.ndarray]:
        text = " \x01 ".join(words)
        if words and len(self.mark) == 1 and text.count("\x01") == len(words) - 1:
            ids = self._ids(text)
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) == len(words) - 1:
                return [ids[a + 1:b] for a, b in zip([-1, *cuts.tolist()], [*cuts.tolist(), len(ids)])]
        return [self._ids(w) for w in words]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = self._tokenize([w.decode() for w in words])
        sizes = [len(x) for x in found]
        at = np.searchsorted(self.hashes, hashes)
        self.place = np.insert(self.place, at, len(self.starts) - 1 + np.arange(len(hashes)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, *found))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block one after another, and where each text begins and ends in them."""
        text = data.tobytes()
        # Names of special tokens stay whole and are told apart by case.  A combining mark after a capital
        # may have no composed form that it has after the small letter.
        fold = b"<|" not in text and not ((b"\xcc" in text or b"\xcd" in text) and re.search(rb"[A-Z][\xcc\xcd]", text))
        starts = (piece_starts if fold else ta.word_starts)(data, offsets)
        words, bounds = ta.hashes_from(data, starts, fold_case=fold), np.searchsorted(starts, offsets)
        if not len(words):
            return np.zeros(0, np.uint32), bounds
        if len(self.hashes) > self.limit:
            self.forget()
        distinct, first, inverse = np.unique(words, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] != distinct
        if new.any():
            ends = starts + np.add.reduceat(~ta.SPACE[data], starts, dtype=np.int64)
            self._learn(distinct[new], [text[a:b].lower() if fold else text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = self.place[np.searchsorted(self.hashes, distinct)]
        begin, size = self.starts[place][inverse], np.diff(self.starts)[place][inverse]
        sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(size)))
        return self.ids[np.repeat(begin - sums[:-1], size) + np.arange(sums[-1])], sums[bounds]


def encode_documents(docs: DataFrame, how: TokenShards) -> DataFrame:
    """Rows of ``SHARD_SCHEMA``: all texts in ascending order of doc_id, cut into shards between documents.

    Null ids come first.  Null and empty texts have the end id alone.  A text
    longer than a shard is a shard of its own.
    """
    def run(batches):
        encoder, part, seq = WordIds.get(how.tokenizer, how.known_words), TaskContext.get().partitionId(), 0
        ids, texts, held = [], [], 0
        end = np.array([how.end_id], np.uint32)

        def shard():
            matrix = WaveletMatrix.build(np.concatenate(texts), max(encoder.bits, how.end_id.bit_length()))
            return pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "n_tokens": matrix.size, "doc_ids": ids, "ends": np.cumsum([len(t) for t in texts]).tolist(),
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones]}], schema)

        for batch in batches:
            names, row = batch.column(0).to_pylist(), 0
            for _, _, data, offsets in ta.text_blocks(batch.column(1)):
                found, cuts = encoder.encode(data, offsets)
                for a, b in zip(cuts[:-1], cuts[1:]):
                    tokens = np.concatenate((found[a:b], end))
                    if texts and held + len(tokens) > how.shard_tokens:
                        yield shard()
                        ids, texts, held, seq = [], [], 0, seq + 1
                    ids.append(names[row])
                    texts.append(tokens)
                    held, row = held + len(tokens), row + 1
        if texts:
            yield shard()

    many = lambda kind: pa.list_(kind)
    schema = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", many(pa.int64())),
                        ("ends", many(pa.int64())), ("zeros", many(pa.int32())), ("planes", many(pa.binary())), ("ones", many(pa.binary()))])
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, SHARD_SCHEMA)


def write_shards(docs: DataFrame, path: str, how: TokenShards) -> None:
    """Write the token shards of ``docs`` (doc_id, text) as the table ``path``."""
    encode_documents(docs, how).write.option("compression", "zstd").parquet(path)


def matrix_of(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard table."""
    return WaveletMatrix(row["n_tokens"], row["zeros"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(o, np.uint32) for o in row["ones"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a shard table: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that of
    its ids, end id included, as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens, ends = matrix_of(row).tokens().astype("<u4"), row["ends"]
                starts = [0, *ends[:-1]]
                sums = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()), pa.array(np.subtract(ends, starts), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "seq", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    documents = shards.mapInArrow(run, "part int, seq int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = lambda window: F.coalesce(F.sum("n_tokens").over(window), F.lit(0))
    # one row per written partition, then the shards inside each
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", earlier(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("part_start"))
    starts = (shards.select("part", "seq", "n_tokens")
              .withColumn("shard_start", earlier(Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
              .join(parts, "part").select("part", "seq", (F.col("part_start") + F.col("shard_start")).alias("shard_start")))
    return documents.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
