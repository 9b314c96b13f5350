"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of one shares bytes with a
token of the other, the two are linked; how often two ids are linked in the whole
corpus tells which ids mean the same.

Documents are tokenized once, and their ids written.  Each task then counts its
links by pair of ids.  The distinct pairs get a minimal perfect hash, which gives
every pair a slot of its own without a gap, so counts become dense vectors that are
summed as a tree of tasks.  A second pass over the ids aligns the documents again
and looks their links up in these vectors.

Pairs are dealt to buckets by hash.  A task loads the buckets that it needs from
the shared folder and keeps a bounded number of bytes of them, so neither the
driver nor a task has to hold all pairs of a corpus.
"""

from __future__ import annotations

import os
import re
from collections import OrderedDict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.tables import Scratch, open_folder

FAN = 32  # rows that one task of a tree adds up, by bucket
BLOCK_TOKENS = 1 << 18
PIECE = re.compile(r"\s*\S+|\s+")
KNOWN_PIECES = 200_000  # after so many, a worker forgets them
COUNTS = "part bigint, bucket int, keys binary, counts binary"


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer file (A), a SentencePiece model (B), and how pairs are kept."""

    byte_level: str
    pieces: str
    buckets: int = 16
    held_bytes: int = 256 << 20


class PairSlots:
    """A minimal perfect hash: each of ``n`` distinct keys has a slot from 0 to n - 1.

    Keys that have a bit to themselves set it; the others go on to the next, smaller
    row of bits.  A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        self.starts = np.cumsum(sizes) - sizes

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (ta.mix(keys + np.uint64(0x632BE59BD9B4E019 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PairSlots:
        sizes, rows, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = cls._at(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            rows.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(rows) if rows else np.zeros(0, np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; -1, or another key's slot, for keys that the hash wasn't built from."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
            at = self._at(keys[left], level, size) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        return found


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (ta.mix(keys) >> np.uint64(40)).astype(np.int64) % buckets


class Vocabularies:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, how: TokenizerPair):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(how.byte_level)
        self.a.encode_special_tokens = True
        self.known: dict[str, bytes] = {}  # 32-bit ids end to end, a fraction of the size of lists
        self.b = SentencePieceProcessor(model_file=how.pieces)
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        entries = [""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            entries[i] = token
        self.a_bytes = pa.array([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in entries], pa.large_binary())
        self.a_size = _lengths(self.a_bytes)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.large_binary())
        self.names = id_names(len(self.a_bytes), len(self.b_bytes))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by A and by B; none where the tokens don't spell the text."""
        spaced = [f" {t}" for t in texts]
        a = self._byte_level_ids(spaced)
        b = [np.array(ids, np.int32) for ids in self.b.encode(texts, num_threads=1)]
        wanted = [s.encode() for s in spaced]
        whole = [bool(t) and x and y for t, x, y in zip(texts, _spell(a, self.a_bytes, wanted), _spell(b, self.b_bytes, wanted))]
        none = np.zeros(0, np.int32)
        return [x if w else none for x, w in zip(a, whole)], [x if w else none for x, w in zip(b, whole)]

    def _byte_level_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of A, tokenizing every distinct word with the white space before it once.

        Byte-level tokenizers cut wherever white space follows another character
        before they look for tokens, so a text's ids are those of these pieces in turn.
        """
        cut = [PIECE.findall(t) for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = {piece for pieces in cut for piece in pieces if piece not in self.known}
        # pieces that begin with white space and end without can be tokenized as one text
        joined = [piece for piece in new if piece[0] == " " and not piece[-1].isspace()]
        alone = list(new.difference(joined))
        self.known.update(zip(alone, (np.array(e.ids, np.int32).tobytes() for e in self.a.encode_batch_fast(alone, add_special_tokens=False))))
        if joined:
            (found,) = self.a.encode_batch_fast(["".join(joined)], add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            ends = np.cumsum([len(piece.encode()) for piece in joined])
            cuts = (np.searchsorted(np.cumsum(self.a_size[ids]), ends) + 1).tolist()
            self.known.update(zip(joined, (ids[x:y].tobytes() for x, y in zip([0, *cuts], cuts))))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]


def _spell(ids: list[np.ndarray], table: pa.Array, texts: list[bytes]) -> list[bool]:
    """Whether the tokens of each text are its bytes."""
    spelled = table.take(pa.array(np.concatenate(ids)))
    at = np.frombuffer(spelled.buffers()[1], np.int64)[np.cumsum([0, *map(len, ids)])].tolist()
    data = spelled.buffers()[2].to_pybytes() if len(spelled) else b""
    return [data[x:y] == text for x, y, text in zip(at, at[1:], texts)]


@lru_cache(maxsize=2)
def vocabularies(how: TokenizerPair) -> Vocabularies:
    return Vocabularies(how)


def _lengths(table: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(table.buffers()[1], np.int64)[:len(table) + 1])


def encode_documents(docs: DataFrame, how: TokenizerPair) -> DataFrame:
    """doc_id and the ids of its text by both tokenizers (``a``, ``b``)."""
    def run(batches):
        both = vocabularies(how)
        for batch in batches:
            for row, end, *_ in ta.text_blocks(batch.column(1), 1 << 18):
                texts = batch.column(1).slice(row, end - row).to_pylist()
                a, b = both.encode([t or "" for t in texts])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), ta.list_column(a, pa.int32()),
                                                  ta.list_column(b, pa.int32())], ["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, a array<int>, b array<int>")


@dataclass
class Alignment:
    """Links of a run of documents, and which tokens end where both tokenizers cut."""

    a: np.ndarray
    b: np.ndarray
    keys: np.ndarray
    links: np.ndarray  # bounds of each document's links
    a_last: np.ndarray
    b_last: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> Alignment:
    """Link the tokens of whole documents laid end to end; each spells the same bytes in ``a`` and ``b``."""
    a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    marks = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    ends = np.flatnonzero(marks)
    ends_a, ends_b = marks[ends] & 1 == 1, marks[ends] & 2 == 2
    both = ends_a & ends_b
    # bytes between two neighbouring ends belong to one token of each side
    keys = a[np.cumsum(ends_a) - ends_a].astype(np.uint64) << np.uint64(32) | b[np.cumsum(ends_b) - ends_b].astype(np.uint64)
    group = np.cumsum(both) - both
    document_ends = np.concatenate((np.zeros(1, np.int64), a_ends))[a_bounds]
    return Alignment(a, b, keys, np.searchsorted(ends, document_ends, side="right"), both[ends_a], both[ends_b], group[ends_a], group[ends_b])


def _blocks(batch: pa.RecordBatch):
    """Runs of rows of about ``BLOCK_TOKENS`` tokens: first row, end, ids and bounds of both sides."""
    sides = []
    for column in (batch.column("a"), batch.column("b")):
        offsets = column.offsets.to_numpy().astype(np.int64)
        sides.append((column.values.to_numpy(), offsets))
    (a, a_at), (b, b_at) = sides
    row, n = 0, batch.num_rows
    while row < n:
        end = min(max(row + 1, int(np.searchsorted(a_at, a_at[row] + BLOCK_TOKENS, side="right")) - 1), n)
        yield (row, end, a[a_at[row]:a_at[end]], b[b_at[row]:b_at[end]], a_at[row:end + 1] - a_at[row], b_at[row:end + 1] - b_at[row])
        row = end


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_pairs(ids: DataFrame, how: TokenizerPair) -> DataFrame:
    """Each task's links by pair of ids, a row for each bucket (``COUNTS``)."""
    def run(batches):
        both = vocabularies(how)
        a_size, b_size = _lengths(both.a_bytes), _lengths(both.b_bytes)
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for _, _, a, b, a_bounds, _ in _blocks(batch):
                if len(a):
                    found, n = np.unique(align(a, b, a_bounds, a_size, b_size).keys, return_counts=True)
                    keys.append(found)
                    counts.append(n)
                if sum(map(len, keys[1:])) > max(len(keys[0]), BLOCK_TOKENS):
                    keys, counts = ([x] for x in _merged(keys, counts))
        keys, counts = _merged(keys, counts)
        where = _bucket(keys, how.buckets)
        for bucket in np.unique(where).tolist():
            mine = where == bucket
            yield _count_row(TaskContext.get().partitionId(), bucket, keys[mine], counts[mine])

    return ids.mapInArrow(run, COUNTS)


def _count_row(part: int, bucket: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "bucket": bucket, "keys": keys.tobytes(), "counts": counts.tobytes()}], _COUNTS_ARROW)


_COUNTS_ARROW = pa.schema([("part", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _tree(rows: DataFrame, parts: int, add) -> DataFrame:
    """Reduce ``rows`` (``COUNTS``) to one for each bucket, ``FAN`` parts at a time.

    ``add(bucket, total, keys, counts)`` returns the next total, a pair of keys and
    counts; the first total is None.
    """
    def run(batches):
        at = total = None
        for batch in batches:
            for row in batch.to_pylist():
                if at != (row["part"], row["bucket"]):
                    if at:
                        yield _count_row(*at, *total)
                    at, total = (row["part"], row["bucket"]), None
                total = add(at[1], total, np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64))
        if at:
            yield _count_row(*at, *total)

    while True:
        parts = -(-parts // FAN)
        near = rows.withColumn("part", F.floor(F.col("part") / FAN)).repartition("part", "bucket")
        rows = near.sortWithinPartitions("part", "bucket").mapInArrow(run, COUNTS)
        if parts <= 1:
            return rows


def _hash_pairs(distinct: DataFrame) -> DataFrame:
    """The perfect hash of each bucket: its keys in the order of their slots, and its rows of bits."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.uint64)
                slots = PairSlots.build(keys)
                ordered = np.empty_like(keys)
                ordered[slots(keys)] = keys
                yield pa.RecordBatch.from_pylist([{"bucket": row["bucket"], "keys": ordered.tobytes(), "sizes": slots.sizes.tobytes(),
                                                   "words": slots.words.tobytes()}], schema)

    schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "sizes", "words"))])
    return distinct.mapInArrow(run, "bucket int, keys binary, sizes binary, words binary")


class Buckets:
    """Tables written by bucket, read when needed; at most ``limit`` bytes of them stay in memory."""

    def __init__(self, paths: tuple[str, ...], limit: int):
        self.paths, self.limit, self.held = paths, limit, OrderedDict()

    def __getitem__(self, bucket: int) -> dict:
        if bucket not in self.held:
            from pyarrow import parquet

            found = {}
            for table in self.paths:
                store, path = open_folder(f"{table}/bucket={bucket}", create=False)
                found |= parquet.read_table(path, filesystem=store, partitioning=None).to_pylist()[0]
            slots = PairSlots(np.frombuffer(found["sizes"], np.int64), np.frombuffer(found["words"], np.uint64))
            self.held[bucket] = {"keys": np.frombuffer(found["keys"], np.uint64), "slots": slots,
                                 "counts": np.frombuffer(found.get("counts", b""), np.int64)}
            while len(self.held) > 1 and sum(len(x["keys"]) * 18 for x in self.held.values()) > self.limit:
                self.held.popitem(last=False)
        self.held.move_to_end(bucket)
        return self.held[bucket]

    def slots(self, bucket: int, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys, which must all be in the bucket."""
        held = self[bucket]
        slots = held["slots"](keys)
        if (slots < 0).any() or not np.array_equal(held["keys"][slots], keys):
            raise KeyError("a pair that was not counted; the ids have changed")
        return slots

    def counts(self, keys: np.ndarray, buckets: int) -> np.ndarray:
        """Counts of pairs of any buckets."""
        found, where = np.zeros(len(keys), np.int64), _bucket(keys, buckets)
        for bucket in np.unique(where).tolist():
            mine = where == bucket
            found[mine] = self[bucket]["counts"][self.slots(bucket, keys[mine])]
        return found


@lru_cache(maxsize=2)
def shared_buckets(paths: tuple[str, ...], limit: int) -> Buckets:
    return Buckets(paths, limit)


def _union(bucket: int, total, keys: np.ndarray, counts: np.ndarray):
    return (keys if total is None else np.union1d(total[0], keys)), np.zeros(0, np.int64)


def sum_counts(counts: DataFrame, scratch: Scratch, how: TokenizerPair) -> tuple[str, ...]:
    """Hash the distinct pairs of ``counts`` (``COUNTS``, written) and sum their counts by slot; returns two tables by bucket."""
    parts = (counts.agg(F.max("part")).first()[0] or 0) + 1
    hashes = scratch.write_by(_hash_pairs(_tree(counts, parts, _union)), "pairs", "bucket")

    def add(bucket, total, keys, counts):
        if len(keys):
            held = shared_buckets((hashes,), how.held_bytes)
            dense = np.zeros(len(held[bucket]["keys"]), np.int64)
            dense[held.slots(bucket, keys)] = counts
        else:  # summed by an earlier task
            dense = counts
        return keys[:0], dense if total is None else total[1] + dense

    return hashes, scratch.write_by(_tree(counts, parts, add).select("bucket", "counts"), "counts", "bucket")


def highest_counts(spark: SparkSession, tables: tuple[str, ...], size: int) -> np.ndarray:
    """For each id of B, the highest count of a pair that it is in; as long as the vocabulary."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                best = np.zeros(size, np.int64)
                np.maximum.at(best, np.frombuffer(row["keys"], np.uint64) & np.uint64(0xFFFFFFFF), np.frombuffer(row["counts"], np.int64))
                at = np.flatnonzero(best)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(best[at], pa.int64())], ["b", "best"])

    keys, counts = (spark.read.schema(f"{c} binary, bucket int").parquet(path) for c, path in zip(("keys", "counts"), tables))
    found = np.zeros(size, np.int64)
    for row in keys.join(counts, "bucket").select("keys", "counts").mapInArrow(run, "b bigint, best bigint").groupBy("b").agg(F.max("best").alias("best")).collect():
        found[row.b] = row.best
    return found


def group_texts(found: Alignment, a_bounds: np.ndarray, b_bounds: np.ndarray, names: pa.Array, sizes: tuple[int, int]) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` is that of ``id_names``."""
    n_a, n_b = sizes
    a_first, b_first = (np.concatenate((np.zeros(1, np.int64), np.flatnonzero(x) + 1)) for x in (found.a_last, found.b_last))
    final = np.zeros(len(found.b), np.int64)
    final[b_bounds[1:][np.diff(b_bounds) > 0] - 1] = 1
    order = np.empty(len(found.a) + len(found.b), np.int64)
    order[np.arange(len(found.a)) + b_first[found.a_group]] = found.a + n_a * found.a_last
    order[np.arange(len(found.b)) + a_first[found.b_group + 1]] = 2 * n_a + found.b + n_b * (found.b_last + final)
    text = names.take(pa.array(order))
    at = np.frombuffer(text.buffers()[1], np.int64)[a_bounds + b_bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), text.buffers()[2])


def id_names(n_a: int, n_b: int) -> pa.Array:
    """Decimal ids with what follows them: A within and at the end of a group, B within, at its end, and at the text's."""
    return pa.array([f"{i}{end}" for n, ends in ((n_a, (",", "|")), (n_b, (",", ";", ""))) for end in ends for i in range(n)], pa.large_string())


def align_documents(docs: DataFrame, how: TokenizerPair) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    Both tokenizers read the text after one space.  ``n_a`` and ``n_b`` count its
    tokens; a group ends wherever both cut, and ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``.  Two tokens that share bytes are linked.  A link's count
    is how many links of the corpus join the same two ids: ``count_sum`` adds them
    up, and ``n_best`` counts the links that no other pair with the same id of B
    exceeds.  Null and empty texts, and texts that the tokens don't spell byte for
    byte, have no tokens.  Every row counts for itself, whatever its doc_id; further
    columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-alignment")
    ids = scratch.write(encode_documents(docs, how), "ids", compression="zstd")
    tables = sum_counts(scratch.write(count_pairs(ids, how), "counts"), scratch, how)
    both = vocabularies(how)
    best = highest_counts(spark, tables, len(both.b_bytes))
    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        both, buckets = vocabularies(how), shared_buckets(tables, how.held_bytes)
        a_size, b_size = _lengths(both.a_bytes), _lengths(both.b_bytes)
        for batch in batches:
            for row, end, a, b, a_bounds, b_bounds in _blocks(batch):
                found = align(a, b, a_bounds, a_size, b_size)
                distinct, inverse = np.unique(found.keys, return_inverse=True)
                counts = buckets.counts(distinct, how.buckets)
                top = counts == best[distinct & np.uint64(0xFFFFFFFF)]
                columns = [np.diff(a_bounds), np.diff(b_bounds), ta.per_text(found.a_last, a_bounds), np.diff(found.links),
                           ta.per_text(top[inverse], found.links), ta.per_text(counts[inverse], found.links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), *(pa.array(c, pa.int64()) for c in columns),
                     group_texts(found, a_bounds, b_bounds, both.names, (len(a_size), len(b_size)))], names)

    return ids.mapInArrow(run, schema)
