"""Exact Jaccard self-join of documents on their word n-grams.

Every document is the set of its distinct word n-grams.  Two documents link
when the share of common n-grams in their union reaches a percentage.  The
n-grams have one global order (that of their 64-bit hashes), and this order is
cut into fragments: a document's n-grams in one fragment are compared apart
from the rest, and the overlaps counted per fragment are summed per pair.

1. Candidates.  Linked documents of similar size differ in at most D n-grams.
   With more than D fragments, at least one fragment is the same in both, so
   only documents that share a whole fragment need counting.  A fragment holds
   several n-grams, and linked documents share more than one: each leaves out
   its most frequent ones as far as the rest suffices, so a passage or line that
   very many documents contain does not bring them together.
2. Families.  Documents connected by equal fragments form a family; families
   are found from one edge per document and fragment, never from all pairs.
3. Sketches.  Documents that share a long passage can form a large family
   without being alike.  A bit per bucket of n-grams, set if the bucket holds an
   odd number, shows how much two sets differ at least; the pairs that it leaves
   split a family into small ones.
4. Overlaps.  N-grams are counted fragment by fragment, and each pair of members
   has its overlaps summed.

In steps 3 and 4 a family is cut into blocks of bounded size, and each pair of
blocks is one unit of work.  It returns no pairs, only enough links to connect
what is linked.

Documents with equal sets are one member throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.components import connected_components
from marketfold.llm.tables import Scratch, small_side

CLASS_RATIO = 1.5
DENSE_FROM = 24


@dataclass(frozen=True)
class JaccardJoin:
    """``words`` per n-gram and least similarity in per cent; block sizes bound a task's memory."""

    words: int = 5
    percent: int = 80
    block_members: int = 1024
    block_sketches: int = 8192
    block_ngrams: int = 1_500_000

    def links(self, overlap, total):
        """Whether ``overlap`` common n-grams suffice for sets of ``total`` n-grams together."""
        return 100 * overlap >= self.percent * (total - overlap)

    def differences(self, total):
        """The most n-grams in which linked sets of ``total`` n-grams together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def own_differences(self, size: int, largest: int) -> int:
        """The most n-grams in which a set of ``size`` differs from a linked one of up to ``largest``."""
        return self.differences(size + min(largest, 100 * size // self.percent))

    def schemes(self, size: int) -> list[tuple[int, int]]:
        """Size classes in which a set can have partners, and the largest set of each."""
        bounds = self.classes(size)
        own = int(np.searchsorted(bounds, size, side="right")) - 1
        guest = 100 * size >= self.percent * bounds[own + 1]
        return [(k, bounds[k + 1] - 1) for k in range(own, own + 1 + guest)]

    def classes(self, largest: int) -> list[int]:
        """Lower bounds of the size classes up to that of ``largest``, and one more class."""
        ratio = max(CLASS_RATIO, 100 / self.percent)
        bounds = [1]
        while len(bounds) < 3 or bounds[-3] <= largest:
            bounds.append(int(np.ceil(bounds[-1] * ratio)) + 1)
        return bounds


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a text of fewer words is one n-gram, no words give none."""
    return np.unique(ta.ngram_hashes(words, min(n, len(words)))) if len(words) else words


def _sets(column: pa.Array, n: int):
    """The n-gram set of each text, in order."""
    for first, last, data, offsets in ta.text_blocks(column):
        words, bounds = ta.word_hashes(data, offsets)
        for k in range(last - first):
            yield ngram_set(words[bounds[k]:bounds[k + 1]], n)


def _identity(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    mixed = ta.mix(grams)
    return tuple(int(x.astype(np.int64)) for x in (mixed.sum(dtype=np.uint64), ta.mix(mixed).sum(dtype=np.uint64)))


def fragment_marks(grams: np.ndarray, differences: int, scheme: int, own_differences: int) -> tuple[np.ndarray, int]:
    """A hash of each fragment of a set, and how many of them it shares at least with each linked set.

    ``differences`` is the most n-grams in which linked sets of the size class
    differ, ``own_differences`` the most for this set.  There are some more
    fragments than needed, so that those without n-grams can usually be left out.
    """
    fragments = differences + 3 + differences // 7
    part = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    first = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
    used, sums = part[first], np.add.reduceat(ta.mix(grams), first)
    least = len(used) - own_differences
    if least < 1:
        least = 1
        empty = np.setdiff1d(np.arange(fragments, dtype=np.uint64), used)
        used, sums = np.concatenate((used, empty)), np.concatenate((sums, np.zeros(len(empty), np.uint64)))
    return ta.mix(sums ^ ta.mix(used * np.uint64(1024) + np.uint64(scheme + 1))), least


def odd_sketch(grams: np.ndarray, largest: int) -> bytes:
    """One bit per bucket, set if it holds an odd number of n-grams; for sets of up to ``largest``.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """
    bits = max(64, 1 << (2 * largest - 1).bit_length())
    return np.packbits(np.bincount((ta.mix(~grams) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def describe(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): size, identity and sketches of its n-gram set.

    The sketches are one for its own size class and one for the next class, if
    the set can have partners there.
    """
    def run(batches):
        for batch in batches:
            found = []
            for grams in _sets(batch.column(1), join.words):
                sketches = [odd_sketch(grams, largest) for _, largest in join.schemes(len(grams))] if len(grams) else []
                found.append((len(grams), *_identity(grams), sketches))
            columns = list(zip(*found)) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.list_(pa.binary()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketches"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketches array<binary>")


def _marks(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Fragment marks of every distinct set: mark, the set within its size class, and how many it shares with each linked set."""
    def run(batches):
        done = set()
        for batch in batches:
            marks, nodes, least, counted = [], [], [], 0
            for grams in _sets(batch.column(0), join.words):
                if not len(grams) or (a := _identity(grams)[0]) in done:
                    continue
                done.add(a)
                for guest, (scheme, largest) in enumerate(join.schemes(len(grams))):
                    if differences := join.differences(2 * largest):
                        found, shared = fragment_marks(grams, differences, scheme, join.own_differences(len(grams), largest))
                        marks.append(found)
                        nodes.append(np.full(len(found), node_of(a, guest), np.int64))
                        least.append(np.full(len(found), shared, np.int32))
                        counted += len(marks[-1])
                if counted > 1 << 18:
                    yield _long_batch(marks, nodes, least)
                    marks, nodes, least, counted = [], [], [], 0
            if marks:
                yield _long_batch(marks, nodes, least)

    return docs.select("text").mapInArrow(run, "mark bigint, node bigint, least int")


def _telling_marks(marks: DataFrame, scratch: Scratch) -> DataFrame:
    """Marks (mark, node) that suffice to bring every two linked sets together.

    A set shares ``least`` marks or more with each linked one.  In one order of all
    marks, from the most frequent, the last mark that two linked sets share is
    therefore never among the first ``least - 1`` of either, and these can go: a
    passage that very many texts contain brings nothing together by itself.
    """
    same = Window.partitionBy("mark")
    shared = (marks.select("*", F.count("*").over(same).alias("n"), F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
              .where("low <> high").drop("low", "high"))
    place = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("n"), "mark"))
    return scratch.write(shared.withColumn("place", place).where("place >= least").select("mark", "node"), "marks")


def node_of(set_a: int, guest: int) -> int:
    """The id of a set as a member of its own size class (0) or of the next one (1)."""
    return (set_a & ~1) | guest


def _long_batch(marks, nodes, least) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(marks).view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(least))], ["mark", "node", "least"])


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray] | None, fragment_ngrams: int = 1 << 20) -> np.ndarray:
    """Common n-grams of each pair of sets, summed over fragments of the global order.

    Without ``right``, of each pair within ``left`` (above the diagonal).
    N-grams that few sets hold are counted pair by pair, the others as a
    product of membership matrices.
    """
    sets = left + (right or [])
    n, total = len(sets), sum(map(len, sets))
    overlap = np.zeros((n, n), np.int32)
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    starts = np.concatenate(([0], np.flatnonzero(grams[1:] != grams[:-1]) + 1, [total]))
    counts = np.diff(starts)
    begin = 0
    while begin < len(counts):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + fragment_ngrams, side="right")) - 1)
        held, first = counts[begin:end], starts[begin:end]
        rare = first[(held > 1) & (held < DENSE_FROM)], held[(held > 1) & (held < DENSE_FROM)]
        flat = np.repeat(rare[0], rare[1]) + ta.count_up(rare[1])
        left_in = np.repeat(rare[1], rare[1]) - ta.count_up(rare[1])
        for step in range(1, DENSE_FROM - 1):
            at = flat[left_in > step]
            if not len(at):
                break
            np.add.at(overlap, (owners[at], owners[at + step]), 1)
        common = np.flatnonzero(held >= DENSE_FROM)
        for some in np.array_split(common, max(1, -(-len(common) // 2048))):
            if len(some):
                member = np.zeros((n, len(some)), np.float32)
                at = np.repeat(first[some], held[some]) + ta.count_up(held[some])
                member[owners[at], np.repeat(np.arange(len(some)), held[some])] = 1
                overlap += np.triu(member @ member.T, 1).astype(np.int32)
        begin = end
    return overlap if right is None else overlap[:len(left), len(left):]


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """Few links with the same connected components as all pairs in ``linked``.

    Every row and every column is visited once, so there are fewer links than
    rows and columns, however many pairs are linked.
    """
    new = (np.ones(len(left), bool), np.ones(len(right), bool))
    u, v = [], []
    for start in np.flatnonzero(linked.any(1)):
        if not new[0][start]:
            continue
        new[0][start] = False
        waiting = [(0, start)]
        while waiting:
            side, i = waiting.pop()
            found = np.flatnonzero((linked[:, i] if side else linked[i]) & new[1 - side])
            new[1 - side][found] = False
            waiting += [(1 - side, j) for j in found]
            u += (left[found] if side else np.full(len(found), left[i])).tolist()
            v += (np.full(len(found), right[i]) if side else right[found]).tolist()
    return u, v


def _possible_links(join: JaccardJoin):
    """Links that the sketches of a pair of blocks do not rule out."""
    def run(table: pa.Table) -> pa.Table:
        side, ids, sizes = (table[c].to_numpy() for c in ("side", "member", "n_shingles"))
        sketches = np.stack([np.frombuffer(x.as_py(), np.uint64) for x in table["sketch"]])
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        within = table["low"][0] == table["high"][0]
        if within:
            b = a
        possible = np.zeros((len(a), len(b)), bool)
        for row, i in enumerate(a):
            differ = np.bitwise_count(sketches[b] ^ sketches[i]).sum(1, dtype=np.int64)
            possible[row] = differ <= join.differences(sizes[b] + sizes[i])
        u, v = spanning_links(np.triu(possible, 1) if within else possible, ids[a], ids[b])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _in_blocks(members: DataFrame, most: int, ngrams: int) -> DataFrame:
    """Add ``block`` and ``blocks`` to the members (member, n_shingles, family) of families of two or more."""
    blocks = F.greatest(F.ceil(F.count("*") / most), F.ceil(F.sum("n_shingles") / ngrams))
    sizes = members.groupBy("family").agg(blocks.cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    return members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))


def _count_links(join: JaccardJoin):
    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids = table["member"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]]
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        left, right = [sets[i] for i in a], [sets[i] for i in b]
        u, v = [], []
        if left and (right or len(left) > 1):
            overlap = count_overlaps(left, right or None)
            other, others = (right, ids[b]) if right else (left, ids[a])
            total = np.add.outer([len(s) for s in left], [len(s) for s in other])
            u, v = spanning_links((overlap > 0) & join.links(overlap.astype(np.int64), total), ids[a], others)
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _with_grams(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add the n-gram sets of (text, member, family, block, blocks), one row for each block pair.

    A text whose set is another one, under the same doc_id, is left out.
    """
    def run(batches):
        for batch in batches:
            ids, family, block, blocks = (batch.column(k).to_numpy() for k in range(1, 5))
            rows, kept = [], 0
            for i, grams in enumerate(_sets(batch.column(0), join.words)):
                if not len(grams) or node_of(_identity(grams)[0], 0) != ids[i]:
                    continue
                for other in range(blocks[i]):
                    low, high = sorted((int(block[i]), other))
                    rows.append((int(family[i]), low, high, int(low != high and block[i] == high), int(ids[i]), grams.tobytes()))
                kept += len(grams) * int(blocks[i])
                if kept > 1 << 21:
                    yield _member_batch(rows)
                    rows, kept = [], 0
            if rows:
                yield _member_batch(rows)

    return members.mapInArrow(run, "family bigint, low int, high int, side int, member bigint, grams binary")


def _member_batch(rows) -> pa.RecordBatch:
    kinds = {"family": pa.int64(), "low": pa.int32(), "high": pa.int32(), "side": pa.int32(), "member": pa.int64(), "grams": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def near_duplicates(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    ``docs`` needs a bigint ``doc_id`` and a string ``text``; other columns are
    ignored.  ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.  A null or empty text, or one without words, has
    no n-grams and no links.  Equal rows give equal rows; rows with one doc_id
    and different texts are compared each by its own text.  A null doc_id takes
    no part in links and has a null component_id.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = scratch.write(describe(docs, join), "sets")
    # a set is known by an id of its own; rep is the document whose text stands for it
    own = F.col("set_a").bitwiseAND(F.lit(-2))
    groups = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
              .agg(F.min("doc_id").alias("rep")).withColumn("member", own))
    groups = scratch.write(groups, "groups")

    by_mark = _telling_marks(_marks(docs.where("doc_id is not null"), join), scratch)
    # marks of one set alone bring nothing together
    shared = by_mark.groupBy("mark").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v <> last").drop("last")
    alike = by_mark.join(shared, "mark").where("node <> v").select(F.col("node").alias("u"), "v").distinct()
    families = scratch.write(connected_components(alike, scratch), "families")
    scratch.drop(by_mark)

    nodes = groups.select("member", "rep", "n_shingles", F.posexplode(F.array("member", F.col("member").bitwiseOR(F.lit(1)))).alias("guest", "vertex"))
    members = nodes.join(families, "vertex").select("member", "rep", "n_shingles", "guest", F.col("component").alias("family"))
    sketches = sets.select(own.alias("member"), F.col("doc_id").alias("rep"), "sketches")
    sketched = (_in_blocks(members, join.block_sketches, 64 * join.block_ngrams).join(sketches, ["member", "rep"])
                .dropDuplicates(["member", "rep", "guest"])
                .withColumn("sketch", F.get("sketches", "guest")).where("sketch is not null")
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        (F.col("block") > F.col("other")).cast("int").alias("side"), "member", "n_shingles", "sketch"))
    possible = sketched.groupBy("family", "low", "high").applyInArrow(_possible_links(join), "u bigint, v bigint")
    alike = connected_components(possible, scratch)
    members = groups.join(alike.withColumnRenamed("vertex", "member"), "member").select("member", "rep", "n_shingles", F.col("component").alias("family"))
    members = _in_blocks(members, join.block_members, join.block_ngrams).select("member", F.col("rep").alias("doc_id"), "family", "block", "blocks")
    members = scratch.write(members, "members")
    work = _with_grams(docs.join(small_side(members, 40), "doc_id").select("text", "member", "family", "block", "blocks"), join)
    links = work.groupBy("family", "low", "high").applyInArrow(_count_links(join), "u bigint, v bigint")
    found = groups.join(connected_components(links, scratch).withColumnRenamed("vertex", "member"), "member")
    found = scratch.write(found.select("member", "rep", "component"), "found")
    least = found.groupBy("component").agg(F.min("rep").alias("component_id"))

    named = groups.join(found.join(least, "component").select("member", "component_id"), "member", "left")
    named = named.select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    return (sets.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
