"""Remove passages of three lines or more that earlier documents already hold.

A line that holds several sentences is cut into them, and each counts as a line:
in prose a line is a whole paragraph.  Every three consecutive lines of a
document are one window; a document of fewer lines is one window as a whole.  A
window that the corpus holds more than once stays where it comes first, in order
of doc_id and line, and is removed everywhere else.  Windows overlap, so a
repeated passage of any length is removed whole, as the union of its windows.
Single lines and pairs that recur within longer documents (headings, signatures)
are left alone, and so are parts of sentences at the edges of a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta

LINES = 3
SENTENCE_BYTES = 20


def _windows(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for first, last, data, offsets in ta.text_blocks(batch.column(1)):
                lines, _, bounds = ta.line_hashes(data, offsets, SENTENCE_BYTES)
                counts = np.diff(bounds)
                owner = np.repeat(np.arange(last - first), counts)
                line = np.arange(len(lines)) - bounds[owner]
                begins = [np.flatnonzero((line == 0) & (counts[owner] == n)) for n in range(1, LINES)]
                begins.append(np.flatnonzero(line + LINES <= counts[owner]))
                passages = np.concatenate([ta.ngram_hashes(lines, n)[at] for n, at in enumerate(begins, 1)])
                at = np.concatenate(begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passages.view(np.int64)), pa.array(ids[first:last][owner[at]]),
                     pa.array(texts[first:last][owner[at]]), pa.array(line[at].astype(np.int32))], ["passage", "doc_id", "of", "line"])

    return docs.mapInArrow(run, "passage bigint, doc_id bigint, of bigint, line int")


def _join_kept(pieces: list[bytes], drop: np.ndarray) -> bytes:
    """The pieces that stay; a line break stays too where the end of a line goes and its start does not."""
    kept, broken = [], False
    for piece, gone in zip(pieces, drop):
        if gone:
            broken |= b"\n" in piece
            continue
        if broken and kept and not kept[-1].endswith(b"\n"):
            kept.append(b"\n")
        kept.append(piece)
        broken = False
    return b"".join(kept)


def _without(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the lines that the windows in ``gone`` cover."""
    def run(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            gone = batch.column(1).to_pylist()
            for first, last, data, offsets in ta.text_blocks(batch.column(0)):
                _, starts, bounds = ta.line_hashes(data, offsets, SENTENCE_BYTES)
                for k in range(last - first):
                    begin, end = offsets[k], offsets[k + 1]
                    n, windows = bounds[k + 1] - bounds[k], gone[first + k]
                    counts.append(int(n))
                    if not windows:
                        texts.append(data[begin:end].tobytes())
                        removed.append(0)
                        continue
                    drop = np.zeros(n, bool)
                    for line in windows:
                        drop[line:line + LINES] = True
                    cuts = np.append(starts[bounds[k]:bounds[k + 1]], end)
                    cuts[0] = begin
                    texts.append(_join_kept([data[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], drop))
                    removed.append(int(drop.sum()))
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), text],
                                             [*columns, "n_lines", "n_removed", "text"])

    kept = docs.select("text", "gone", *columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[2:])
    return kept.mapInArrow(run, f"{schema}, n_lines bigint, n_removed bigint, text string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_removed and the text that is left.

    Lines end at a line feed or with a sentence of 20 bytes or more, and are
    compared byte by byte; lines without a word do not count, and go with the
    line before them.  A later copy of a whole document comes back empty.  Null and empty texts have
    no lines and come back empty.  Rows with equal doc_id and text are one document,
    so its copies do not remove each other; other texts with that doc_id are documents
    of their own.  Rows with a null doc_id stay as they are.  Further columns are not
    read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("of"))
    windows = _windows(docs.where("doc_id is not null"))
    place = F.struct("doc_id", "of", "line")
    repeated = (windows.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("passage", "first"))
    later = (windows.join(repeated, "passage").where(place != F.col("first"))
             .groupBy("doc_id", "of").agg(F.collect_set("line").alias("gone")))
    return _without(docs.join(later, ["doc_id", "of"], "left"), ["doc_id"])
