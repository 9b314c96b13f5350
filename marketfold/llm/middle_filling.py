"""Training texts for filling in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last, so that a model that reads from left to right learns to fill gaps.
Marks between the parts tell them apart.

All texts of a block are rearranged at once.  Every part moves by one distance,
so a difference array holds the change of that distance where a part begins, its
running sum is each byte's displacement, and one scatter writes the block.  The
marks in an output show where the parts went, and a gather brings them back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketfold.llm import text_arrays as ta

LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
INSIDE = np.arange(256) & 0xC0 == 0x80  # bytes of a character after its first
PLAIN, PSM, SPM = range(3)
FORMS = np.array(["plain", "psm", "spm"])


@dataclass(frozen=True)
class MiddleFilling:
    """Marks of the parts, seed, and percentages of texts cut and, of those, written suffix first.

    A mark begins with ``<``, ends with ``>`` and has neither inside, so no mark
    can arise where a part and a mark meet.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 1
    cut_percent: int = 90
    suffix_first_percent: int = 20

    def __post_init__(self):
        if len(set(self.marks)) < 3 or not all(re.fullmatch(rb"<[^<>]+>", m) for m in self.marks):
            raise ValueError("marks are three different names in angle brackets")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("bigint").alias(f"h{k}") for k in range(4)]


def _moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes if those from ``starts[k]`` on move by ``shifts[k]``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    steps[0] -= 1
    steps += 1  # the running sum of ones is the byte's own place
    return np.cumsum(steps[:-1], out=steps[:-1])


def _find(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Positions at which ``mark`` stands, texts taken as one."""
    n = len(data) - len(mark) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(data[:n] == mark[0])
    for k, byte in enumerate(mark[1:], 1):
        at = at[data[at + k] == byte]
    return at


def _layout(form: np.ndarray, sizes: list[np.ndarray], marks: tuple[bytes, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where prefix, suffix and middle begin in each output, and the output's length."""
    p, s, m = map(len, marks)
    prefix, suffix, middle = sizes
    cut = form != PLAIN
    starts = [np.where(form == SPM, s + suffix + p, p * cut), np.where(form == SPM, s, p + prefix + s),
              prefix + suffix + p + s + m]
    starts[1:] = [np.where(cut, starts[1], prefix + middle), np.where(cut, starts[2], prefix)]
    return starts, prefix + suffix + middle + (p + s + m) * cut


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, how: MiddleFilling) -> dict[str, np.ndarray]:
    """Cut and write all texts of a block; ``draws`` has four numbers per text."""
    first = ~INSIDE[data]
    unit = first.copy()
    unit[1:] &= ~(LETTER[data[1:]] & LETTER[data[:-1]])
    unit[offsets[:-1][offsets[:-1] < len(data)]] = True
    units = np.append(np.flatnonzero(unit), len(data))
    bounds = np.searchsorted(units, offsets)
    n = np.diff(bounds)
    cuts = np.sort(draws[:2] % (n + 1), axis=0) + bounds[:-1]
    one, two = units[cuts]

    marked = np.zeros(len(n), bool)
    for mark in how.marks:
        at = _find(data, mark)
        text = np.searchsorted(offsets, at, side="right") - 1
        marked[text[at + len(mark) <= offsets[text + 1]]] = True
    form = np.where(draws[3] % 100 < how.suffix_first_percent, SPM, PSM)
    form[(n == 0) | marked | (draws[2] % 100 >= how.cut_percent)] = PLAIN

    sizes = [one - offsets[:-1], offsets[1:] - two, two - one]
    (prefix, suffix, middle), lengths = _layout(form, sizes, how.marks)
    ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
    base = ends[:-1]
    parts = np.stack((offsets[:-1], one, two), axis=1).ravel()
    shifts = np.stack((base + prefix, base + middle, base + suffix), axis=1).ravel() - parts
    output = np.empty(ends[-1], np.uint8)
    output[_moved(parts, shifts, len(data))] = data
    cut = form != PLAIN
    for mark, start in zip(how.marks, (prefix, suffix, middle)):
        for k, byte in enumerate(mark):
            output[(base + start)[cut] - len(mark) + k] = byte
    characters = np.concatenate((np.zeros(1, np.int64), np.cumsum(first)))
    return {"n": n, "form": form, "prefix_chars": characters[one] - characters[offsets[:-1]],
            "middle_chars": characters[two] - characters[one], "output": output, "ends": ends}


def restore_block(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, how: MiddleFilling) -> tuple[np.ndarray, np.ndarray]:
    """The texts that a block of outputs was made from, and their offsets."""
    cut = form != PLAIN
    after = []
    for mark in how.marks:
        at = _find(data, mark)
        text = np.searchsorted(offsets, at, side="right") - 1
        at, text = at[cut[text]], text[cut[text]]
        if not np.array_equal(text, np.flatnonzero(cut)):
            raise ValueError("an output lacks a mark or has one twice")
        start = offsets[:-1].copy()
        start[text] = at + len(mark)
        after.append(start)
    prefix, suffix, middle = after
    p, s, m = map(len, how.marks)
    spm = form == SPM
    prefix_size = np.where(spm, middle - m, suffix - s) - prefix
    suffix_size = np.where(spm, prefix - p, middle - m) - suffix
    lengths = np.diff(offsets) - (p + s + m) * cut
    prefix_size, suffix_size = np.where(cut, prefix_size, lengths), np.where(cut, suffix_size, 0)
    ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
    parts = np.stack((ends[:-1], ends[:-1] + prefix_size, ends[1:] - suffix_size), axis=1).ravel()
    sources = np.stack((prefix, middle, suffix), axis=1).ravel()
    return data[_moved(parts, sources - parts, ends[-1])], ends


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def fill_in_middle(docs: DataFrame, how: MiddleFilling = MiddleFilling()) -> DataFrame:
    """Per document: doc_id, n, form, prefix_chars, middle_chars and output.

    Cuts fall between units: runs of the letters A to Z in either case, and
    single other characters.  ``n`` counts them.  ``form`` is ``psm`` or ``spm``
    after the order of the parts, or ``plain`` for a text left as it is: one that
    is empty or null (its output is empty), that holds a mark, or that the
    percentage leaves out; its ``prefix_chars`` and ``middle_chars`` are null.
    What happens to a document depends on its doc_id and text alone; null ids
    count as one id.  Further columns of ``docs`` are not read.
    """
    def run(batches):
        for batch in batches:
            draws = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for row, end, data, offsets in ta.text_blocks(batch.column(1)):
                found = rearrange(data, offsets, draws[:, row:end], how)
                plain = found["form"] == PLAIN
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(found["n"], pa.int64()), pa.array(FORMS[found["form"]], pa.string()),
                    pa.array(found["prefix_chars"], pa.int64(), mask=plain), pa.array(found["middle_chars"], pa.int64(), mask=plain),
                    _strings(found["output"], found["ends"])], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), "text", *_draws(doc_id, how.seed)).mapInArrow(run, schema)


def restore_texts(outputs: DataFrame, how: MiddleFilling = MiddleFilling()) -> DataFrame:
    """``outputs`` with ``restored``, the text rebuilt from the columns ``output`` and ``form`` alone."""
    def run(batches):
        for batch in batches:
            at = {name: k for k, name in enumerate(batch.schema.names)}
            form = np.searchsorted(FORMS, batch.column(at["form"]).to_numpy(zero_copy_only=False).astype(str))
            for row, end, data, offsets in ta.text_blocks(batch.column(at["output"])):
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(*restore_block(data, offsets, form[row:end], how))],
                                                 [*batch.schema.names, "restored"])

    outputs = outputs.drop("restored")
    return outputs.mapInArrow(run, StructType([*outputs.schema.fields, StructField("restored", StringType())]))
