"""Words and lines of whole batches of texts as NumPy arrays.

Texts arrive in Arrow batches, so their UTF-8 bytes already lie side by side.
The functions here hash every word or line of a batch with array operations on
those bytes; no text is cut or copied, and no Python code runs per word.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Hashes are
64-bit polynomials of the bytes, mixed at the end; they are the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_codes = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
# Between runs of letters and digits: the other ASCII characters.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))

_folded = _codes.copy()
_folded[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(BLOCK_BYTES, 1 << int(n - 1).bit_length())
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields first row, row after the last, the bytes of the run and the offsets
    of its rows in them.  A null counts as an empty text; a text longer than
    ``limit`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> np.ndarray:
    """Byte positions at which words begin; a word never spans two texts.

    ``gaps`` marks the bytes that lie between words.
    """
    inside = ~gaps[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    return np.flatnonzero(starts)


def _hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    powers, inverses = _power_tables(len(values))
    return mix(np.add.reduceat(values * powers[:len(values)], starts) * inverses[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
                gaps: np.ndarray = SPACE, alike: dict[str, str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word.

    The second array has one entry more than there are texts.  ``fold_case``
    treats A-Z as a-z; ``alike`` reads further ASCII characters as others.
    """
    starts = word_starts(data, offsets, gaps)
    return hashes_from(data, starts, fold_case, gaps, alike), np.searchsorted(starts, offsets)


def hashes_from(data: np.ndarray, starts: np.ndarray, fold_case: bool = True, gaps: np.ndarray = SPACE,
                alike: dict[str, str] | None = None) -> np.ndarray:
    """Hash of the bytes from each start to the next, without those in ``gaps``."""
    return _hashes(_byte_codes(fold_case, gaps, alike)[data], starts) if len(starts) else np.zeros(0, np.uint64)


def _byte_codes(fold_case, gaps, alike=None) -> np.ndarray:
    codes = (_folded if fold_case else _codes).copy()
    for seen, meant in (alike or {}).items():
        codes[ord(seen)] = codes[ord(meant)]
    codes[gaps] = 0
    return codes


def stem_hashes(data: np.ndarray, offsets: np.ndarray, lengths: range) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """For each length, the hash of every word's first bytes; 0 where the word is shorter.

    Words are runs of letters and digits, A-Z read as a-z.  Also returns the
    index of each text's first word.
    """
    starts = word_starts(data, offsets, NOT_ALNUM)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return {k: np.zeros(0, np.uint64) for k in lengths}, bounds
    powers, inverses = _power_tables(len(data))
    values = _byte_codes(True, NOT_ALNUM)[data] * powers[:len(data)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    full = np.concatenate((np.zeros(1, np.int64), np.cumsum(values != 0)))
    stems = {}
    for k in lengths:
        ends = np.minimum(starts + k, len(data))
        limit = np.repeat(offsets[1:], np.diff(bounds))
        held = (full[ends] - full[starts] == k) & (ends <= limit)
        stems[k] = np.where(held, mix((sums[ends] - sums[starts]) * inverses[starts] + np.uint64(k)), np.uint64(0))
    return stems, bounds


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between each two neighbouring bounds."""
    sums = np.concatenate((np.zeros(1, np.int64 if marks.dtype == bool else marks.dtype), np.cumsum(marks)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def line_hashes(data: np.ndarray, offsets: np.ndarray, sentence_bytes: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: hash of the exact bytes, start, and first line of each text.

    Lines end at a line feed, which is no part of them.  With ``sentence_bytes``
    they also end at a full stop, exclamation or question mark before a space,
    if it lies at least so many bytes after the one before, or after the line's
    start; initials and abbreviations in a row therefore stay together.
    """
    starts = np.zeros(len(data), bool)
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    feeds = np.flatnonzero(data == 0x0A)
    after = feeds + 1
    starts[after[after < len(data)]] = True
    between = feeds
    if sentence_bytes:
        ends = np.zeros(len(data), bool)
        ends[2:] = SENTENCE_END[data[:-2]] & (data[1:-1] == 0x20)
        # a sign that ends one text says nothing about a space that begins the next
        second = offsets[:-1] + 1
        ends[second[second < len(data)]] = False
        places = np.flatnonzero(starts | ends)
        cuts = places[(np.diff(places, prepend=0) >= sentence_bytes) & ~starts[places]]
        starts[cuts] = True
        between = np.concatenate((feeds, cuts - 1))
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    full = np.logical_or.reduceat(~SPACE[data], starts)
    values = _codes[data]
    values[between] = 0
    hashes, starts = _hashes(values, starts)[full], starts[full]
    return hashes, starts, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, in order; empty if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mix(total)


def count_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list value per array."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
