"""Words and word shingles of Arrow text columns as numpy arrays, without a Python loop per word.

A word is a run of bytes without ASCII white space (0x20, 0x09-0x0D).  Word hashes are polynomial
in the word's UTF-8 bytes and mixed afterwards, so equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
STEP = np.uint64(0xD6E8FEB86659FD93)
PIECE_BYTES = 2_000_000


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.zeros(1, dtype=np.int64)
    if where is not None and len(column):
        kind = np.int64 if wide else np.int32
        offsets = np.frombuffer(where, dtype=kind)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text, offsets.astype(np.int64)


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or one row where a single text is longer."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1
        b = min(max(b, a + 1), n)
        yield a, b
        a = b


def word_spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``text``, and the n + 1 word offsets of the rows.

    ``offsets`` start at 0 and end at ``len(text)``; a row's end also ends its last word.
    """
    inside = np.zeros(len(text) + 1, dtype=bool)
    inside[:-1] = ~WHITE[text]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(text))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n, kept for the next piece."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word from one running sum over all bytes."""
    up, down = _power_table(len(text) + 1)
    total = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, and their n + 1 row offsets.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    n = len(words)
    counts = np.diff(rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_rows = np.concatenate(([0], np.cumsum(made)))
    first = np.repeat(rows[:-1] - out_rows[:-1], made) + np.arange(out_rows[-1])
    end = np.repeat(rows[1:], made)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    h = np.zeros(len(first), dtype=np.uint64)
    short = bool(n) and bool(((counts > 0) & (counts < size)).any())
    for j in range(size):
        part = padded[first + j]
        if short:
            part = np.where(first + j < end, part, np.uint64(0))
        h = h * STEP + part
    return mixed(h), out_rows


def column_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column piece by piece: first row, end row, hashes, word offsets."""
    text, offsets = text_buffer(column)
    for a, b in pieces(offsets):
        part = text[offsets[a] : offsets[b]]
        starts, ends, rows = word_spans(part, offsets[a : b + 1] - offsets[a])
        yield a, b, word_hashes(part, starts, ends), rows
