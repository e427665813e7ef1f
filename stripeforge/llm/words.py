"""Words of whole texts as NumPy arrays, straight from Arrow's UTF-8 buffers.

A batch of texts becomes one table of words: where each starts and ends in the
buffer, which text it belongs to, and a 64-bit hash of its bytes. Hashes of
windows of words are built from shorter windows by doubling, so a window of any
length costs a few passes over the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 2 << 20

_BYTE_BASE = U64(0x9E3779B97F4A7C15)
_WORD_BASE = U64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=U64)
_powers = np.ones(1, U64)


def byte_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the byte base, grown when a longer word comes."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 2 * len(_powers)), _BYTE_BASE)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits (splitmix64 finalizer)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def byte_set(separators: bytes) -> np.ndarray:
    """Lookup table that is true for bytes inside words."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


#: Words as runs of anything but ASCII white space.
BLANK_SEPARATED = byte_set(b" \t\n\v\f\r")
#: Words as runs of letters and digits; other ASCII characters separate.
LETTERS_DIGITS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of a batch of texts. Text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Row number of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(self.first[-1])


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text in them; nulls count as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = BLANK_SEPARATED) -> Words:
    """Split texts into words and hash each word's bytes."""
    return words_within(data, offsets, inside[data])


def words_within(data: np.ndarray, offsets: np.ndarray, within: np.ndarray) -> Words:
    """Words as the runs of bytes for which ``within`` is true."""
    begins, stops = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    stops[:-1] &= ~within[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = within[heads], within[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    lengths = ends - starts
    if not len(starts):
        return Words(starts, ends, first, np.zeros(0, U64))
    runs = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int32) - np.repeat(runs.astype(np.int32), lengths)
    values = _BYTE_CODES[data[within]] * byte_powers(int(lengths.max()))[place]
    return Words(starts, ends, first, mixed(np.add.reduceat(values, runs)))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive entries, put together from windows of 1, 2, 4, ... entries."""
    total = len(hashes) - length + 1
    if total <= 0:
        return np.zeros(0, U64)
    out, done, block, size = np.zeros(total, U64), 0, hashes, 1
    while True:
        if length & size:
            out += U64(pow(int(_WORD_BASE), done, 2**64)) * block[done:done + total]
            done += size
        if done == length:
            return mixed(out)
        block = block[:-size] + U64(pow(int(_WORD_BASE), size, 2**64)) * block[size:]
        size *= 2


def sliding(values: np.ndarray, width: int, fold) -> np.ndarray:
    """``fold`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    total = len(values) - width + 1
    if total <= 0:
        return values[:0]
    block, size = values, 1
    while size * 2 <= width:
        block = fold(block[:-size], block[size:])
        size *= 2
    return fold(block[:total], block[width - size:width - size + total])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text; a longer text comes alone and whole."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // most
    for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(group)) + 1):
        yield batch.slice(int(rows[0]), len(rows))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Arrow list column with ``counts[i]`` of the values in row ``i``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters start in UTF-8 bytes, and their code points."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    lead = code.copy()
    for low, high, more in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0x100, 3)):
        wide = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[wide] & (0x3F >> more)
        for k in range(1, more + 1):
            value = value << 6 | (data[at[wide] + k] & 0x3F)
        code[wide] = value
    return at, code
