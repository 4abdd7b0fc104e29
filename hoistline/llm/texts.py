"""Whole texts as NumPy arrays: byte buffers of Arrow columns, word
boundaries, and 64-bit hashes of words and of windows of any length.

Everything works on slices of about a megabyte of text, so memory in a Python
worker is bounded by the slice size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 257, dtype=np.uint64) * 2 + 1
# Sums of powers modulo 2**64 can be equal for different words of about a
# thousand bytes, so words from this length on get a digest instead.
LONG_WORD = 256


def _word_bytes(separator, lower: bool = True) -> np.ndarray:
    """For each byte its value inside words (upper-case ASCII letters lowered
    if asked), or 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[[b for b in range(256) if separator(b)]] = 0
    return table


def _is_space(b: int) -> bool:
    return b == 0x20 or 9 <= b <= 13


# Byte 0 is a word character here. Its value is 256, since 0 marks separators.
SPACED_LOWER = _word_bytes(_is_space).astype(np.uint16)
SPACED_LOWER[0] = 256
SPACED = _word_bytes(_is_space, lower=False).astype(np.uint16)
SPACED[0] = 256
# Letters, digits and everything outside ASCII.
ALPHANUMERIC = _word_bytes(lambda b: b < 128 and not chr(b).isalnum())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets between them.
    A NULL text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``limit``; a larger row gets
    a range of its own."""
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield at, stop
        at = stop


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text; a
    longer text gets a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        for at, stop in row_slices(sizes.to_numpy(zero_copy_only=False), limit):
            yield batch.slice(at, stop - at)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        values = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        values[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(values)
    return have[:n]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` with these starts and sizes end to end, and
    the offsets between them."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


def word_bounds(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: stretches of non-zero ``chars`` inside one text."""
    inside = np.zeros(len(chars) + 1, bool)
    inside[:-1] = chars != 0
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(chars))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
    """Starts, ends and hashes of the words, and for each text the number of
    words before it (one more entry than texts)."""
    chars = table[data]
    starts, ends = word_bounds(chars, offsets)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[chars] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        digest = blake2b(chars[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols, built by doubling."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    out, done, block, size = None, 0, symbols, 1
    while True:
        if length & size:
            if out is None:
                out = block
            else:
                n = len(symbols) - done - size + 1
                out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + block[done:done + n]
            done += size
        if done == length:
            return mix(out)
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(values).view(np.int64)
