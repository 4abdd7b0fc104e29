"""Periodic runs of words: stretches in which the same words come round again.

Squares (a stretch of words followed by its copy) are caught as words are
appended. Each completed block of a power-of-two number of words gets a
catcher. Every appended word completes one stretch of each block length, and
the catchers near enough behind it compare their block with that stretch. A
match is the trace of a square; it is extended word by word to both sides and
merged with the run it belongs to. A slice of texts is appended at once, so
NumPy makes the comparisons of one block length for all words side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoistline.llm.texts import SPACED, gather, slices, text_bytes, window_hashes, word_bounds

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_NEW = {"n_words": "bigint", "periodic_runs": "array<struct<start:bigint,length:bigint,period:bigint>>",
        "collapsed": "string"}


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the words so that equal words, and only those, share a number."""
    if not len(starts):
        return np.zeros(0, np.int64)
    bounds = np.stack([starts, ends], 1).ravel().astype(np.int64)
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds), pa.py_buffer(data)])
    words = words_and_gaps.take(pa.array(np.arange(0, len(bounds), 2)))
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _reach(symbols: np.ndarray, at: int, period: int, step: int) -> int:
    """How many symbols from ``at`` on, going up (1) or down (-1), equal the
    ones a period later."""
    n, size, last = 0, 64, len(symbols) - period
    while True:
        low, high = (at + n, min(at + n + size, last)) if step > 0 else (max(at - n - size + 1, 0), at - n + 1)
        if low >= high:
            return n
        same = (symbols[low:high] == symbols[low + period:high + period])[::step]
        if not same.all():
            return n + int(np.argmin(same))
        n, size = n + high - low, size * 2


class SquareCatchers:
    """Catchers over the blocks of a sequence of symbols. Runs are stretches of
    ``min_length`` symbols or more that hold their smallest period at least
    ``min_exponent`` times and can't be extended."""

    def __init__(self, symbols: np.ndarray, min_length: int, min_exponent: int):
        self.symbols, self.min_length, self.min_exponent = symbols, min_length, min_exponent
        self.runs: dict[tuple[int, int], int] = {}

    def block_length(self, period: int) -> int:
        """The longest power-of-two block of which every run of this period
        holds a whole one together with its copy."""
        spare = max(self.min_length - period, (self.min_exponent - 1) * period)
        return 1 << (((spare + 1) // 2).bit_length() - 1)

    def catch(self, longest: int) -> np.ndarray:
        """All runs as rows of start, length and period, by start, then period;
        none can be longer than ``longest``."""
        last = longest // self.min_exponent if longest >= self.min_length else 0
        first = 1
        while first <= last:
            size, after = self.block_length(first), first + 1
            while after <= last and self.block_length(after) == size:
                after += 1
            self._merge(self._matches(size, first, after - 1), size)
            first = after
        found = np.array([(*run, period) for run, period in self.runs.items()], np.int64).reshape(-1, 3)
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _matches(self, size: int, low: int, high: int) -> np.ndarray:
        """Period and block start wherever ``size`` symbols equal a block that
        begins ``low`` to ``high`` symbols before them."""
        stretches = window_hashes(self.symbols.view(np.uint64), size)
        at = np.arange(len(stretches))
        found = [np.zeros((0, 2), np.int64)]
        for back in range(low // size, high // size + 2):
            block = (at // size - back) * size
            period = at - block
            caught = np.flatnonzero((block >= 0) & (period >= low) & (period <= high)
                                    & (stretches[np.maximum(block, 0)] == stretches))
            found.append(np.stack([period[caught], block[caught]], 1))
        matches = np.concatenate(found)
        return matches[np.lexsort((matches[:, 1], matches[:, 0]))]

    def _merge(self, matches: np.ndarray, size: int) -> None:
        """Extend matches, shortest period first, and keep those that are runs."""
        matches = self._unexplained(matches, size)
        while len(matches):
            period = int(matches[0, 0])
            same = int(np.searchsorted(matches[:, 0], period, "right"))
            blocks, matches = matches[:same, 1], matches[same:]
            known, at = len(self.runs), 0
            while at < len(blocks):
                block = int(blocks[at])
                start = block - _reach(self.symbols, block - 1, period, -1)
                end = block + _reach(self.symbols, block, period, 1) + period
                if end - start >= max(self.min_length, self.min_exponent * period):
                    self.runs.setdefault((start, end - start), period)
                at = max(at + 1, int(np.searchsorted(blocks, end - period - size, "right")))
            if len(self.runs) > known and len(matches) and matches[-1, 0] >= 2 * period:
                matches = self._unexplained(matches, size)

    def _unexplained(self, matches: np.ndarray, size: int) -> np.ndarray:
        """Drop matches that lie in a known run at a multiple of its period."""
        runs = np.array([(*run, period) for run, period in self.runs.items()], np.int64).reshape(-1, 3)
        if not len(matches) or not len(runs):
            return matches
        # Long runs overlap by less than a match, so the last one to start is the only candidate.
        runs = runs[runs[:, 1] >= matches[0, 0] + size]
        if not len(runs):
            return matches
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        period, block = matches[:, 0], matches[:, 1]
        at = np.searchsorted(runs[:, 0], block, "right") - 1
        start, length, shortest = runs[np.maximum(at, 0)].T
        return matches[(at < 0) | (block + period + size > start + length) | (period % shortest != 0)]


def collapse_runs(documents: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Find the periodic runs of words of each text and cut them to one period.

    Words are separated by white space and compared exactly. ``periodic_runs``
    lists each run's first word (from 0), length and smallest period in words,
    by start and period: stretches of at least ``min_length`` words and
    ``min_exponent`` periods that no neighbouring word extends. ``collapsed``
    holds the words, joined by single spaces, without those that lie in any run
    after its first period. ``n_words`` counts all words.

    Other columns stay; columns of these names are replaced. A NULL or empty
    text has no words, no runs and an empty ``collapsed``. Repeated rows get
    equal results.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in _NEW]

    def collapse(batches):
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends = word_bounds(SPACED[data], offsets)
            counts = np.diff(np.searchsorted(starts, offsets))
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in _NEW}
                | _collapsed(data, starts, ends, counts, min_length, min_exponent))

    return documents.mapInArrow(collapse, ", ".join(fields + [f"{n} {t}" for n, t in _NEW.items()]))


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray,
               min_length: int, min_exponent: int) -> dict[str, pa.Array]:
    first = np.cumsum(counts) - counts
    # A symbol of its own before each text keeps runs inside texts.
    numbers = np.insert(word_numbers(data, starts, ends), first, -1 - np.arange(len(counts)))
    runs = SquareCatchers(numbers, min_length, min_exponent).catch(int(counts.max(initial=0)))
    text = np.searchsorted(first + np.arange(len(counts)), runs[:, 0], "right") - 1
    at = runs[:, 0] - text - 1

    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, at + runs[:, 2], 1)
    np.add.at(dropped, at + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    # Each kept word with one more byte, which becomes the space after it.
    joined, word_ends = gather(np.append(data, np.uint8(32)), starts[kept], ends[kept] + 1 - starts[kept])
    joined[word_ends[1:] - 1] = 32
    text_ends = word_ends[np.searchsorted(kept, np.append(first, len(starts)))]
    sizes = np.diff(text_ends)
    joined = np.delete(joined, text_ends[1:][sizes > 0] - 1)
    text_ends -= np.concatenate([[0], np.cumsum(sizes > 0)])

    starts_in_text = at - first[text]
    structs = pa.StructArray.from_arrays(
        [pa.array(starts_in_text), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    run_ends = np.searchsorted(text, np.arange(len(counts) + 1))
    return {"n_words": pa.array(counts.astype(np.int64)),
            "periodic_runs": pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), structs),
            "collapsed": pa.Array.from_buffers(pa.large_string(), len(counts), [
                None, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(joined)]).cast(pa.string())}
