"""Repeated passages: symbols (words or bytes) of a document inside a run of
``length`` symbols that also starts in a document with a smaller id.

The search goes by doubling. Runs of half the length get a name first, and one
of them stands for each full run: the one with the smallest name inside it, so
equal runs always choose equal halves. Neighbouring full runs that chose the
same half form a stretch. If an earlier document holds the same stretch, all of
its runs are repeats. Only where documents share a half but not the stretch do
the runs themselves go on to the second level, where the names of two halves at
the growing offset make the name of the full run.

Names are exchanged between chunks of documents: each chunk sends its distinct
names once, to the part of the name space they belong to, and gets back what
the part found. A run in a third of all documents costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoistline.llm.storage import in_chunks, saved
from hoistline.llm.texts import mix, slices, text_bytes, window_hashes

CHUNK_BYTES = 8_000_000
LAST = np.iinfo(np.int64).max
_MESSAGE = "part int, chunk int, names binary, checks binary, owners binary"
_REPLY = "chunk int, repeated binary, open binary"


@dataclass(frozen=True)
class Symbols:
    """``read`` gives the symbols of a slice of texts as 64-bit values, and
    where each text's begin."""
    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size, out = 1, values
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


@dataclass
class Runs:
    """The full runs of a slice of texts: their places, document ids and names;
    and their stretches: where each begins, its half's name and a check of its
    content."""
    places: np.ndarray
    ids: np.ndarray
    names: np.ndarray
    begins: np.ndarray
    halves: np.ndarray
    checks: np.ndarray

    @property
    def stretch_ids(self) -> np.ndarray:
        return self.ids[self.begins]

    @property
    def keys(self) -> np.ndarray:
        return _key(self.halves, self.checks)

    def spread(self, flags: np.ndarray) -> np.ndarray:
        """From one flag for each stretch to one for each run."""
        return np.repeat(flags, np.diff([*self.begins, len(self.places)]))


def _key(halves: np.ndarray, checks: np.ndarray) -> np.ndarray:
    return mix(halves + mix(checks))


def _runs(symbols: Symbols, table: pa.RecordBatch) -> Runs:
    values, first = symbols.read(*text_bytes(table.column("text")))
    half = (symbols.length + 1) // 2
    if len(values) < symbols.length:
        whole, name = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return Runs(whole, whole, name, whole, name, name)
    halves = window_hashes(values, half)
    chosen = _least(halves, symbols.length - half + 1)
    rest = symbols.length - half
    names = mix(halves[:len(halves) - rest] * np.uint64(3) + mix(halves[rest:]))
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(names)]
    places = np.flatnonzero(np.arange(len(names)) + symbols.length <= first[1:][text])
    text, chosen, names = text[places], chosen[places], names[places]
    new = np.ones(len(places), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    # Periodic text can choose equal halves for long. No stretch is longer than
    # a run, so its first and last run cover it, and with its size they name it.
    since = np.arange(len(places)) - np.repeat(begins, np.diff([*begins, len(places)]))
    begins = np.flatnonzero(since % symbols.length == 0)
    last = np.append(begins[1:], len(places))[:len(begins)] - 1
    checks = mix(names[begins] + mix(names[last] + (last - begins).astype(np.uint64)))
    return Runs(places, _ids(table)[text], names, begins, chosen[begins], checks)


def _ids(table) -> np.ndarray:
    """Document ids; NULL ids count as larger than all others."""
    return table.column("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False).astype(np.int64)


def _lowest(values: np.ndarray, owners: np.ndarray):
    """Sort by value: the order, where each distinct value begins in it, and
    the value's smallest owner."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begins = np.flatnonzero(new)
    return order, begins, np.minimum.reduceat(owners[order], begins) if len(begins) else owners


def _fold(names: np.ndarray, checks: np.ndarray, owners: np.ndarray):
    """Each distinct pair of name and check with its smallest owner."""
    order, begins, lowest = _lowest(_key(names, checks), owners)
    return names[order[begins]], checks[order[begins]], lowest


def _together(found: list):
    """What the slices of a chunk, or the chunks, have found, end to end."""
    empty = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return [np.concatenate(x) for x in zip(empty, *found, strict=True)]


def _messages(chunk: int, parts: int, found: list) -> pa.Table:
    """A chunk's distinct names, one row for each part that gets some. Names
    are sent in order of their owners, which compresses the owners."""
    names, checks, owners = _fold(*_together(found))
    part = (names >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((owners, part))
    part = part[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    rows = list(zip([0, *cuts], [*cuts, len(part)], strict=True)) if len(part) else []

    def packed(values: np.ndarray) -> pa.Array:
        return pa.array([values[order[a:b]].tobytes() for a, b in rows], pa.binary())

    return pa.table({"part": pa.array([int(part[a]) for a, _ in rows], pa.int32()),
                     "chunk": pa.array([chunk] * len(rows), pa.int32()),
                     "names": packed(names), "checks": packed(checks), "owners": packed(owners)})


def _answer(table: pa.Table) -> pa.Table:
    """Answer all chunks that sent names to a part. ``repeated`` lists the keys
    that a smaller id elsewhere holds, ``open`` the other keys whose name came
    with several checks."""
    sent = [(np.frombuffer(r["names"], np.uint64), np.frombuffer(r["checks"], np.uint64),
             np.frombuffer(r["owners"], np.int64)) for r in table.select(["names", "checks", "owners"]).to_pylist()]
    names, checks, owners = _together(sent)
    keys = _key(names, checks)
    order, begins, lowest = _lowest(keys, owners)
    sizes = np.diff([*begins, len(keys)])
    # Among the distinct pairs, names that occur more than once.
    distinct = names[order[begins]]
    by_name = np.argsort(distinct)
    same = np.zeros(len(distinct) + 1, bool)
    same[1:-1] = distinct[by_name[1:]] == distinct[by_name[:-1]]
    mixed = np.zeros(len(distinct), bool)
    mixed[by_name] = same[1:] | same[:-1]
    smaller, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    smaller[order] = np.repeat(lowest, sizes) < owners[order]
    several[order] = np.repeat(mixed, sizes)
    several &= ~smaller
    cuts = np.cumsum([len(own) for own, _, _ in sent])[:-1]

    def chosen(flags: np.ndarray) -> list[bytes]:
        return [k[f].tobytes() for k, f in zip(np.split(keys, cuts), np.split(flags, cuts), strict=True)]

    repeated, still_open = chosen(smaller), chosen(several)
    return pa.table({"chunk": table.column("chunk"), "repeated": pa.array(repeated, pa.binary()),
                     "open": pa.array(still_open, pa.binary())})


def _known(replies: pa.Table, column: str, level: int = 1) -> np.ndarray:
    rows = replies.filter(pc.equal(replies.column("level"), level)) if "level" in replies.column_names else replies
    found = [np.frombuffer(x, np.uint64) for x in rows.column(column).to_pylist()]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _owned(found: list) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of all slices with their smallest owners."""
    values, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    order, begins, lowest = _lowest(values, owners)
    return values[order[begins]], lowest


def _held_earlier(keys: np.ndarray, ids: np.ndarray, names: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which keys have a smaller owner in a sorted list."""
    if not len(names):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    return (names[at] == keys) & (owners[at] < ids)


def _pieces(table: pa.Table) -> list[pa.RecordBatch]:
    return list(slices(table.select(["doc_id", "text"]).combine_chunks().to_batches()))


def _plain(names: np.ndarray) -> np.ndarray:
    return np.zeros(len(names), np.uint64)


def find_repeats(documents: DataFrame, symbols: Symbols, finish: Callable, schema: str,
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Call ``finish(slice, flags, first)`` on slices of the documents, where
    ``flags`` marks the repeated symbols, and return its rows.

    ``documents`` needs ``doc_id`` and ``text``. NULL texts are empty. A NULL
    id counts as larger than all others, and rows with equal ids don't repeat
    one another."""
    texts = documents.select("doc_id", "text")
    chunks = in_chunks(texts, chunk_bytes)
    parts = max(1, chunks.rdd.getNumPartitions())
    length = symbols.length

    def stretches(table: pa.Table) -> pa.Table:
        found = []
        for piece in _pieces(table):
            runs = _runs(symbols, piece)
            found.append(_fold(runs.halves, runs.checks, runs.stretch_ids))
        return _messages(table.column("chunk")[0].as_py(), parts, found)

    def full(table: pa.Table, replies: pa.Table) -> pa.Table:
        found, still_open = [], _known(replies, "open")
        for piece in _pieces(table):
            runs = _runs(symbols, piece)
            keep = runs.spread(_among(runs.keys, still_open))
            names = runs.names[keep]
            found.append(_fold(names, _plain(names), runs.ids[keep]))
        return _messages(table.column("chunk")[0].as_py() if table.num_rows else 0, parts, found)

    def mark(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return finish(None, None, None)
        stretch_elsewhere, still_open = _known(replies, "repeated"), _known(replies, "open")
        run_elsewhere = _known(replies, "repeated", 2)
        pieces, kept, inside, inside_runs = _pieces(table), [], [], []
        for piece in pieces:
            runs = _runs(symbols, piece)
            keys, ids = runs.keys, runs.stretch_ids
            keep = runs.spread(_among(keys, still_open))
            names = runs.names[keep]
            inside.append((keys, ids))
            inside_runs.append((names, runs.ids[keep]))
            sizes = np.diff([*runs.begins, len(runs.places)])
            kept.append((runs.places[runs.begins], sizes, keys, ids, runs.places[keep], names, runs.ids[keep]))
        # What documents of this very chunk hold.
        stretches_in, owners_in = _owned(inside)
        runs_in, run_owners_in = _owned(inside_runs)
        out = []
        for piece, (begins, sizes, keys, ids, places, names, run_ids) in zip(pieces, kept, strict=True):
            first = symbols.read(*text_bytes(piece.column("text")))[1]
            gone = _among(keys, stretch_elsewhere) | _held_earlier(keys, ids, stretches_in, owners_in)
            gone_runs = _among(_key(names, _plain(names)), run_elsewhere) | _held_earlier(names, run_ids, runs_in, run_owners_in)
            step = np.zeros(first[-1] + 1, np.int32)
            # Within each list all places differ.
            step[begins[gone]] += 1
            step[(begins + sizes - 1)[gone] + length] -= 1
            step[places[gone_runs]] += 1
            step[places[gone_runs] + length] -= 1
            out.append(finish(piece, np.cumsum(step[:-1]) > 0, first))
        return pa.concat_tables(out)

    sent = chunks.groupBy("chunk").applyInArrow(stretches, _MESSAGE)
    shared = saved(sent.groupBy("part").applyInArrow(_answer, _REPLY), "shared-stretches")
    sent = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(full, _MESSAGE)
    repeated = saved(sent.groupBy("part").applyInArrow(_answer, _REPLY), "repeated-runs")
    replies = shared.withColumn("level", F.lit(1)).union(repeated.withColumn("level", F.lit(2)))
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(mark, schema)
