"""Removal of passages that earlier documents already hold, by words or by
bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoistline.llm.repeats import CHUNK_BYTES, Symbols, find_repeats
from hoistline.llm.texts import _BYTE_VALUES, SPACED, text_bytes, words


def _word_symbols(data: np.ndarray, offsets: np.ndarray):
    _, _, hashes, first = words(data, offsets, SPACED)
    return hashes, first


def _byte_symbols(data: np.ndarray, offsets: np.ndarray):
    return _BYTE_VALUES[data], offsets


def drop_repeated_words(documents: DataFrame, window: int = 13, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts in
    a document with a smaller doc_id. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces."""
    def finish(piece, gone, first) -> pa.Table:
        ids, sizes, removed, kept = [], [], [], []
        if piece is not None:
            data, offsets = text_bytes(piece.column("text"))
            starts, ends, _, _ = words(data, offsets, SPACED)
            text = data.tobytes()
            ids = piece.column("doc_id")
            sizes = np.diff(first)
            for a, b in zip(first[:-1], first[1:], strict=True):
                stay = np.flatnonzero(~gone[a:b]) + a
                removed.append(int(b - a - len(stay)))
                kept.append(" ".join([text[s:e].decode() for s, e in
                                      zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]))
        return pa.table({"doc_id": pa.chunked_array([ids], pa.int64()), "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return find_repeats(documents, Symbols(_word_symbols, window), finish,
                        "doc_id bigint, n_words bigint, n_removed bigint, kept string", chunk_bytes)


def drop_repeated_bytes(documents: DataFrame, length: int = 50, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts in
    a document with a smaller doc_id. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes (binary, since a cut may split a character)."""
    def finish(piece, gone, first) -> pa.Table:
        ids, sizes, removed, spans, kept = [], [], [], [], []
        if piece is not None:
            data, _ = text_bytes(piece.column("text"))
            ids = piece.column("doc_id")
            sizes = np.diff(first)
            for a, b in zip(first[:-1], first[1:], strict=True):
                own = gone[a:b]
                removed.append(int(own.sum()))
                spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                kept.append(data[a:b][~own].tobytes())
        return pa.table({"doc_id": pa.chunked_array([ids], pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    return find_repeats(documents, Symbols(_byte_symbols, length), finish,
                        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", chunk_bytes)
