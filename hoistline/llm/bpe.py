"""Byte-level BPE encoding and decoding with a given vocabulary file.

Texts are cut by the added tokens and the byte-level split pattern; each
distinct piece is merged once per worker with a priority queue of merge ranks
over a doubly linked list of symbols. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hoistline.llm.texts import slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_CACHED_PIECES = 200_000
MAX_CACHED_CHARS = 64


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary (the JSON text of
    a tokenizer file)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        self.alphabet = _byte_alphabet()
        back = {c: b for b, c in self.alphabet.items()}
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [vocab[self.alphabet[b]] for b in range(256)]
        self.strings = {i: bytes(back[c] for c in token) for token, i in vocab.items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: t.encode() for t, i in added.items()}
        self.added = added
        self.cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.split = regex.compile(SPLIT)
        self.prefix_space = pre.get("add_prefix_space", False)
        self._cache: dict[str, tuple[str, bytes]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: merge the neighbours of lowest rank, leftmost
        first, until no pair can merge."""
        ids: list[int | None] = [self.byte_ids[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(left: int, right: int) -> None:
            found = self.merges.get((ids[left], ids[right]))
            if found:
                heapq.heappush(queue, (found[0], left, right, ids[left], ids[right], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, a, b, merged = heapq.heappop(queue)
            if ids[left] != a or ids[right] != b or after[left] != right:
                continue  # one of the two has merged since
            ids[left], ids[right] = merged, None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [i for i in ids if i is not None]

    def piece(self, text: str) -> tuple[str, bytes]:
        """Comma-joined ids of a piece and the bytes they decode to."""
        ids = self.merge(text.encode("utf-8"))
        found = ",".join(map(str, ids)), self.decode_bytes(ids)
        if len(text) <= MAX_CACHED_CHARS:
            if len(self._cache) >= MAX_CACHED_PIECES:
                self._cache.clear()
            self._cache[text] = found
        return found

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        at = 0
        for m in self.cut.finditer(text) if self.cut else ():
            yield text[at:m.start()], False
            yield m.group(), True
            at = m.end()
        yield text[at:], False

    def encode_pieces(self, text: str) -> list[tuple[str, bytes]]:
        out: list[tuple[str, bytes]] = []
        get, make = self._cache.get, self.piece
        for part, is_added in self._parts(text):
            if is_added:
                out.append((str(self.added[part]), self.strings[self.added[part]]))
            elif part:
                if self.prefix_space and part[0] != " ":
                    part = " " + part
                out += [get(p) or make(p) for p in self.split.findall(part)]
        return out

    def encode(self, text: str) -> list[int]:
        joined = ",".join(ids for ids, _ in self.encode_pieces(text))
        return [int(i) for i in joined.split(",")] if joined else []

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.strings[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


_CODECS: dict[str, BytePairCodec] = {}


def _codec(broadcast) -> BytePairCodec:
    """One codec, and so one cache of pieces, per worker and vocabulary."""
    spec = broadcast.value
    if spec not in _CODECS:
        _CODECS.clear()
        _CODECS[spec] = BytePairCodec(spec)
    return _CODECS[spec]


def _with_columns(batch: pa.RecordBatch, drop: set[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in drop | new.keys()}
    return pa.RecordBatch.from_pydict(kept | new)


def encode_texts(documents: DataFrame, tokenizer_path: str, keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by ``token_ids`` and ``n_tokens``; other columns stay,
    and columns of these names are replaced. A NULL or empty text has no
    tokens. The vocabulary file has a fixed size and is broadcast."""
    with open(tokenizer_path, encoding="utf-8") as fh:
        shared = documents.sparkSession.sparkContext.broadcast(fh.read())
    drop = set() if keep_text else {"text"}
    new = {"token_ids", "n_tokens"}
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in drop | new]

    def encode(batches):
        codec = _codec(shared)
        for batch in slices(batches):
            ids = [np.fromstring(",".join([i for i, _ in codec.encode_pieces(t or "")]), np.int32, sep=",")
                   for t in batch.column("text").to_pylist()]
            sizes = np.array([len(i) for i in ids], np.int64)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield _with_columns(batch, drop, {
                "token_ids": pa.ListArray.from_arrays(offsets, flat), "n_tokens": pa.array(sizes)})

    return documents.mapInArrow(encode, ", ".join([*fields, "token_ids array<int>", "n_tokens bigint"]))


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``token_ids`` by the ``text`` they stand for; NULL ids give an
    empty text."""
    with open(tokenizer_path, encoding="utf-8") as fh:
        shared = encoded.sparkSession.sparkContext.broadcast(fh.read())
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema
              if f.name not in ("token_ids", "text")]

    def decode(batches):
        codec = _codec(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [codec.decode(ids or []) for ids in part.column("token_ids").to_pylist()]
                yield _with_columns(part, {"token_ids"}, {"text": pa.array(texts, pa.string())})

    return encoded.mapInArrow(decode, ", ".join([*fields, "text string"]))


def round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """For each document its token count and SHA-256 digests of its ids
    (decimal, comma-joined) and of the text decoded from them. Nothing but the
    digests leaves the task."""
    with open(tokenizer_path, encoding="utf-8") as fh:
        shared = documents.sparkSession.sparkContext.broadcast(fh.read())

    def digest(batches):
        codec = _codec(shared)
        for batch in slices(batches):
            counts, ids_hex, text_hex = [], [], []
            for text in batch.column("text"):
                pieces = codec.encode_pieces(text.as_py() or "")
                ids = ",".join([i for i, _ in pieces])
                decoded = b"".join([b for _, b in pieces]).decode("utf-8", errors="replace")
                counts.append(ids.count(",") + 1 if ids else 0)
                ids_hex.append(hashlib.sha256(ids.encode()).hexdigest())
                text_hex.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids_hex, pa.string()),
                "decoded_sha256": pa.array(text_hex, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
