"""Encoding and decoding with a SentencePiece BPE model.

The texts of a slice lie end to end in one NumPy array of characters. They are
cut wherever no vocabulary entry holds the two neighbouring characters, so no
merge crosses a cut, and each distinct word is merged once. Merging goes in
rounds over all words side by side: the pair of best rank in each word, its
leftmost occurrences merged at once, then the arrays are compacted, until no
word has a pair left.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from hoistline.llm.texts import gather, row_slices, slices, text_bytes

SPACE = 0x2581
SLICE_BYTES = 4_000_000
_NO_PAIR = np.iinfo(np.int32).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each_byte", _each_byte)


@dataclass
class PairMerges:
    """The pairs of symbols that a vocabulary merges."""

    size: int                   # more than any symbol
    keys: np.ndarray            # left symbol * size + right symbol, sorted
    ranks: np.ndarray           # lowest first; pairs may share a rank
    makes: np.ndarray           # the symbol that a pair becomes
    one_by_one: np.ndarray      # ranks whose symbols may start an equal or better merge

    @classmethod
    def of(cls, pairs: dict[tuple[int, int], tuple[int, int]], size: int) -> PairMerges:
        """From pairs of symbols with their rank and what they become."""
        made_at = {made: rank for rank, made in sorted(pairs.values())}
        one_by_one = np.zeros(len(pairs) + 1, bool)
        for parts, (rank, _) in pairs.items():
            for part in parts:
                if made_at.get(part, -1) >= rank:
                    one_by_one[made_at[part]] = True
        table = np.array(sorted((a * size + b, *found) for (a, b), found in pairs.items()), np.int64)
        return cls(size, table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32), one_by_one)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair in the table, and whether it is there."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, known = self._pairs(left, right)
        return np.where(known, self.ranks[at], _NO_PAIR)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word; returns the ids of all words end to
        end and the offsets between words."""
        n_words = len(offsets) - 1
        word = np.repeat(np.arange(n_words), np.diff(offsets))
        ranks = np.full(len(symbols), _NO_PAIR, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            merging = best != _NO_PAIR
            if not merging.all():
                done_words.append(word[~merging])
                done_symbols.append(symbols[~merging])
                symbols, word, ranks, best = symbols[merging], word[merging], ranks[merging], best[merging]
                if not len(symbols):
                    break
            # Of overlapping occurrences, the first, third and so on merge.
            hits = np.flatnonzero(ranks == best)
            nth = np.arange(len(hits))
            first = np.concatenate([[True], np.diff(hits) != 1])
            hits = hits[(nth - np.maximum.accumulate(np.where(first, nth, 0))) % 2 == 0]
            made = self.makes[self._pairs(symbols[hits], symbols[hits + 1])[0]]
            if self.one_by_one[ranks[hits]].any():
                now = self._in_order(symbols, word, ranks, hits, made)
                hits, made = hits[now], made[now]
            symbols[hits] = made
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            ranks[changed] = _NO_PAIR
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        word, symbols = np.concatenate([word, *done_words]), np.concatenate([symbols, *done_symbols])
        order = np.argsort(word, kind="stable")
        return symbols[order], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=n_words))])

    def _in_order(self, symbols, word, ranks, hits, made) -> np.ndarray:
        """Which merges may happen at once: all of a word, or only its first
        one if some merge there starts another that is due before the rest."""
        left, right = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        before = symbols[left]
        touching = np.flatnonzero(np.diff(hits) == 2) + 1
        before[touching] = made[touching - 1]
        due = (word[left] == word[hits]) & (hits > 0) & (self._ranks(before, made) <= ranks[hits])
        due |= (word[right] == word[hits]) & (right == hits + 2) & (self._ranks(made, symbols[right]) <= ranks[hits])
        first = np.concatenate([[True], word[hits][1:] != word[hits][:-1]])
        return first | ~np.isin(word[hits], word[hits][due])


@dataclass
class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback."""

    end_id: int
    unknown_id: int
    char_ids: np.ndarray        # id of each character that is a piece, or -1
    neighbours: np.ndarray      # number of each character that longer pieces hold, or 0
    joined: np.ndarray          # may two such characters be neighbours in a piece?
    merges: PairMerges          # by score; pieces of equal score share a rank
    longest_blank: int          # spaces in the longest piece of spaces
    byte_ids: np.ndarray
    strings: np.ndarray         # UTF-8 bytes of all pieces end to end
    string_offsets: np.ndarray

    @classmethod
    def load(cls, model: bytes) -> PieceCodec:
        """Read a serialized model. Only BPE models with byte fallback, a space
        put before each text and no other normalization are supported."""
        proto = model_format.ModelProto.FromString(model)
        how, spec = proto.normalizer_spec, proto.trainer_spec
        if (spec.model_type != spec.BPE or not spec.byte_fallback or how.precompiled_charsmap
                or not how.add_dummy_prefix or how.remove_extra_whitespaces or not how.escape_whitespaces
                or spec.treat_whitespace_as_suffix or {p.type for p in proto.pieces} - {1, 2, 3, 6}):
            raise ValueError("only BPE models with byte fallback and plain normalization are supported")
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        longer = [i for p, i in ids.items() if len(p) > 1]
        scores = sorted({-proto.pieces[i].score for i in longer})
        rank = dict(zip(longer, np.searchsorted(scores, [-proto.pieces[i].score for i in longer]).tolist()))

        neighbours = np.zeros(0x110000, np.int32)
        inside = sorted({ord(c) for i in longer for c in proto.pieces[i].piece})
        neighbours[inside] = np.arange(1, len(inside) + 1)
        joined = np.zeros((len(inside) + 1, len(inside) + 1), bool)
        pairs = {}
        for made in longer:
            piece = proto.pieces[made].piece
            numbers = neighbours[[ord(c) for c in piece]]
            joined[numbers[:-1], numbers[1:]] = True
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank[made], made

        char_ids = np.full(0x110000, -1, np.int32)
        byte_ids = np.zeros(256, np.int32)
        strings = []
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                value = int(p.piece[3:5], 16)
                byte_ids[value] = i
                strings.append(bytes([value]))
            elif p.type == _NORMAL:
                strings.append(p.piece.replace(chr(SPACE), " ").encode())
                if len(p.piece) == 1:
                    char_ids[ord(p.piece)] = i
            else:
                strings.append(spec.unk_surface.encode() if p.type == _UNKNOWN else b"")
        blank = max(len(p) for p in ids if not p.strip(chr(SPACE)))
        codec = cls(spec.eos_id, spec.unk_id, char_ids, neighbours, joined,
                    PairMerges.of(pairs, len(proto.pieces)), blank, byte_ids, np.frombuffer(b"".join(strings), np.uint8),
                    np.concatenate([[0], np.cumsum([len(s) for s in strings])]))
        if len(codec.merges.merge(char_ids[np.full(blank, SPACE)], np.array([0, blank]))[0]) > 1:
            raise ValueError("runs of spaces do not merge from the left")
        return codec

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, without an end id, and the offsets
        between texts."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        filled = begins[1:] > begins[:-1]
        chars = np.insert(chars, begins[:-1][filled], SPACE)
        begins = begins + np.concatenate([[0], np.cumsum(filled)])
        chars[chars == 0x20] = SPACE

        near = self.neighbours[chars]
        cut = np.ones(len(chars) + 1, bool)
        cut[1:-1] = ~self.joined[near[:-1], near[1:]]
        cut[begins] = True
        # Long runs of spaces merge from the left into pieces of the longest kind.
        blank = np.flatnonzero(chars == SPACE)
        nth = np.arange(len(blank))
        first = np.concatenate([[True], np.diff(blank) != 1]) | cut[blank] & np.isin(blank, begins)
        nth -= np.maximum.accumulate(np.where(first, nth, 0))
        cut[blank[(nth > 0) & (nth % self.longest_blank == 0)]] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts * 4), pa.py_buffer(chars)]).dictionary_encode()
        ids, ends = self._encode_words(words.dictionary)
        at = words.indices.to_numpy()
        flat, word_ends = gather(ids, ends[at], ends[at + 1] - ends[at])
        return flat, word_ends[np.searchsorted(cuts, begins)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1] // 4
        chars = np.frombuffer(data, np.uint32)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        symbols = self.char_ids[chars]
        # Characters outside the vocabulary stand alone; their bytes follow.
        unknown = np.flatnonzero(symbols < 0)
        sizes = np.ones(len(chars), np.int64)
        if len(unknown):
            spelled = [chr(c).encode("utf-8") for c in chars[unknown].tolist()]
            sizes[unknown] = [len(s) for s in spelled]
            starts = np.cumsum(sizes) - sizes
            symbols = np.repeat(symbols, sizes)
            symbols[symbols < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            offsets = np.append(starts, len(symbols))[offsets]
        return self.merges.merge(symbols, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the ids between offsets. Bytes that are no UTF-8 become
        U+FFFD one by one; ids without a text do not part the bytes around them."""
        starts = self.string_offsets[ids]
        data, ends = gather(self.strings, starts, self.string_offsets[ids + 1] - starts)
        ends = ends[offsets]
        spaced = np.flatnonzero(ends[1:] > ends[:-1])
        spaced = ends[:-1][spaced][data[ends[:-1][spaced]] == 0x20]
        data = np.delete(data, spaced)
        ends = ends - np.searchsorted(spaced, ends)
        raw = data.tobytes()
        try:
            raw.decode("utf-8")
            whole = not (data[ends[ends < len(data)]] & 0xC0 == 0x80).any()
        except UnicodeDecodeError:
            whole = False
        if whole:
            return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)])
        return pa.array([raw[a:b].decode("utf-8", "each_byte") for a, b in zip(ends[:-1], ends[1:])],
                        pa.large_string())


_CODECS: dict[bytes, PieceCodec] = {}


def worker_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = PieceCodec.load(model)
    return _CODECS[model]


def _replaced(batch: pa.RecordBatch, drop: str, new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n != drop and n not in new}
    return pa.RecordBatch.from_pydict(kept | new)


def _schema(df: DataFrame, drop: str, new: dict[str, str]) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != drop and f.name not in new]
    return ", ".join(kept + [f"`{n}` {t}" for n, t in new.items()])


def encode_pieces(documents: DataFrame, model_path: str, end: bool = False) -> DataFrame:
    """Replace ``text`` by ``piece_ids``, closed by the model's end id if asked.

    Other columns stay; a column named ``piece_ids`` is replaced. A NULL or
    empty text has no ids but the end id. Repeated rows are encoded alike. The
    model file has a fixed size and is broadcast.
    """
    with open(model_path, "rb") as fh:
        shared = documents.sparkSession.sparkContext.broadcast(fh.read())

    def encode(batches):
        codec = worker_codec(shared.value)
        for batch in slices(batches, limit=SLICE_BYTES):
            ids, offsets = codec.encode(batch.column("text"))
            if end:
                ids = np.insert(ids, offsets[1:], codec.end_id)
                offsets = offsets + np.arange(len(offsets))
            yield _replaced(batch, "text", {"piece_ids": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))})

    return documents.mapInArrow(encode, _schema(documents, "text", {"piece_ids": "array<int>"}))


def decode_pieces(encoded: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Replace ``piece_ids`` by the ``text`` they stand for, or add it.

    Other columns stay; a column named ``text`` is replaced. NULL or no ids
    give an empty text, and a NULL id counts as the unknown piece.
    """
    with open(model_path, "rb") as fh:
        shared = encoded.sparkSession.sparkContext.broadcast(fh.read())
    drop = "" if keep_ids else "piece_ids"

    def decode(batches):
        codec = worker_codec(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("piece_ids")), 0).to_numpy(zero_copy_only=False)
            for at, stop in row_slices(sizes, SLICE_BYTES // 4):
                part = batch.slice(at, stop - at)
                ids = pc.fill_null(part.column("piece_ids").flatten(), codec.unknown_id)
                offsets = np.concatenate([[0], np.cumsum(sizes[at:stop])])
                yield _replaced(part, drop, {"text": codec.decode(ids.to_numpy(), offsets).cast(pa.string())})

    return encoded.mapInArrow(decode, _schema(encoded, drop, {"text": "string"}))
