"""Alignment of two tokenizers over the same texts.

For a slice of texts, the tokens of both sides are laid out by their byte
offsets. An as-of merge keyed by the text finds, for the start of each token,
the other side's token that covers it. The matches of both directions together
are the overlaps of the tokens, and where both sides start a token at the same
byte, one group ends and the next begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoistline.llm.bpe import BytePairCodec
from hoistline.llm.pieces import PairMerges, PieceCodec, worker_codec
from hoistline.llm.storage import saved
from hoistline.llm.texts import gather, slices, text_bytes

PART_BYTES = 2_000_000
_SIDE = 1 << 32
_ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint, groups string, "
            "link_ids array<bigint>, link_times array<bigint>, part bigint")


class ByteTokens:
    """Byte-level BPE ids of whole slices of texts. Each distinct piece is
    merged once per slice, all of them side by side."""

    def __init__(self, tokenizer_json: str):
        codec = BytePairCodec(tokenizer_json)
        self.split = codec.split
        self.byte_ids = np.array(codec.byte_ids, np.int32)
        size = max(codec.strings) + 1
        self.merges = PairMerges.of(codec.merges, size)
        strings = [codec.strings.get(i, b"") for i in range(size)]
        self.strings = np.frombuffer(b"".join(strings), np.uint8)
        self.string_offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the offsets between texts. The
        strings of special tokens are plain text."""
        pieces, counts = [], [0]
        for text in texts:
            pieces += self.split.findall(text)
            counts.append(len(pieces))
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        data, offsets = text_bytes(coded.dictionary)
        ids, ends = self.merges.merge(self.byte_ids[data], offsets)
        at = coded.indices.to_numpy()
        ids, ends = gather(ids, ends[at], ends[at + 1] - ends[at])
        return ids, ends[counts]


_BYTE_TOKENS: dict[str, ByteTokens] = {}


def _byte_tokens(tokenizer_json: str) -> ByteTokens:
    if tokenizer_json not in _BYTE_TOKENS:
        _BYTE_TOKENS.clear()
        _BYTE_TOKENS[tokenizer_json] = ByteTokens(tokenizer_json)
    return _BYTE_TOKENS[tokenizer_json]


def _spans(codec: ByteTokens | PieceCodec, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray,
           ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte length of each token, and for each text whether its tokens spell it."""
    starts = codec.string_offsets[ids]
    sizes = codec.string_offsets[ids + 1] - starts
    spelled, token_ends = gather(codec.strings, starts, sizes)
    spelled_ends = token_ends[offsets]
    if np.array_equal(spelled_ends, ends) and np.array_equal(spelled, data):
        return sizes, np.ones(len(ends) - 1, bool)
    return sizes, np.array([np.array_equal(spelled[a:b], data[c:d]) for a, b, c, d in zip(
        spelled_ends[:-1], spelled_ends[1:], ends[:-1], ends[1:])], bool)


def _side(ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keep: np.ndarray) -> pd.DataFrame:
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = keep[text]
    sizes = sizes[kept]
    return pd.DataFrame({"text": text[kept], "start": np.cumsum(sizes) - sizes, "id": ids[kept].astype(np.int64)})


def align(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Overlapping tokens (row numbers ``a`` and ``b``) and the group of each
    token on both sides. Rows hold ``text`` and ``start`` in ascending order;
    both sides cover the same bytes of each text."""
    a, b = a[["text", "start"]].assign(a=np.arange(len(a))), b[["text", "start"]].assign(b=np.arange(len(b)))
    over_a = pd.merge_asof(a, b.assign(other=b["start"]), on="start", by="text")
    over_b = pd.merge_asof(b, a.assign(other=a["start"]), on="start", by="text")
    opens_a, opens_b = (over_a["other"] == over_a["start"]), (over_b["other"] == over_b["start"])
    # Tokens that start together are found from both sides; keep one of the two.
    overlaps = pd.concat([over_a[["text", "a", "b"]], over_b.loc[~opens_b, ["text", "a", "b"]]])
    return overlaps, opens_a.to_numpy().cumsum() - 1, opens_b.to_numpy().cumsum() - 1


def _decimal_groups(a_ids, b_ids, a_group, b_group, text_ends) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2`` for all texts end to end: the decimal ids of each
    group, A before B. Returns the bytes and the offsets between texts."""
    n_groups = (a_group[-1] + 1) if len(a_group) else 0
    a_count, b_count = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    a_at = np.arange(len(a_ids)) + (np.cumsum(b_count) - b_count)[a_group]
    b_at = np.arange(len(b_ids)) + np.cumsum(a_count)[b_group]
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[a_at], ids[b_at] = a_ids, b_ids
    after = np.full(len(ids), ord(","), np.uint8)
    group_ends = np.cumsum(a_count + b_count)
    after[group_ends - b_count - 1] = ord("|")
    after[group_ends - 1] = ord(";")

    names = [f"{i}," for i in range(int(ids.max(initial=0)) + 1)]
    name_ends = np.concatenate([[0], np.cumsum([len(n) for n in names])])
    out, ends = gather(np.frombuffer("".join(names).encode(), np.uint8), name_ends[ids],
                       name_ends[ids + 1] - name_ends[ids])
    out[ends[1:] - 1] = after
    last = ends[text_ends]
    filled = last[1:] > last[:-1]
    return np.delete(out, last[1:][filled] - 1), last - np.concatenate([[0], np.cumsum(filled)])


def _links(a_ids, b_ids, a_group, b_group, group_text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair and number of occurrences of all pairs of tokens that
    share a group. Repeated ids of a group are counted before they are paired."""
    a_key, a_times = np.unique(a_group * _SIDE + a_ids, return_counts=True)
    b_key, b_times = np.unique(b_group * _SIDE + b_ids, return_counts=True)
    group = a_key // _SIDE
    partners = np.bincount(b_key // _SIDE, minlength=len(group_text))
    left = np.repeat(np.arange(len(a_key)), partners[group])
    right, _ = gather(np.arange(len(b_key)), (np.cumsum(partners) - partners)[group], partners[group])
    text, pair = group_text[group[left]], a_key[left] % _SIDE * _SIDE + b_key[right] % _SIDE
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], (a_times[left] * b_times[right])[order]
    first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])[:len(pair)])
    return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def align_texts(documents: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (A) and a SentencePiece
    BPE model (B), both applied to each text with a space put before it.

    Gives one row per row of ``documents`` with ``doc_id`` and these columns:
    token counts ``n_a`` and ``n_b``; ``n_overlaps``, pairs of tokens that share
    a byte; ``n_groups``, the finest stretches at whose ends both sides end a
    token; ``groups``, their ids as ``a1,a2|b1;a3|b2``; ``n_links``, pairs of
    tokens in one group; ``link_ids`` and ``link_times``, the distinct id pairs
    among them (A id times 2^32 plus B id) and how often each occurs; ``part``,
    the slice of texts that a row was aligned with.

    A NULL or empty text has no tokens, nor has one that a side does not
    reproduce byte by byte, such as a text with U+2581. Special tokens' strings
    are plain text. Repeated rows give equal results. Both files have a fixed
    size and are broadcast.
    """
    with open(tokenizer_path, encoding="utf-8") as fh, open(model_path, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((fh.read(), model.read()))

    def aligned(batches):
        tokenizer, model = shared.value
        a_codec, b_codec = _byte_tokens(tokenizer), worker_codec(model)
        part = TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=PART_BYTES):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | _aligned(
                batch.column("text"), a_codec, b_codec) | {"part": pa.array(np.full(batch.num_rows, part))})
            part += 1

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {id_type}, {_ALIGNED}")


def _aligned(texts: pa.Array, a_codec: ByteTokens, b_codec: PieceCodec) -> dict[str, pa.Array]:
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, ends = text_bytes(spaced)
    a_ids, a_ends = a_codec.encode(spaced.to_pylist())
    b_ids, b_ends = b_codec.encode(texts)
    a_sizes, a_good = _spans(a_codec, a_ids, a_ends, data, ends)
    b_sizes, b_good = _spans(b_codec, b_ids, b_ends, data, ends)
    a, b = (_side(ids, offsets, sizes, a_good & b_good)
            for ids, offsets, sizes in ((a_ids, a_ends, a_sizes), (b_ids, b_ends, b_sizes)))

    n = len(texts)
    overlaps, a_group, b_group = align(a, b)
    a_text, a_ids, b_ids = a["text"].to_numpy(), a["id"].to_numpy(), b["id"].to_numpy()
    group_text = a_text[np.flatnonzero(np.diff(a_group, prepend=-1))]
    n_a, n_b = np.bincount(a_text, minlength=n), np.bincount(b["text"], minlength=n)
    groups, group_ends = _decimal_groups(a_ids, b_ids, a_group, b_group,
                                         np.concatenate([[0], np.cumsum(n_a + n_b)]))
    text, pair, times = _links(a_ids, b_ids, a_group, b_group, group_text)
    link_ends = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    total = np.concatenate([[0], np.cumsum(times)])[link_ends.to_numpy()]
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.bincount(group_text, minlength=n)),
        "n_overlaps": pa.array(np.bincount(overlaps["text"], minlength=n)),
        "n_links": pa.array(np.diff(total)),
        "groups": pa.Array.from_buffers(pa.large_string(), n, [
            None, pa.py_buffer(group_ends.astype(np.int64)), pa.py_buffer(groups)]).cast(pa.string()),
        "link_ids": pa.ListArray.from_arrays(link_ends, pa.array(pair)),
        "link_times": pa.ListArray.from_arrays(link_ends, pa.array(times))}


def count_links(aligned: DataFrame) -> DataFrame:
    """Compare each text's links with those of the whole corpus.

    The count of an id pair is the number of rows that hold it linked. Takes
    the rows of ``align_texts``, in which columns may be added or dropped but
    for the links and ``part``, and replaces those three by ``n_best``, the links whose pair
    has the highest count of all pairs of its A id (ties included), and
    ``count_sum``, the counts of all links added up; both are 0 without links.

    Pairs are counted per part before they are shuffled, and come back to a
    part once for all its texts, so a frequent pair costs one row per part.
    """
    rows = saved(aligned, "aligned")
    pairs = (rows.select("part", F.explode("link_ids").alias("pair"))
             .groupBy("part", "pair").agg(F.count("*").alias("rows")))
    pairs = saved(pairs, "part-pairs")
    counts = pairs.groupBy("pair").agg(F.sum("rows").alias("count"))
    # At most one row per B id in a window.
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32))) == F.col("count")
    counts = saved(counts.select("pair", "count", best.alias("best")), "pair-counts")
    found = pairs.select("part", "pair").join(counts, "pair")

    kept = [f for f in rows.schema if f.name not in ("link_ids", "link_times", "part", "n_best", "count_sum")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best bigint, count_sum bigint"])

    def compare(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        links, times = (texts[c].combine_chunks() for c in ("link_ids", "link_times"))
        at = np.searchsorted(known["pair"].to_numpy(), links.flatten().to_numpy())
        times, ends = times.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(links))])
        out = texts.select([f.name for f in kept])
        for name, value in (("n_best", known["best"]), ("count_sum", known["count"])):
            sums = np.concatenate([[0], np.cumsum(times * value.to_numpy()[at].astype(np.int64))])
            out = out.append_column(name, pa.array(np.diff(sums[ends])))
        return out

    return rows.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(compare, schema)
