"""Context-tree weighting over bytes: a language model that mixes
Krichevsky-Trofimov estimates of all context lengths.

Each byte is split into eight binary choices. Every context of 0 to ``depth``
preceding bytes has an estimator for each choice, learnt from all training
texts, and a context's weight against its longer ones follows from how well
each explained the training data. A text's score is the log10 probability of
its bytes (A-Z lowered) and of its end.

The tree is never in one place. Counts of byte strings are summed by Spark, the
contexts that share their last two bytes form one task's subtree, and only the
two shortest context lengths (at most 65,280 estimators, whatever the corpus)
are broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.llm.storage import in_chunks, saved
from hoistline.llm.texts import SPACED_LOWER, signed, slices, text_bytes, words

DEPTH = 5
CHUNK_BYTES = 16_000_000
EDGE = 0xFF          # never part of UTF-8: before the first byte and after the last
END = np.uint64(1)   # the word that ends each text
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE = np.uint64(8)
_LN10 = math.log(10)


def _strings(data: np.ndarray, offsets: np.ndarray, depth: int):
    """Every byte with the ``depth`` bytes before it as one number, the text's
    end included, and where each text's begin."""
    texts = len(offsets) - 1
    padded = np.insert(_LOWER[data], np.repeat(offsets, depth), np.uint64(EDGE))
    out = np.zeros(max(0, len(padded) - depth), np.uint64)
    for j in range(depth + 1):
        out = (out << _BYTE) | padded[j:j + len(out)]
    # Past each text's end follow the windows that begin in the next padding.
    keep = np.ones(len(out), bool)
    ends = offsets[1:] + depth * np.arange(texts)
    for j in range(1, depth):
        keep[ends + j] = False
    return out[keep], offsets + np.arange(texts + 1)


def _words(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all words and each text's end, and where each text's begin."""
    _, _, hashes, first = words(data, offsets, SPACED_LOWER)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """The estimators of one context length. A key is the context and, in the
    last byte, the bits of the next byte so far with a leading 1."""

    def __init__(self, keys, zeros, ones, longer=None):
        self.keys, self.zeros, self.ones = keys, zeros.astype(float), ones.astype(float)
        own = log_estimate(zeros, ones)
        if longer is None:  # the longest contexts
            self.log_weighted, self.stay = own, np.ones(len(keys))
        else:
            self.log_weighted = np.logaddexp(own, longer) - math.log(2)
            self.stay = np.exp(own - math.log(2) - self.log_weighted)

    def shorter(self, length: int) -> Level:
        """The level of contexts of ``length`` bytes, one less than here."""
        mask = np.uint64((1 << 8 * length) - 1)
        keys, at = np.unique((((self.keys >> _BYTE) & mask) << _BYTE) | (self.keys & np.uint64(255)),
                             return_inverse=True)
        add = [np.bincount(at, x, len(keys)) for x in (self.zeros, self.ones, self.log_weighted)]
        return Level(keys, *add)


def _choices(strings: np.ndarray, length: int):
    """For each of the eight bits of the last byte: its keys and its values."""
    context, byte = (strings >> _BYTE) & np.uint64((1 << 8 * length) - 1), strings & np.uint64(255)
    for i in range(8):
        node = np.uint64(1 << i) | (byte >> np.uint64(8 - i))
        yield (context << _BYTE) | node, (byte >> np.uint64(7 - i)) & np.uint64(1)


def _subtree(strings: np.ndarray, times: np.ndarray, depth: int) -> list[Level]:
    """Levels ``depth`` to 2 for strings whose contexts end in the same bytes."""
    seen = times > 0
    strings, times = strings[seen], times[seen].astype(float)
    parts = list(_choices(strings, depth))
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    ones = np.concatenate([b for _, b in parts]).astype(float) * np.tile(times, 8)
    ones = np.bincount(at, ones, len(keys))
    levels = [Level(keys, np.bincount(at, np.tile(times, 8), len(keys)) - ones, ones)]
    for length in range(depth - 1, 1, -1):
        levels.append(levels[-1].shorter(length))
    return levels


def _log10_probability(strings: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of each string's last byte after the others, given the
    levels from context length 0 on."""
    out = np.zeros(len(strings))
    choices = [list(_choices(strings, length)) for length in range(len(levels))]
    for i in range(8):
        mixed, left = np.zeros(len(strings)), np.ones(len(strings))
        for length, level in enumerate(levels):
            keys, ones = choices[length][i]
            if len(level.keys):
                at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
                known = level.keys[at] == keys
                zeros, one = level.zeros[at], level.ones[at]
                estimate = np.where(known, (np.where(ones == 1, one, zeros) + 0.5) / (zeros + one + 1), 0.5)
                stay = np.where(known, level.stay[at], 1.0)  # nothing is known of longer ones either
            else:
                estimate, stay = 0.5, 1.0
            mixed += left * stay * estimate
            left = left * (1 - stay)
        out += np.log10(mixed)
    return out


def score_texts(documents: DataFrame, training: Column, depth: int = DEPTH,
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every text with a model learnt from the rows where ``training``
    holds (an expression over ``doc_id`` and ``text``; NULL counts as false).

    Returns ``doc_id``, ``trained``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word counts), ``score`` (under the
    context tree) and ``bits_per_byte``. NULL texts are empty: only their end
    is scored. Without training rows every choice has probability one half."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").withColumn("trained", F.coalesce(training, F.lit(False)))
    chunks = in_chunks(documents, chunk_bytes)

    def count(table: pa.Table) -> pa.Table:
        """The chunk's distinct byte strings and words, with their number in
        training texts."""
        found: dict[int, list] = {0: [], 1: []}
        for piece in slices(table.combine_chunks().to_batches()):
            data, offsets = text_bytes(piece.column("text"))
            trained = piece.column("trained").to_numpy(zero_copy_only=False)
            for kind, (keys, first) in enumerate((_strings(data, offsets, depth), _words(data, offsets))):
                weight = np.repeat(trained, np.diff(first))
                for part, times in ((keys[weight], 1), (keys[~weight], 0)):
                    own, n = np.unique(part, return_counts=True)
                    found[kind].append((own, n * times))
        out = []
        for kind, parts in found.items():
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            times = np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
            out.append(pa.table({"chunk": pa.array(np.full(len(keys), table.column("chunk")[0].as_py(), np.int32)),
                                 "kind": pa.array(np.full(len(keys), kind, np.int8)),
                                 "key": pa.array(signed(keys)), "times": pa.array(times)}))
        return pa.concat_tables(out)

    counts = saved(chunks.groupBy("chunk").applyInArrow(
        count, "chunk int, kind tinyint, key bigint, times bigint"), "chunk-counts")
    sums = saved(counts.groupBy("kind", "key").agg(F.sum("times").alias("times")), "corpus-counts")
    known = sums.where((F.col("kind") == 1) & (F.col("times") > 0))
    total, kinds = known.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()

    strings = sums.where("kind = 0").select(
        F.expr("cast(shiftright(key, 8) & 65535 as int)").alias("recent"), "key", "times")

    def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (table.column("key").to_numpy().view(np.uint64), table.column("times").to_numpy())

    def summary(table: pa.Table) -> pa.Table:
        top = _subtree(*numbers(table), depth)[-1]
        return pa.table({"key": pa.array(signed(top.keys & np.uint64(0xFFFF))), "zeros": pa.array(top.zeros),
                         "ones": pa.array(top.ones), "longer": pa.array(top.log_weighted)})

    # One row for each last byte and choice: at most 256 * 255 rows.
    rows = (strings.groupBy("recent").applyInArrow(summary, "key bigint, zeros double, ones double, longer double")
            .groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
                                F.sum("longer").alias("longer")).toPandas().sort_values("key"))
    one = Level(rows["key"].to_numpy(np.int64).view(np.uint64), *(
        rows[c].to_numpy(float) for c in ("zeros", "ones", "longer")))
    shared = spark.sparkContext.broadcast([one.shorter(0), one])

    def probabilities(table: pa.Table) -> pa.Table:
        keys, times = numbers(table)
        levels = [*shared.value, *_subtree(keys, times, depth)[::-1]]
        return pa.table({"kind": pa.array(np.zeros(len(keys), np.int8)), "key": table.column("key"),
                         "value": pa.array(_log10_probability(keys, levels).astype(np.float32))})

    values = strings.groupBy("recent").applyInArrow(probabilities, "kind tinyint, key bigint, value float")
    values = values.union(known.select("kind", "key", F.col("times").cast("float")))
    replies = counts.select("chunk", "kind", "key").join(values, ["kind", "key"]).select("chunk", "kind", "key", "value")

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        tables = []
        for kind in (0, 1):
            own = replies.filter(pc.equal(replies.column("kind"), kind))
            keys = own.column("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            tables.append((keys[order], own.column("value").to_numpy()[order].astype(float)))
        for piece in slices(table.combine_chunks().to_batches()) if table.num_rows else []:
            data, offsets = text_bytes(piece.column("text"))
            keys, first = _strings(data, offsets, depth)
            logs = tables[0][1][np.searchsorted(tables[0][0], keys)]
            tokens, start = _words(data, offsets)
            times = np.zeros(len(tokens))
            if len(tables[1][0]):
                at = np.minimum(np.searchsorted(tables[1][0], tokens), len(tables[1][0]) - 1)
                times = np.where(tables[1][0][at] == tokens, tables[1][1][at], 0.0)
            base = np.log10((times + 0.1) / (total + 0.1 * (kinds + 1)))
            scores = np.add.reduceat(logs, first[:-1])
            out.append(pa.table({
                "doc_id": pa.chunked_array([piece.column("doc_id")]),
                "trained": pa.chunked_array([piece.column("trained")]),
                "n_tokens": pa.array(np.diff(start)), "n_known": pa.array(np.add.reduceat((times > 0).astype(np.int64), start[:-1])),
                "train_tokens": pa.array(np.full(piece.num_rows, total, np.int64)),
                "base_score": pa.array(np.add.reduceat(base, start[:-1])), "score": pa.array(scores),
                "bits_per_byte": pa.array(-scores * _LN10 / math.log(2) / np.diff(first))}))
        return pa.concat_tables(out) if out else _SCORES.empty_table()

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(score, (
        "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, bits_per_byte double"))


_SCORES = pa.schema([("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                     ("score", pa.float64()), ("bits_per_byte", pa.float64())])
