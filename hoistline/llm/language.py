"""Language identification: averaged embeddings of hashed subwords and a linear
softmax, trained by stochastic gradient descent in NumPy.

The model has a fixed size (buckets x classes). It is fitted on a bounded
sample of labelled texts (``texts_per_language``), reduced to subword counts by
the executors; predictions cover every text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.llm.texts import _word_bytes, slices, text_bytes, window_hashes

UNDETERMINED = "und"
BUCKETS = 1 << 14
SUBWORDS = (2, 4)  # lengths in bytes, word boundaries included
_LETTERS = _word_bytes(lambda b: b < 128 and not chr(b).isalpha())


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # (BUCKETS, languages): embeddings times output layer
    bias: np.ndarray
    temperature: float       # calibrated on texts held back from training
    rejection: float         # scores below are rejected


def _subwords(data: np.ndarray, offsets: np.ndarray):
    """Buckets of all subwords of each text, and where each text's begin.
    A run of non-letters counts as one boundary."""
    texts = len(offsets) - 1
    # One boundary before each text; the last text is closed by the caller's next.
    chars = np.insert(_LETTERS[data], offsets, 0)
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 0) | (chars[:-1] != 0)
    places = offsets + np.arange(texts + 1)
    before = np.concatenate([[0], np.cumsum(keep)])
    starts = before[places]
    chars = chars[keep].astype(np.uint64) + np.uint64(1)
    buckets = [(window_hashes(chars, n) % np.uint64(BUCKETS)).astype(np.int32) for n in SUBWORDS]
    return buckets, starts


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of rows between consecutive starts."""
    sizes = np.diff(np.minimum(starts, len(values)))
    out = np.zeros((len(sizes), values.shape[1]))
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts[:-1][full], dtype=np.float64)
    return out


def _counts(batches):
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        buckets, starts = _subwords(data, offsets)
        ids, shares = [], []
        for i in range(batch.num_rows):
            own = np.concatenate([b[starts[i]:starts[i + 1]] for b in buckets])
            found, n = np.unique(own, return_counts=True)
            ids.append(found.astype(np.int32).tobytes())
            shares.append((n / max(1, len(own))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "ids": pa.array(ids, pa.binary()),
                                          "shares": pa.array(shares, pa.binary())})


def fit_language_model(labelled: DataFrame, texts_per_language: int = 600, dimensions: int = 16,
                       epochs: int = 12, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit on columns ``text`` and ``lang``. Rows without a text, a letter or a
    label are left out. About ``texts_per_language`` texts of each language are
    drawn by a hash of the text; a fifth of them calibrates the scores. With no
    labelled row the model knows no language and rejects every text."""
    rows = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = {r["lang"]: min(1.0, texts_per_language / r["count"])
             for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    drawn = (F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) / 1e6)
    keep = F.lit(False)
    for lang, part in share.items():
        keep = keep | ((F.col("lang") == lang) & (drawn < part))
    sample = rows.where(keep).mapInArrow(_counts, "lang string, ids binary, shares binary").toPandas()
    sample = sample.sort_values(["lang", "ids"], ignore_index=True)  # independent of row order
    languages = sorted(share)
    if sample.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    target = np.array([languages.index(x) for x in sample["lang"]])
    ids = [np.frombuffer(x, np.int32) for x in sample["ids"]]
    shares = [np.frombuffer(x, np.float32) for x in sample["shares"]]

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(ids))
    held = order[:len(order) // 5] if len(order) >= 20 else order
    train = order[len(order) // 5:] if len(order) >= 20 else order
    table = rng.normal(0, 0.1, (BUCKETS, dimensions))
    output, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    balance = len(train) / len(languages) / np.maximum(1, np.bincount(target[train], minlength=len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            mean = shares[i] @ table[ids[i]]
            error = _softmax(mean @ output + bias)
            error[target[i]] -= 1
            error *= min(4.0, balance[target[i]])
            back = output @ error
            output -= 0.02 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            table[ids[i]] -= step * np.outer(shares[i], back)
    weights = (table @ output).astype(np.float32)
    logits = np.array([shares[i] @ weights[ids[i]] + bias for i in held])
    truth = target[held]
    temperature = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0), key=lambda t: -np.log(
        _softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean())
    scores = _softmax(logits / temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
    rejection = 0.9 * float(np.quantile(right, 0.002)) if len(right) else 1.0
    # Never above what two equally likely languages would get.
    return LanguageModel(languages, weights, bias, temperature, min(rejection, 0.5))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``; columns
    of these names are replaced, all others stay. A text that is NULL or has no
    letter gets ``und``, score 0 and is rejected."""
    new = ["lang_pred", "lang_score", "lang_rejected"]
    documents = documents.drop(*new).withColumn("lang_score", has_letter(F.col("text")))
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "lang_score"]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size

    def predict(batches):
        m = shared.value
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            known = batch.column("lang_score").to_numpy(zero_copy_only=False)
            if m.languages:
                buckets, starts = _subwords(data, offsets)
                total = sum(_sums(m.weights[b], starts) for b in buckets)
                size = len(buckets) * np.maximum(1, np.diff(starts))
                scores = _softmax((total / size[:, None] + m.bias) / m.temperature)
                best, score = scores.argmax(axis=1), scores.max(axis=1)
            else:
                known = np.zeros(batch.num_rows, bool)
                best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            names = [m.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            score = np.where(known, score, 0.0)
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in new}
            yield pa.RecordBatch.from_pydict(columns | {
                "lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(score),
                "lang_rejected": pa.array(~known | (score < m.rejection))})

    return documents.mapInArrow(predict, ", ".join(
        [*schema, "lang_pred string", "lang_score double", "lang_rejected boolean"]))
