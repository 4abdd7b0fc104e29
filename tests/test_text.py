"""Text operators against plain-Python versions on small made-up narratives."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from hoistline.operators import text

# Made-up narratives for the tests, with odd rows: NULL, empty, the literal
# 'None', plurals, possessives, digits and accented words.
NARRATIVES = [
    "The elevator door stopped. Doors stopped again at floor 3.",
    "Passenger's door sensor failed; sensors replaced. ELEVATORS checked.",
    None,
    "",
    "None",
    "  door door DOOR  sensor\n",
    "Puerta dañada en el ascensor. Tür öffnet nicht. door sensor door sensor",
    "machine room 12 machine room machine rooms",
]
STOP = ["the", "a", "at", "en", "el", "again", "nicht"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(NARRATIVES)), "id long, narrative string")


@pytest.fixture
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


def _tokens(t):
    cleaned = ("None" if t is None else t).upper().replace("ELEVATOR", "")
    toks = [re.sub(r"'S$", "", w) for w in re.findall(r"\w[\w']*", cleaned)]
    return [w for w in toks if not re.fullmatch(r"\d+", w)]


def _merge(counts, suffix):
    merged = dict(counts)
    for w, n in counts.items():
        if w.endswith(suffix) and not w.endswith(suffix * 2) and w[:-1] in counts:
            merged[w[:-1]] += n
            del merged[w]
    return merged


def test_term_frequencies_match_python(docs, stop):
    counts = Counter(w for t in NARRATIVES for w in _tokens(t) if w.lower() not in STOP)
    merged = _merge(counts, "S")
    expected = sorted(merged.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
    got = text.term_frequencies(docs, "narrative", stop).orderBy("rank").collect()
    assert [(r["term"], r["occurrences"]) for r in got] == expected
    assert got[0]["weight"] == 1.0 and [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_lemma_frequencies_apply_forms_then_stop_words(spark, docs, stop):
    forms = spark.createDataFrame([("stopped", "stop"), ("doors", "door"), ("failed", "fail")],
                                  "form string, lemma string")
    got = {r["term"]: r["occurrences"] for r in
           text.lemma_frequencies(docs, "narrative", stop, forms).collect()}
    lemma = {"stopped": "stop", "doors": "door", "failed": "fail"}
    words = Counter(lemma.get(w.lower(), w.lower()) for t in NARRATIVES for w in _tokens(t))
    words = Counter({w: n for w, n in words.items() if w not in STOP})
    assert got == _merge(words, "s")


def _llr(k, n, x):
    return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))


def test_collocations_match_python(docs, stop):
    pairs = Counter()
    for t in NARRATIVES:
        toks = _tokens(t)
        for a, b in zip(toks, toks[1:]):
            if a.lower() not in STOP and b.lower() not in STOP:
                pairs[(a, b)] += 1
    words = Counter(w for t in NARRATIVES for w in _tokens(t) if w.lower() not in STOP)
    n = sum(words.values())
    merged = _merge(words, "S")
    std = {w: (w[:-1] if w not in merged else w) for w in words}
    expected = {}
    for (a, b), c12 in pairs.items():
        c1, c2 = merged[std[a]], merged[std[b]]
        if n <= c1 or n <= c2:
            score = 0.0
        else:
            p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
            score = 2 * (_llr(c12, c1, p1) + _llr(c2 - c12, n - c1, p2)
                         - _llr(c12, c1, p) - _llr(c2 - c12, n - c1, p))
        if score > 2.0:
            expected[(a, b)] = (c12, score)
    got = {(r["first_word"], r["second_word"]): (r["pair_count"], r["score"])
           for r in text.collocations(docs, "narrative", stop, threshold=2.0).collect()}
    assert set(got) == set(expected)
    for k, (c, s) in expected.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(s, rel=1e-9)


def test_encode_tokens(spark, docs):
    vocab = spark.createDataFrame([(0, "[PAD]"), (1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]"),
                                   (5, "door"), (9, "door"), (6, "sensor"), (7, "3")], "token_id long, token string")
    encoded = text.encode_tokens(docs, "id", "narrative", vocab, max_len=8)
    rows = {r["id"]: r for r in encoded.collect()}
    assert len(rows) == docs.count()
    assert rows[2]["input_ids"] == [2, 3, 0, 0, 0, 0, 0, 0]
    assert rows[5]["input_ids"] == [2, 5, 5, 5, 6, 3, 0, 0]
    assert rows[5]["attention_mask"] == [1, 1, 1, 1, 1, 1, 0, 0]
    assert all(len(r["input_ids"]) == 8 for r in rows.values())


def test_encode_tokens_keeps_rows_that_share_a_key(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "b"), (1, "b"), (2, None)], "id long, narrative string")
    vocab = spark.createDataFrame([(5 + i, t) for i, t in enumerate(["a", "b", *map(str, range(10_001))])],
                                  "token_id long, token string")
    got = text.encode_tokens(docs, "id", "narrative", vocab, max_len=4)
    assert sorted((r["id"], r["input_ids"]) for r in got.collect()) == [
        (1, [2, 5, 6, 3]), (1, [2, 6, 3, 0]), (1, [2, 6, 3, 0]), (2, [2, 3, 0, 0])]


def test_clean_narrative(spark):
    df = spark.createDataFrame([("Elevators ok",), (None,)], "n string")
    assert [r[0] for r in df.select(text.clean_narrative(F.col("n"))).collect()] == ["S OK", "NONE"]


def test_token_ids_need_no_shuffle_of_texts(spark):
    vocab = spark.createDataFrame([("a", 9), ("a", 7), ("b", 8), (None, 5)], "token string, token_id int")
    docs = spark.createDataFrame([(1, "A b c"), (1, "A b c"), (2, None), (3, "b")], "id long, t string")
    encoded = text.encode_tokens(docs, "id", "t", vocab, max_len=5)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    joined = text._joined_ids(docs.select("id", F.split(F.lower(F.coalesce("t", F.lit("b"))), " ").alias("_hl_words")),
                              "id", vocab.groupBy(F.col("token").alias("_hl_w")).agg(
                                  F.min("token_id").cast("bigint").alias("_hl_id")), 1)
    assert sorted((r.id, r.input_ids) for r in encoded.collect()) == [
        (1, [2, 7, 8, 1, 3]), (1, [2, 7, 8, 1, 3]), (2, [2, 3, 0, 0, 0]), (3, [2, 8, 3, 0, 0])]
    assert sorted((r.id, r._hl_ids) for r in joined.collect()) == [(1, [7, 8, 1]), (1, [7, 8, 1]), (2, [8]), (3, [8])]
