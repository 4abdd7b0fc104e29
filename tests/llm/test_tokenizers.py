"""SentencePiece encoding, tokenizer alignment and periodic runs against the
library and against plain versions."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from plain import align_tokens, periodic_runs
from pyspark.sql import functions as F

from hoistline.llm import alignment, periods, pieces, queries

ODD_TEXTS = [None, "", " ", "   two  spaces ", "\n\tlines\r\n", "▁a low line", "\x00\x01", "<s> </s> <unk> <0x0A>",
             "<|endoftext|>", "é é ß 中国語の文 🙂🙂", "1234567890", "a" * 500, " " * 333, "the" * 400, "=-" * 300]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(files):
    return sentencepiece.SentencePieceProcessor(model_file=files[1])


def _random_texts(n, seed):
    r = random.Random(seed)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "é", "中国", "🙂", "1", "23", "__", "==", "▁", "ß", "\t", "ра"]
    return ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_pieces_equal_the_library(spark, files, library):
    texts = ODD_TEXTS + _random_texts(2000, 1) + ["word and 字 " * 100_000]
    encoded = pieces.encode_pieces(_documents(spark, texts), files[1], end=True)
    got = {r.doc_id: r for r in pieces.decode_pieces(encoded, files[1], keep_ids=True).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "") + [library.eos_id()]
        assert got[i].piece_ids == want, text
        assert got[i].text == library.decode(want)


def test_any_ids_decode_like_the_library(spark, files, library):
    r = random.Random(2)
    usual = [i for i in range(3, 32000) if library.id_to_piece(i) != "<0x20>"]  # a space is never spelled so
    ids = [[1] + [r.choice([r.choice(usual[:250]), r.choice(usual)]) for _ in range(r.randrange(12))] + [2]
           for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(ids)), "doc_id bigint, piece_ids array<int>")
    got = {r.doc_id: r.text for r in pieces.decode_pieces(rows, files[1]).collect()}
    assert got == {i: library.decode(x) for i, x in enumerate(ids)}


def test_pieces_keep_other_columns_and_empty_tables(spark, files):
    rows = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x")], "doc_id bigint, text string, piece_ids string")
    out = pieces.encode_pieces(rows.withColumn("n", F.lit(1)), files[1])
    assert out.columns == ["doc_id", "n", "piece_ids"]
    assert out.distinct().count() == 1 and out.count() == 2
    assert pieces.decode_pieces(pieces.encode_pieces(rows.limit(0), files[1]), files[1]).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, piece_ids array<int>")
    assert {r.text for r in pieces.decode_pieces(nothing, files[1]).collect()} == {""}


def test_other_models_are_refused():
    with pytest.raises(Exception):
        pieces.PieceCodec.load(b"no model")


def _periodic_texts(seed):
    r = random.Random(seed)
    for _ in range(150):
        letters = "abcdefgh"[:r.choice([1, 2, 3, 8])]
        words = r.choices(letters, k=r.choice([0, 1, 5, 30, 80]))
        for _ in range(r.randint(0, 4)):
            unit = r.choices(letters, k=r.choice([1, 2, 3, 5, 8, 9, 17, 33]))
            words += (unit * 200)[:r.randint(1, 150)] + r.choices("xyz", k=r.choice([0, 0, 3]))
        yield r.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("min_length,min_exponent", [(24, 3), (2, 2), (30, 4)])
def test_periodic_runs_equal_a_plain_search(spark, min_length, min_exponent):
    texts = [None, "", " ", *_periodic_texts(min_length)]
    found = periods.collapse_runs(_documents(spark, texts), min_length, min_exponent)
    for row in found.collect():
        runs, kept = periodic_runs((texts[row.doc_id] or "").split(), min_length, min_exponent)
        assert [tuple(r) for r in row.periodic_runs] == runs
        assert row.collapsed == " ".join(kept)
        assert row.n_words == len((texts[row.doc_id] or "").split())


def test_long_and_repeated_texts_with_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a " * 300_000, "x"), (1, "a " * 300_000, "x"), (None, "A a", "y")],
                                 "doc_id bigint, text string, collapsed string")
    out = periods.collapse_runs(rows).collect()
    assert [tuple(out[0].periodic_runs[0]), out[0].collapsed] == [(0, 300_000, 1), "a"]
    assert out[0] == out[1] and out[2].collapsed == "A a" and out[0].text == "a " * 300_000
    assert periods.collapse_runs(rows.limit(0)).count() == 0


def test_periodic_run_report(spark):
    tie = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12 + ["y z"] * 2)
    rows = {r.doc_id: r for r in queries.periodic_runs(_documents(spark, [None, tie])).collect()}
    assert rows[0][1:5] == (0, None, None, None) and rows[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[1][1:6] == (2, 0, 24, 2, 12000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b x c d y z y z").hexdigest()


def test_alignment_equals_a_plain_walk(spark, files):
    texts = ODD_TEXTS + _random_texts(400, 3) + ["a b", "a b"]
    aligned = alignment.align_texts(_documents(spark, texts).repartition(3), *files)
    want = {i: align_tokens(text, *files) for i, text in enumerate(texts)}
    rows = Counter()
    for a, b, groups in want.values():
        rows.update({(x, y) for left, right in groups for x in left for y in right})
    best = {}
    for (x, _), count in rows.items():
        best[x] = max(best.get(x, 0), count)
    got = alignment.count_links(aligned).collect()
    assert len(got) == len(texts)
    for row in got:
        a, b, groups = want[row.doc_id]
        links = [(x, y) for left, right in groups for x in left for y in right]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.n_best == sum(rows[x] == best[x[0]] for x in links)
        assert row.count_sum == sum(rows[x] for x in links)


def test_alignment_of_no_rows(spark, files):
    aligned = alignment.align_texts(_documents(spark, [None]).limit(0), *files)
    assert alignment.count_links(aligned).count() == 0


def test_registered_token_queries(spark, data_root, library):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.piece_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id]) + [library.eos_id()]
        assert row[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                           hashlib.sha256(library.decode(ids).encode()).hexdigest())
    aligned = queries.tokenizer_alignment(spark, folder)
    assert aligned.columns[:8] == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                   "groups_sha256"]
    assert {r.doc_id for r in aligned.where("n_b > 0").collect()} == {
        i for i, t in texts.items() if t and "▁" not in t}
