"""Jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.llm import (
    alignment,
    bpe,
    contamination,
    context_tree,
    hosts,
    language,
    licences,
    periods,
    pieces,
    secrets,
    substrings,
)
from hoistline.sources.tables import load_table

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str = BPE_VOCABULARY) -> str:
    """A vocabulary, by default the byte-level BPE one, in the folder named by
    TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(of: int) -> Column:
    """A stable share of the documents: CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(0))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts."""
    return bpe.round_trip_digests(load_table(spark, data_dir, "documents"), tokenizer_file())


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict on each document after its host's."""
    judged = hosts.judge_documents(load_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "failure_rate")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that a document is, or holds as a line."""
    found = licences.scan_licences(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text_licence", "line_licences")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside ten-word windows of benchmark items."""
    report = contamination.contamination_report(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and spans."""
    found = secrets.find_secrets(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    base = [r.kind for r in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(secrets.span_list(
        F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        secrets.span_list(spans).alias("spans"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages predicted by a model that never saw a quarter of the documents."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(documents.where(_remainder(4) != 2))
    predicted = language.predict_language(documents.drop("lang"), model)
    return predicted.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred",
                            F.col("lang_score").alias("score"), "lang_rejected")


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word windows that earlier documents hold."""
    found = substrings.drop_repeated_words(load_table(spark, data_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier documents hold."""
    found = substrings.drop_repeated_bytes(load_table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all texts under a context tree and under word
    counts, both learnt from nine tenths of the documents."""
    scored = context_tree.score_texts(load_table(spark, data_dir, "documents"), training=_remainder(10) != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of piece ids and of the texts decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = pieces.encode_pieces(load_table(spark, data_dir, "documents").select("doc_id", "text"), model, end=True)
    ids = F.col("piece_ids")
    digests = encoded.select("doc_id", "piece_ids", F.size(ids).cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"))
    return pieces.decode_pieces(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each document's words: their number, the one that
    repeats most often, and digests of the list and of the collapsed text."""
    found = periods.collapse_runs(documents.select("doc_id", "text"), min_length=24, min_exponent=3)
    runs = F.col("periodic_runs")
    # Runs come by start and period, so the first of equal ones stays.
    most = F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", "n_words", F.size(runs).cast("bigint").alias("n_runs"), most.alias("most"),
                         F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", F.floor(
        1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256", "n_words")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level BPE vocabulary and of the piece model
    line up in each document, and how usual its links are in the corpus."""
    aligned = alignment.align_texts(load_table(spark, data_dir, "documents"), tokenizer_file(),
                                    tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                          "n_overlaps")
