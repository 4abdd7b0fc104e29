"""Text analysis: the term table behind a word cloud, collocations by
log-likelihood ratio, dictionary-form counts and token-id encoding.

Every count is a partial aggregate over exploded tokens, so each task sends
one row per distinct term. Lookups (stop words, word forms, vocabulary) are
joined to the distinct-term table, never to the token stream, and are
broadcast only after their size is checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoistline.functions.text import WORD, WORD_WITH_APOSTROPHES, remove_term, tokens

# Lookup tables up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; otherwise leave
    it to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def clean_narrative(c: Column, missing: str = "None", term: str = "ELEVATOR") -> Column:
    """NULL becomes ``missing``; then upper case and every ``term`` deleted."""
    return remove_term(F.upper(F.coalesce(c, F.lit(missing))), term)


def cloud_tokens(cleaned: Column) -> Column:
    """Tokens as a word cloud reads them: a word character then word
    characters or apostrophes, a final "'S" removed, digit-only tokens dropped."""
    raw = tokens(cleaned, WORD_WITH_APOSTROPHES)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, "'S$", ""))
    return F.filter(stripped, lambda t: ~t.rlike(r"(?U)^\d+$"))


def _stop_table(stopwords: DataFrame, col: str = "word") -> DataFrame:
    return bounded_broadcast(stopwords.select(F.col(col).alias("_hl_stop")).distinct())


def drop_stop_terms(counts: DataFrame, stopwords: DataFrame, term: str = "term") -> DataFrame:
    """Drop terms whose lower-case form is a stop word."""
    stop = _stop_table(stopwords)
    return counts.join(stop, F.lower(F.col(term)) == F.col("_hl_stop"), "left_anti")


def merge_plurals(counts: DataFrame, suffix: str = "S", term: str = "term",
                  n: str = "occurrences") -> tuple[DataFrame, DataFrame]:
    """Fold a term ending in ``suffix`` (but not a doubled one) into the same
    term without it, when both occur. Returns the merged counts and the map
    from every term to its standard form."""
    plural = F.col(term).endswith(suffix) & ~F.col(term).endswith(suffix * 2)
    candidates = counts.filter(plural).select(
        F.col(term).alias("_hl_plural"),
        F.expr(f"substring(`{term}`, 1, char_length(`{term}`) - 1)").alias("_hl_single"),
        F.col(n).alias("_hl_pn"))
    singles = counts.select(F.col(term).alias("_hl_single"))
    merged = candidates.join(singles, "_hl_single", "left_semi")
    added = merged.select(F.col("_hl_single").alias(term), F.col("_hl_pn"))
    kept = counts.join(merged.select(F.col("_hl_plural").alias(term)), term, "left_anti")
    out = (kept.join(added, term, "left")
           .select(term, (F.col(n) + F.coalesce("_hl_pn", F.lit(0))).alias(n)))
    standard = (counts.select(term).join(merged.select(F.col("_hl_plural").alias(term), "_hl_single"),
                                         term, "left")
                .select(term, F.coalesce("_hl_single", F.col(term)).alias("standard")))
    return out, standard


def top_terms(counts: DataFrame, top: int = 200, term: str = "term",
              n: str = "occurrences") -> DataFrame:
    """The ``top`` most frequent terms (ties by term), ranked, with weights
    relative to the most frequent. Each task keeps only its top rows."""
    order = [F.col(n).desc(), F.col(term).asc()]
    best = counts.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(term, F.col(n).cast("bigint").alias(n),
                       (F.col(n) / F.max(n).over(Window.partitionBy())).alias("weight"),
                       F.row_number().over(w).cast("int").alias("rank"))


def term_frequencies(docs: DataFrame, text: str, stopwords: DataFrame, top: int = 200) -> DataFrame:
    """The word-cloud term table: top terms of the cleaned texts, with stop
    words dropped and plurals folded into singulars."""
    toks = docs.select(F.explode(cloud_tokens(clean_narrative(F.col(text)))).alias("term"))
    counts = toks.groupBy("term").agg(F.count("*").alias("occurrences"))
    counts = drop_stop_terms(counts, stopwords)
    merged, _ = merge_plurals(counts, "S")
    return top_terms(merged, top)


def lemma_frequencies(docs: DataFrame, text: str, stopwords: DataFrame, lexicon: DataFrame,
                      top: int = 200, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """Top dictionary forms: lower-cased tokens replaced by their lemma
    where the lexicon has the form, then stop words dropped and plurals
    folded. A lexicon lookup has no part-of-speech context."""
    toks = docs.select(F.explode(cloud_tokens(clean_narrative(F.col(text)))).alias("_hl_t"))
    counts = toks.groupBy(F.lower("_hl_t").alias("_hl_w")).agg(F.count("*").alias("_hl_n"))
    lex = bounded_broadcast(lexicon.select(F.col(form).alias("_hl_w"), F.col(lemma).alias("_hl_lemma")))
    lemmas = (counts.join(lex, "_hl_w", "left")
              .groupBy(F.coalesce("_hl_lemma", "_hl_w").alias("term"))
              .agg(F.sum("_hl_n").alias("occurrences")))
    lemmas = drop_stop_terms(lemmas, stopwords)
    merged, _ = merge_plurals(lemmas, "s")
    return top_terms(merged, top)


def _llr(k: Column, n: Column, x: Column) -> Column:
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))


def collocations(docs: DataFrame, text: str, stopwords: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs within a text, neither a stop word, whose
    Dunning log-likelihood ratio exceeds ``threshold``. Word counts fold
    plurals into singulars; pair counts do not."""
    toks = docs.select(cloud_tokens(clean_narrative(F.col(text))).alias("_hl_toks"))
    pairs = toks.select(F.explode(F.zip_with(
        F.slice("_hl_toks", 1, F.greatest(F.size("_hl_toks") - 1, F.lit(0))),
        F.slice("_hl_toks", 2, F.greatest(F.size("_hl_toks") - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))).alias("_hl_p"))
    pair_counts = (pairs.groupBy(F.col("_hl_p.first_word").alias("first_word"),
                                 F.col("_hl_p.second_word").alias("second_word"))
                   .agg(F.count("*").alias("pair_count")))
    stop = _stop_table(stopwords)
    pair_counts = (pair_counts
                   .join(stop, F.lower("first_word") == F.col("_hl_stop"), "left_anti")
                   .join(stop, F.lower("second_word") == F.col("_hl_stop"), "left_anti"))
    words = (toks.select(F.explode("_hl_toks").alias("term")).groupBy("term")
             .agg(F.count("*").alias("occurrences")))
    words = drop_stop_terms(words, stopwords).persist()
    total = words.agg(F.sum("occurrences")).first()[0] or 0
    merged, standard = merge_plurals(words, "S")
    counts = standard.join(merged.withColumnRenamed("term", "standard"), "standard") \
        .select("term", F.col("occurrences").alias("merged"))
    scored = (pair_counts
              .join(counts.select(F.col("term").alias("first_word"), F.col("merged").alias("c1")),
                    "first_word")
              .join(counts.select(F.col("term").alias("second_word"), F.col("merged").alias("c2")),
                    "second_word"))
    N = F.lit(float(total))
    c1, c2, c12 = (F.col("c1").cast("double"), F.col("c2").cast("double"),
                   F.col("pair_count").cast("double"))
    p, p1, p2 = c2 / N, c12 / c1, (c2 - c12) / (N - c1)
    score = F.when((N <= c1) | (N <= c2), F.lit(0.0)).otherwise(
        2 * (_llr(c12, c1, p1) + _llr(c2 - c12, N - c1, p2)
             - _llr(c12, c1, p) - _llr(c2 - c12, N - c1, p)))
    return (scored.withColumn("score", score).filter(F.col("score") > threshold)
            .select("first_word", "second_word", F.col("pair_count").cast("bigint"), "score"))


def _found_ids(ids: DataFrame, words: Column, unknown: int) -> Column:
    """The id of each word, looked up in a copy of the vocabulary in each task."""
    table = ids.toArrow()
    sent = ids.sparkSession.sparkContext.broadcast((table["_hl_w"].combine_chunks(), table["_hl_id"].to_numpy()))

    def find(texts: pa.Array) -> pa.Array:
        known, numbers = sent.value
        at = pc.fill_null(pc.index_in(texts.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.append(numbers, unknown)[at])

    return F.arrow_udf(find, "array<bigint>")(words)


def _joined_ids(split: DataFrame, key: str, ids: DataFrame, unknown: int) -> DataFrame:
    mapped = (split.select("_hl_words").distinct()
              .select("_hl_words", F.posexplode("_hl_words").alias("_hl_pos", "_hl_w"))
              .join(ids, "_hl_w", "left").groupBy("_hl_words")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "_hl_pos", F.coalesce("_hl_id", F.lit(unknown).cast("bigint")).alias("i")))).alias("_hl_s")))
    # Repetitive texts shuffle small but are large in memory: never broadcast them.
    return split.join(mapped.hint("merge"), "_hl_words", "left").select(
        key, F.coalesce(F.transform("_hl_s", lambda s: s["i"]), F.array().cast("array<bigint>")).alias("_hl_ids"))


def encode_tokens(docs: DataFrame, key: str, text: str, vocab: DataFrame, max_len: int = 128,
                  token: str = "token", token_id: str = "token_id", unknown: int = 1,
                  cls: int = 2, sep: int = 3, pad: int = 0) -> DataFrame:
    """Fixed-length token ids and attention mask per text: [CLS], the first
    ``max_len - 2`` lower-cased words (unknown words as ``unknown``), [SEP],
    then padding. A NULL text has no words. A token listed twice gets its
    smallest id.

    A vocabulary of up to ``MAX_BROADCAST_ROWS`` tokens is sent to every task,
    and texts stay where they are. Words are joined to a larger one by hash,
    once for each distinct word sequence, so rows that share a key stay apart.
    """
    words = F.slice(tokens(F.lower(F.coalesce(F.col(text), F.lit(""))), WORD), 1, max_len - 2)
    split = docs.select(key, words.alias("_hl_words"))
    ids = vocab.where(F.col(token).isNotNull()).groupBy(F.col(token).alias("_hl_w")).agg(
        F.min(token_id).cast("bigint").alias("_hl_id"))
    if ids.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        base = split.select(key, _found_ids(ids, F.col("_hl_words"), unknown).alias("_hl_ids"))
    else:
        base = _joined_ids(split, key, ids, unknown)
    n = F.size("_hl_ids")
    pad_len = F.lit(max_len - 2) - n
    input_ids = F.concat(F.array(F.lit(cls).cast("bigint")), F.col("_hl_ids"),
                         F.array(F.lit(sep).cast("bigint")),
                         F.array_repeat(F.lit(pad).cast("bigint"), pad_len))
    mask = F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), pad_len))
    return base.select(key, input_ids.alias("input_ids"), mask.alias("attention_mask"))
