"""Quality rules judged per host: rule failures are counted by source, failure
rates are shrunk towards a beta prior fitted to all sources, and the verdicts
are joined back to the documents.

A document fails if it is short or repeats itself (``base_failed``), holds many
symbols for its words (``symbols_failed``) or repeats its lines
(``lines_failed``). The limits are those published for the MassiveText corpus
(Rae et al. 2021, appendix A): one symbol for ten words, which that paper counts
for hash signs and ellipses only, and 30% repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.llm.storage import once, saved

MIN_WORDS = 50
WINDOW = 3
SYMBOLS_PERCENT = 10  # of the number of words
DUP_LINES_PERCENT = 30  # of the lines that are not blank
NO_SYMBOLS = r"[^#*$%&|<>]+"
SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more. Equal
    windows are neighbours once (hash, place) pairs are sorted; each repeated
    window adds the words that the one before it does not cover. Texts whose
    windows all differ need no sorting."""
    hashes = F.when(F.size(words) >= WINDOW, F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])))

    def repeated(ordered: Column) -> Column:
        return F.filter(F.transform(ordered, lambda x, i: F.when(
            (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]), x["at"])),
            lambda at: at.isNotNull())

    state = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), F.aggregate(
            F.sort_array(once(placed, repeated)), state,
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n")),
            lambda s: s["n"]))

    return F.coalesce(once(hashes, covered), F.lit(0).cast("bigint"))


def text_measures(documents: DataFrame) -> DataFrame:
    """Add the measures the rules use. A NULL text has no words; columns of the
    measures' names are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # One split of the text serves both measures of its words.
    words = once(_words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (documents
            .withColumn("_words", words)
            .withColumn("_lines", once(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"), F.size(F.array_distinct(x)).cast("bigint").alias("distinct"))))
            .withColumn("n_words", F.col("_words.n"))
            .withColumn("word_chars", F.char_length(F.regexp_replace(text, SPACE, "")).cast("bigint"))
            .withColumn("n_symbols", F.char_length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("bigint"))
            .withColumn("n_lines", F.col("_lines.n"))
            .withColumn("n_dup_lines", F.col("_lines.n") - F.col("_lines.distinct"))
            .withColumn("n_repeat_words", F.col("_words.repeated"))
            .drop("_words", "_lines")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("symbols_failed", 100 * F.col("n_symbols") > SYMBOLS_PERCENT * F.col("n_words"))
            .withColumn("lines_failed", 100 * F.col("n_dup_lines") > DUP_LINES_PERCENT * F.col("n_lines")))


def _failed() -> Column:
    """Whether a measured document fails by any rule."""
    return F.col("base_failed") | F.col("symbols_failed") | F.col("lines_failed")


def host_verdicts(measured: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Per host its documents, failures by any rule, shrunk failure rate and
    verdict.

    The beta prior is fitted by moments over the hosts' failure rates, each
    host counting once: with mean m and variance v its strength is
    m(1-m)/v - 1, at least 1. A host fails if its shrunk rate exceeds ``limit``.
    NULL hosts form one host of their own."""
    counts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(_failed().cast("bigint")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = counts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v")).first()  # one row
    mean, variance = prior["m"] or 0.0, prior["v"] or 0.0
    strength = max(1.0, mean * (1 - mean) / variance - 1) if variance else 1.0
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return counts.withColumn("failure_rate", shrunk).withColumn("host_failed", shrunk > limit)


def judge_documents(documents: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """The documents without their text, with the measures, the
    ``failure_rate`` of their host and ``kept``: neither the document nor its
    host fails. Columns of these names are replaced, and every row stays."""
    measured = saved(text_measures(documents).drop("text", "failure_rate", "kept"), "measures")
    verdicts = host_verdicts(measured, host, limit).select(
        F.col("host").alias("_host"), "failure_rate", F.col("host_failed").alias("_failed"))
    return (measured.join(verdicts, measured[host].eqNullSafe(verdicts["_host"]), "left")
            .withColumn("kept", ~_failed() & ~F.coalesce("_failed", F.lit(False)))
            .drop("_host", "_failed"))
