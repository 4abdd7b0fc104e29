"""Secret scans with a trigram index: each rule's pattern is reduced to a
Boolean query over trigrams that any match must hold, the query selects
candidate documents from the trigrams' postings, and only these are searched
with the pattern. Rules without mandatory trigrams search every document.

Everything is a DataFrame expression. Spans are in code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLACEMENT = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched leftmost first without overlaps. ``literals``
    lists alternatives of which every match holds one (none: no literal is
    mandatory). A match counts if group ``group`` has ``least`` characters."""
    kind: str
    pattern: str
    literals: tuple[str, ...] = ()
    group: int = 0
    least: int = 1
    any_case: bool = False

    def trigrams(self) -> list[list[str]]:
        """Alternatives, each a list of trigrams that must all occur."""
        return [sorted({x[i:i + 3] for i in range(len(x) - 2)}) for x in self.literals]


# A key reaches from its BEGIN line to its END line. If that is missing, it
# reaches to the end of the Base64 lines, which headers may precede. Line breaks
# may be escaped, quoted or indented. Possessive loops keep the search linear.
_KEY_GAP = r"""(?:\\++[nrt]|[\s"'>#*|,;\\])"""
_KEY_LINES = (rf"(?:(?:{_KEY_GAP}++[A-Za-z-]++:\x20[^\r\n\\]*+)*+(?:{_KEY_GAP}++[A-Za-z0-9+/=]{{20,}}+)++"
              rf"(?:{_KEY_GAP}++[A-Za-z0-9+/]++(?:=++|(?=[\r\n\\\"']|\z)))?+)?+")
_KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
PRIVATE_KEY = Rule(
    "private_key", rf"-----BEGIN {_KEY_NAME}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_NAME}|{_KEY_LINES})",
    ("PRIVATE KEY",))
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("password", "passwd", "secret", "token", "apikey", "api_key"), group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",), least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", ("eyJ",)),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
)
# Keys come first: blanking out a part of one would hide the rest from its rule.
RULES = (PRIVATE_KEY, *BASE_RULES, *MORE_RULES)


def _holds(text: Column, lowered: Column, rule: Rule, trigram: str) -> Column:
    return F.contains(lowered if rule.any_case else text, F.lit(trigram))


def trigram_postings(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The index: one row (``case``, ``trigram``, ``text_key``) for each trigram
    of a rule's query and each distinct text that holds it. Only trigrams that
    some rule asks for are indexed."""
    wanted = sorted({(r.any_case, t) for r in rules for part in r.trigrams() for t in part})
    text, lowered = F.col("text"), F.col("lowered")
    found = F.filter(F.array(*[
        F.when(F.contains(lowered if any_case else text, F.lit(t)), F.lit(i))
        for i, (any_case, t) in enumerate(wanted)]), lambda x: x.isNotNull())
    names = F.array(*[F.lit(f"{int(a)}{t}") for a, t in wanted])
    return (documents.select("text_key", "text", F.lower("text").alias("lowered"))
            .select("text_key", F.explode(found).alias("n"))
            .select(F.element_at(names, F.col("n") + 1).alias("trigram"), "text_key"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Intersect postings: for each text the kinds of the rules whose Boolean
    query it satisfies."""
    held = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        parts = [F.size(F.array_except(F.array(*[F.lit(f"{int(rule.any_case)}{t}") for t in part]), "held")) == 0
                 for part in rule.trigrams()]
        if parts:
            kinds.append(F.when(reduce(Column.__or__, parts), F.lit(rule.kind)))
    kinds = F.filter(F.array(*kinds), lambda x: x.isNotNull())
    return held.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _pieces(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """What lies between the matches, the matches, and the group that counts."""
    pattern = F.lit(rule.pattern)
    return (F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the matches. Their places follow from the lengths of all
    pieces and matches before them."""
    between, matches, groups = _pieces(text, rule)
    sizes = F.arrays_zip(F.transform(between, F.char_length).alias("gap"),
                         F.transform(matches, F.char_length).alias("size"),
                         F.transform(groups, F.char_length).alias("counted"))
    blank = F.struct(F.lit(0).alias("start"), F.lit(order).alias("rank"), F.lit(0).alias("end"),
                     F.lit(rule.kind).alias("kind"))
    start = F.struct(F.lit(0).alias("at"), F.array(blank).alias("found"))

    def add(state, x):
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        found = F.when(x["counted"] >= rule.least, F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    spans = F.aggregate(sizes, start, add, lambda s: F.slice(s["found"], 2, F.greatest(F.size(s["found"]) - 1, F.lit(1))))
    none = F.slice(F.array(blank), 2, 1)
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def _with_candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    chosen = candidates(trigram_postings(keyed.where(F.length("text") > 0), rules), rules)
    return keyed.join(chosen, "text_key", "left").drop("text_key")


def _candidate(rule: Rule) -> Column:
    return F.array_contains("kinds", rule.kind) if rule.literals else F.lit(True)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secret_spans``, an array of (start, rank, end, kind) ordered by
    start and then rule. Other columns stay; columns named ``secret_spans``,
    ``text_key`` and ``kinds`` are replaced. NULL and empty texts have none."""
    found = _with_candidates(documents.drop("secret_spans", "text_key", "kinds"), rules)
    text = F.col("text")
    # The conditional keeps each pattern away from texts that cannot match.
    arrays = [F.when(_candidate(rule) & text.isNotNull(), _spans(text, rule, i)) for i, rule in enumerate(rules)]
    merged = F.array_sort(F.flatten(F.filter(F.array(*arrays), lambda a: a.isNotNull())))
    return found.withColumn("secret_spans", merged).drop("kinds")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by a marker, rule after rule; all other
    columns and all rows stay."""
    found = _with_candidates(documents.drop("text_key", "kinds"), rules)
    for rule in rules:
        between, matches, groups = _pieces(F.col("text"), rule)
        joined = F.transform(F.arrays_zip(between.alias("gap"), matches.alias("match"), groups.alias("counted")),
                             lambda x: F.concat(x["gap"], F.when(F.char_length(x["counted"]) >= rule.least,
                                                                 F.lit(REPLACEMENT))
                                                .otherwise(F.coalesce(x["match"], F.lit("")))))
        found = found.withColumn("text", F.when(_candidate(rule) & F.col("text").rlike(rule.pattern),
                                                F.array_join(joined, "")).otherwise(F.col("text")))
    return found.select(*documents.columns)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
