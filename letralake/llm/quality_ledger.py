"""Quality rules evaluated once, kept as a ledger of failure bits.

Every document gets its measurements and one number whose bits say which
rules it failed. Policies name the rules that count; they are applied to the
ledger, so a new policy version, or an ablation, never reads texts again.

A null text counts as empty. Rows that repeat are measured and kept one by
one. A word is a run of characters other than space, tab and line breaks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import bound, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` turns the measurements of a row into a true or false column."""
    name: str
    fails: Callable[[], Column]


# The order gives each rule its bit: add new rules at the end only.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_windows", lambda: F.col("n_repeat_words") * 100 > F.col("n_words") * 30),
    Rule("symbols", lambda: F.col("n_symbols") > F.col("n_words")),
    Rule("duplicate_lines", lambda: F.col("n_dup_lines") * 2 > F.col("n_lines")),
    Rule("word_length", lambda: (F.col("word_chars") < F.col("n_words") * 2)
         | (F.col("word_chars") > F.col("n_words") * 25)),
)

# Rules that count, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length"),
}


def _covered(positions: Column) -> Column:
    """Words covered by the windows that start at these sorted positions."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, at: Column) -> Column:
        return F.struct((at + WINDOW).cast("long").alias("end"),
                        (acc["n"] + WINDOW - F.greatest(F.lit(0), acc["end"] - at))
                        .cast("long").alias("n"))

    return F.aggregate(positions, start, add, lambda acc: acc["n"])


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text."""
    def in_repeated(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = bound(by_hash, lambda s: F.filter(s, lambda p, k: F.coalesce(
            (F.get(s, k - 1)["h"] == p["h"]) | (F.get(s, k + 1)["h"] == p["h"]),
            F.get(s, k - 1)["h"] == p["h"], F.get(s, k + 1)["h"] == p["h"], F.lit(False))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(_covered(F.sort_array(F.transform(repeated, lambda p: p["at"]))))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(bound(hashes, in_repeated))


def _measurements(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_lines = bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    return bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        symbols.alias("n_symbols"), of_lines.alias("of_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def bit_of(rule: str) -> int:
    return 1 << [r.name for r in RULES].index(rule)


def policy_mask(version: str) -> int:
    return sum(bit_of(name) for name in POLICIES[version])


def quality_ledger(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, measurements and ``failed``, the rule bits."""
    m = docs.select(F.col(id_col), _measurements(text_or_empty(F.col(text_col))).alias("m"))
    measured = m.select(id_col, "m.n_words", "m.word_chars", "m.n_symbols",
                        "m.of_lines.n_lines", "m.of_lines.n_dup_lines", "m.n_repeat_words")
    failed = F.lit(0).cast("long")
    for rule in RULES:
        failed = failed + F.when(rule.fails(), F.lit(bit_of(rule.name))).otherwise(F.lit(0))
    return measured.withColumn("failed", failed)


def passes(version: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only
    this rule rejects, which the policy would keep without it."""
    mask = policy_mask(version)
    patterns = (ledger.select(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed"))
                .groupBy("failed").agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bit_of(r)).cast("long").alias("bit"))
                                for r in POLICIES[version]]))
    own = F.col("r.bit")
    return (patterns.select("failed", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(own) != 0, F.col("n"))),
                            F.lit(0)).alias("fails"),
                 F.coalesce(F.sum(F.when(F.col("failed") == own, F.col("n"))),
                            F.lit(0)).alias("only_this_rule")))
