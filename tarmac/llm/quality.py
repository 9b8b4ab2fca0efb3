"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document, from measurements taken in one
pass over its text.  The ledger stores the measurements and one bit per
failed rule, so that policies (sets of rules that must hold) can be
applied, compared and ablated later without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

# A rule's place in this list is its bit in the ledger; append new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
}
BASE = ("few_words", "repeated_words")
POLICIES = {
    "2024-01": BASE,
    "2024-06": (*BASE, "many_symbols", "odd_word_length"),
    "2025-01": tuple(RULES),
}
LATEST = "2025-01"


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def mask_of(policy: str) -> int:
    return sum(map(_bit, POLICIES[policy]))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _covered(grams: Column) -> Column:
    """Words in windows whose hash occurs twice or more.

    Hashes are sorted with their position in the low bits, so equal windows
    become neighbours; the flagged positions in order give the words covered.
    """
    bits = F.ceil(F.log2(F.size(grams) + 1)).cast("int")

    def among(ordered: Column, low: Column) -> Column:
        window = lambda i: grams[ordered[i].bitwiseAND(low).cast("int")]
        twin = lambda x, i: (window(i) == F.when(i > 0, window(i - 1))).eqNullSafe(True) | (
            window(i) == F.when(i + 1 < F.size(ordered), window(i + 1))
        ).eqNullSafe(True)
        places = F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x.bitwiseAND(low)))
        step = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last"))
        return F.aggregate(
            places,
            step,
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW).cast("long"), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )

    def packed(b: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), b) - 1
        marked = F.transform(grams, lambda g, i: g.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(marked), lambda ordered: among(ordered, low))

    return _let(bits, packed)


def _repeat_words(words: Column) -> Column:
    def over(h: Column) -> Column:
        grams = F.when(
            F.size(h) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(h[i + j] for j in range(WINDOW)))),
        ).otherwise(F.array().cast("array<bigint>"))
        return _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), _covered(g)).otherwise(F.lit(0).cast("long")))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), over)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the measurements, and ``failures`` with one bit per failed rule.

    Measurements are longs: words (runs of anything but ASCII white space),
    their code points, the symbols ``#*$%&|<>``, lines with a word, such lines
    equal to an earlier one, words in five-word windows found twice or more
    in the text, and capitals A-Z.  A null or empty text measures 0
    throughout and so fails ``few_words``.  Other columns are not kept; rows
    are neither merged nor dropped.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(joined).cast("long").alias("word_chars"),
            F.regexp_count(joined, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            (F.char_length(joined) - F.char_length(F.regexp_replace(joined, "[A-Z]+", ""))).cast("long").alias("n_capitals"),
        )

    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = docs.select("doc_id", _let(words, lambda w: _let(lines, lambda x: measured(w, x))).alias("m")).select("doc_id", "m.*")
    failures = sum((F.when(F.expr(rule), _bit(name)).otherwise(0) for name, rule in RULES.items()), F.lit(0))
    return measures.withColumn("failures", failures.cast("int"))


def apply_policy(entries: DataFrame, policy: str = LATEST) -> DataFrame:
    """Add ``base_failed`` and ``kept``: whether the rules of a policy all hold."""
    failed = lambda mask: F.col("failures").bitwiseAND(F.lit(mask)) != 0
    return entries.withColumns({"base_failed": failed(sum(map(_bit, BASE))), "kept": ~failed(mask_of(policy) | sum(map(_bit, BASE)))})


def ablations(entries: DataFrame, policy: str = LATEST) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, of which there are few.
    """
    mask = mask_of(policy)
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(_bit(r)).alias("bit")) for r in POLICIES[policy]))
    return (
        counts.select("failed", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
