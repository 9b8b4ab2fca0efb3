"""Source divergence against sums and rankings over every single term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tarmac.llm import divergence

SCHEMA = "text string, lang string, source string"
LOWER = {code: code + 32 for code in range(65, 91)}


def plain(docs, least, ranks):
    documents, times = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        documents[lang].update(set(terms))
        times[lang, source].update(terms)
    share = lambda count, total, kept: 1 + 10**9 * (count + 1) // (total + kept)
    rows = set()
    for lang, found in {**{lang: Counter() for lang, _ in times}, **documents}.items():
        terms = [t for t, n in found.items() if n >= least]
        counts = {source: {t: times[lang, source][t] for t in terms} for own, source in list(times) if own == lang}
        shares = {source: {t: share(c[t], sum(c.values()), len(terms)) for t in terms} for source, c in counts.items()}
        every = {t: sum(c[t] for c in counts.values()) for t in terms}
        usual = {t: share(every[t], sum(every.values()), len(terms)) for t in terms}
        for source, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in terms), item) for item, q in shares.items() if item != source]
            over = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in terms if counts[source][t] and p[t] > usual[t]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", over, ranks)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:most]
                rows |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return rows


def check(spark, docs, least=2, ranks=7):
    got = [tuple(r) for r in divergence.audit(spark.createDataFrame(docs, SCHEMA), least, ranks).collect()]
    assert set(got) == plain(docs, least, ranks)
    assert len(got) == len(set(got))


def test_equals_sums_over_every_term(spark):
    rng = random.Random(5)
    words = ["Rain", "rain", "snow", "Öl", "öl", "日本", "\U0001F600", "don't", "x1y", "a", "b", "c", "d", "ﬁ", " "]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "de"]), rng.choice(["a", "b", "c", "a,b"])) for _ in range(80)]
    check(spark, docs + docs[:9])


def test_nulls_and_languages_without_terms(spark):
    check(spark, [(None, "en", "a"), ("", "en", "b"), ("one two", None, None), ("one two", "", "x"), ("one", "", None), ("only here", "fr", "a"), (None, None, "y")])


def test_ties_are_cut_in_text_order(spark):
    check(spark, [(" ".join(f"{a}{b}" for a in "zyx" for b in "éab"), "en", "a")] * 3 + [("zz", "en", "b")] * 3)


def test_very_long_text(spark):
    check(spark, [("word " * 500_000 + "rare" * 300_000, "en", "a")] * 2 + [("word", "en", "b")])


@pytest.mark.parametrize("extra", ["value long", "`a.b` string"])
def test_empty_table_and_other_columns(spark, extra):
    assert divergence.audit(spark.createDataFrame([], f"{SCHEMA}, {extra}")).count() == 0
