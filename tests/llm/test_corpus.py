"""Corpus operators against brute force, on small texts that the tests make up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontaminate, hidden_markov, languages, lines, mixing, near_duplicates, passages, quality, substrings, suffixes, toxicity
from tarmac.llm.words import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy_no string, spans string"


def made_up(seed: int = 3, n: int = 60) -> list[tuple[int, str | None]]:
    """Random words with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(seed)
    prose = lambda k: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 5))) + rng.choice(["", "", ".\n"]) for _ in range(k))
    shared, texts = prose(60), []
    for i in range(n):
        text = prose(rng.randint(1, 150))
        if i % 5 == 1:
            text += " " + shared + " " + prose(5)
        if i % 7 == 3:
            text = texts[rng.randrange(len(texts))] or ""
        if i % 7 == 5:
            words = (texts[rng.randrange(len(texts))] or "x").split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        texts.append(text)
    return list(enumerate([*texts, None, "", " \n\t", "one", "one", "ab " * 500]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xy"[i % 2], f"s{i % 3}" if i % 11 else None, len(t or ""), "given", None) for i, t in made_up()], SCHEMA).cache()


def as_dict(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_recurring_passages(docs):
    words = {i: (t or "").encode().split() for i, t in made_up()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[key] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    assert sum(v[1] for v in want.values()) > 100
    assert as_dict(passages.remove_recurring(docs)) == want


def test_copied_strings(docs):
    texts, first = {i: (t or "").encode() for i, t in made_up()}, {}
    want = {}
    for key in sorted(texts):
        body, gone = texts[key], set()
        for i in range(len(body) - 49):
            if first.setdefault(body[i : i + 50], key) < key:
                gone.update(range(i, i + 50))
        want[key] = (len(body), len(gone), sum(i - 1 not in gone for i in gone), bytes(x for i, x in enumerate(body) if i not in gone))
    assert sum(v[1] for v in want.values()) > 100
    assert {k: (*v[:3], bytes(v[3])) for k, v in as_dict(substrings.remove_copied(docs)).items()} == want


@pytest.mark.parametrize("often", [1, 4, 1 << 16])
def test_copied_strings_that_are_very_common(spark, often):
    rng = random.Random(8)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(0, 90)))
    shared = noise() + noise() + "x" * 70
    # Made up: a passage in most texts, long runs of one byte or of a few, and ids that recur or are null.
    rows = [(None if i == 7 else i // 2 if i > 50 else i, noise() + (shared if i % 3 else "") + noise() + "=" * rng.randint(0, 200) + "-+ " * rng.randint(0, 40) + noise()) for i in range(80)]
    first: dict[str, int] = {}
    for key, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(-1 if key is None else key, first.get(text[i : i + 50], 99))
    want = []
    for key, text in rows:
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < (-1 if key is None else key) for j in range(i, i + 50)}
        want.append((-1 if key is None else key, len(gone), "".join(x for i, x in enumerate(text) if i not in gone)))
    found = substrings.remove_copied(spark.createDataFrame(rows, "doc_id long, text string"), often=often).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, bytes(r.body).decode()) for r in found) == sorted(want)


def test_copies_in_a_shard_are_compared_once():
    def sent(n: int) -> int:
        texts = Texts.of(pa.array(["made up passage number one, " * 3 + "=" * 500] * n))
        starts, counts, _ = substrings._runs(texts, 50)
        ids = np.searchsorted(texts.offsets, starts, "right")
        return len(substrings._once(texts, starts, counts, ids, 50)[0])

    assert sent(1) == sent(300) < 150


@pytest.mark.parametrize("most", [40, 1 << 20])
def test_suffixes_are_sorted_in_memory_and_on_disk(most):
    rng = np.random.default_rng(1)
    for _ in range(100):
        codes = np.concatenate([np.append(rng.integers(1, 4, rng.integers(1, 15)), 0) for _ in range(5)]).astype(np.uint16)
        found = np.concatenate(list(suffixes.descending(codes, most)))
        ends = [i for i, c in enumerate(codes) if c == 0]
        tail = lambda i: codes[i : next(e for e in ends if e >= i)].tolist()
        order = [tail(i) for i in found if codes[i]]
        assert len(order) == (codes > 0).sum() and order == sorted(order, reverse=True)


def test_near_duplicates(docs):
    sets = {}
    for key, text in made_up():
        w = (text or "").lower().encode().split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert as_dict(near_duplicates.group(docs)) == {k: (len(sets[k]), group[k]) for k in sets}


def test_benchmark_items_are_found_inside_long_texts(spark, docs):
    text = dict(made_up())[1]
    items = spark.createDataFrame([(7, " ".join(text.split()[-30:])), (8, "two words"), (9, None), (7, " ".join(text.split()[-30:]))], "item_id long, text string")
    held = {r.doc_id: [(x.item_id, x.containment) for x in r.items_held] for r in decontaminate.mark_items(docs, items).collect()}
    assert held[1] == [(7, 1.0)] and held[0] == [] and len(held) == docs.count()


def test_short_benchmark_items_are_always_found(spark):
    words = [f"w{i}" for i in range(4000)]  # made up
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "w1 w3 w5 w7"), (3, None)], "doc_id long, text string")
    items = [(i, " ".join(words[i : i + 1 + i % 6])) for i in range(3900)] + [(5000, "w1 w3"), (5001, "w3 w1"), (5002, " ")]
    held = {r.doc_id: {i.item_id for i in r.items_held} for r in decontaminate.mark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert held == {1: set(range(3900)), 2: {5000}, 3: set()}


def test_repeated_line_chunks_keep_their_first_copy(spark):
    shared = "".join(f"line number {i}\n" for i in range(20))  # chunks at its ends may reach beyond it
    given = spark.createDataFrame([(1, shared + "own"), (2, shared), (3, None), (4, "line number 0\n"), (5, "")], "doc_id long, text string")
    found = as_dict(lines.remove_repeated(given))
    assert found[1] == (shared + "own", 0) and found[3] == (None, 0) and found[4] == ("line number 0\n", 0) and found[5] == ("", 0)
    left, removed = found[2]
    assert removed >= 12 and left.count("\n") == 20 - removed and set(left.split("\n")) <= set(shared.split("\n"))


def test_repeated_runs_of_lines_go_whatever_stands_around_them(spark):
    rng = random.Random(4)
    texts: dict[int, str] = {}
    for i in range(150):  # made up: few distinct lines, so that runs of two to five recur in other surroundings
        texts[i] = "\n".join(f"line {min(rng.randrange(60), rng.randrange(60))}" + rng.choice(["", "", "\n"]) for _ in range(rng.randint(1, 12))) + rng.choice(["", "\n"])
    first: dict[str, tuple[int, int]] = {}
    want = {}
    for i, text in texts.items():
        rows = text.splitlines(keepends=True)
        full, gone = [j for j, row in enumerate(rows) if row.strip()], set()
        for a, b in zip(full, full[1:], strict=False):
            doc, last = first.setdefault("".join(rows[a : b + 1]).removesuffix("\n"), (i, b))
            if doc < i or a > last:
                gone.update(range(a, b + 1))
        if gone.issuperset(full):
            gone = set(range(len(rows)))
        want[i] = ("".join(row for j, row in enumerate(rows) if j not in gone), len(gone))
    assert sum(0 < v[1] < 5 for v in want.values()) > 20
    assert as_dict(lines.remove_repeated(spark.createDataFrame([*texts.items()], "doc_id long, text string"))) == want


def test_copies_of_documents_go_with_their_first_line(spark):
    rng = random.Random(6)
    bodies = ["".join(f"body {i}, line {j}, {rng.random()}\n" for j in range(rng.randint(3, 6))) for i in range(40)]  # made up
    found = as_dict(lines.remove_repeated(spark.createDataFrame([*enumerate(bodies + bodies)], "doc_id long, text string")))
    assert found == {i: (bodies[i], 0) if i < 40 else ("", bodies[i - 40].count("\n")) for i in range(80)}


def test_quality_measures(docs):
    for r in quality.apply_policy(quality.ledger(docs)).collect():
        w = (dict(made_up())[r.doc_id] or "").encode().split()
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_copies_follow_target_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"))
    counts = as_dict(mixing.replicate(docs, {"a": 1, "b": 3}).groupBy("source").count())
    assert abs(counts["a"][0] - 1500) < 150 and abs(counts["b"][0] - 4500) < 250


def test_likelihoods_of_one_word_texts_add_up_to_one():
    rng = np.random.default_rng(0)
    model = hidden_markov.Model.random(1)
    counts = rng.integers(1, 9, hidden_markov.CLASSES)  # one known word in each class
    total, known = counts.sum() + len(counts), np.ones(len(counts), bool)
    inside = hidden_markov.log_likelihood(model, (counts + 1) / total, np.arange(len(counts)), known, np.arange(len(counts) + 1))
    assert np.isclose((10**inside * (counts + 1) / (total + 1)).sum() + 1 / (total + 1), 1)


def test_models_tell_made_up_texts_apart(spark):
    # Invented for the test: one letter set for each language, one word that marks a text as toxic.
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choices(letters, k=5))
    texts = [(i, " ".join(word("abcd" if i % 2 else "efgh") for _ in range(30)) + (" badword" if i % 3 == 0 else ""), "xy"[i % 2], int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None, None, None), (301, "12 !", "x", None)], "doc_id long, text string, lang string, toxic int")
    found = as_dict(languages.identify(docs, languages.profiles(docs.where("doc_id < 200")), ["doc_id"]))
    assert all(found[i][0] == lang for i, _, lang, _ in texts) and found[300][0] == found[301][0] == "und"
    model = toxicity.fit(docs.where("doc_id < 200"), docs.select("doc_id", "toxic"))
    scores = as_dict(toxicity.score(docs, model, ["doc_id"]))
    assert all((scores[i][0] >= toxicity.THRESHOLD) == bool(toxic) for i, _, _, toxic in texts)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert languages.profiles(none) == {} and toxicity.fit(none, none.selectExpr("doc_id", "1 AS toxic")) is None
    for result in (
        passages.remove_recurring(none), substrings.remove_copied(none), near_duplicates.group(none), lines.remove_repeated(none), quality.ledger(none),
        mixing.replicate(none), languages.identify(none, {}), toxicity.score(none, None), hidden_markov.score(none, F.lit(True)),
        decontaminate.mark_items(none, none.selectExpr("doc_id AS item_id", "text")),
    ):
        assert result.count() == 0


def test_pipeline_stages_return_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/sf0.001").schema == docs.schema


@pytest.mark.parametrize("names", [["toxicity", "items_held", "a.b"], ["Toxicity", "N_lines_removed", "rest"]])
def test_pipeline_keeps_columns_of_any_name(spark, data_root, names):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60)
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, f"{data_root}/sf0.001")
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_forward_recursion_equals_a_sum_over_all_state_paths():
    rng = np.random.default_rng(4)
    model = hidden_markov.Model.random(2)
    model.draw[:] = rng.dirichlet(np.ones(hidden_markov.CLASSES), hidden_markov.STATES).T
    model.follow[:] = rng.dirichlet(np.ones(hidden_markov.STATES), hidden_markov.STATES)
    begins, classes = np.array([0, 1, 5, 8]), rng.integers(0, hidden_markov.CLASSES, 8)
    got = hidden_markov.log_likelihood(model, np.ones(hidden_markov.CLASSES), classes, np.ones(8, bool), begins)
    for text, (a, b) in enumerate(itertools.pairwise(begins)):
        total = 0.0
        for path in itertools.product(range(hidden_markov.STATES), repeat=int(b - a)):
            chance = model.first[path[0]] * np.prod([model.follow[i, j] for i, j in itertools.pairwise(path)])
            total += chance * np.prod([model.draw[c, state] for c, state in zip(classes[a:b], path, strict=True)])
        assert np.isclose(got[text], np.log10(total))
    assert np.isclose(hidden_markov.expected(model, classes, begins)[-1], got.sum())
