"""Score texts with a hidden Markov model over a corpus's own vocabulary.

Each token is drawn in two steps: a latent state draws one of a fixed number
of classes, into which words are hashed, and the class draws the word by its
share in the corpus.  Baum-Welch learns how states follow each other and
which classes they draw; tasks add up the expected counts of their own
texts, and Spark adds up those of all tasks.  The scaled forward recursion
gives the exact probability of a text over all state sequences.

A text's tokens are its words, A-Z in lower case, and one end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import stored
from tarmac.llm.tally import SENT, _unpacked, dealt, received, sent, totals
from tarmac.llm.words import Texts, Words, mix, slices

STATES = 8
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
#: In training, longer texts are learned from as several sequences of this many tokens.
SEQUENCE = 256
#: Training ends when a round adds less than this to the log10 probability of a token, or after so many rounds.
SETTLED, MOST_ROUNDS = 0.002, 40
END = mix(np.array([0xE4D], np.uint64))[0]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, and where each text's begin; the last entry is the total."""
    words = Words.of(Texts.of(column, lower=True))
    n = len(column)
    out = np.full(len(words.hashes) + n, END)
    out[np.arange(len(words.hashes)) + words.text_of] = words.hashes
    return out, words.offsets + np.arange(n + 1)


def classes_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


@dataclass
class Model:
    """Probabilities of the first state, of the next one, and of a class (rows) in a state."""

    first: np.ndarray
    follow: np.ndarray
    draw: np.ndarray

    @classmethod
    def random(cls, seed: int) -> Model:
        rng = np.random.default_rng(seed)
        draw = rng.random((CLASSES, STATES)) + 0.5
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), draw / draw.sum(0))

    @classmethod
    def of(cls, counts: np.ndarray) -> Model:
        """From expected counts, laid out as by ``expected``; a little is added to each."""
        first, follow, draw, _ = np.split(counts, np.cumsum([STATES, STATES**2, CLASSES * STATES]))
        follow, draw = follow.reshape(STATES, STATES) + 0.1, draw.reshape(CLASSES, STATES) + 0.01
        return cls((first + 0.1) / (first + 0.1).sum(), follow / follow.sum(1, keepdims=True), draw / draw.sum(0))


def _by_length(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the sequences, longest first, and how many are longer than t for each t."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))
    return begins[:-1][order], longer[longer > 0]


def expected(model: Model, classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Baum-Welch's expected counts over sequences of up to SEQUENCE tokens cut from the texts, and their log10 probability."""
    lengths = np.diff(begins)
    cuts = np.repeat(begins[:-1], -(-lengths // SEQUENCE))
    number = np.arange(len(cuts)) - np.searchsorted(cuts, cuts)
    starts, longer = _by_length(np.append(cuts + number * SEQUENCE, begins[-1]))
    ahead, scale = np.empty((len(classes), STATES)), np.empty(len(classes))
    before = np.broadcast_to(model.first, (len(starts), STATES))
    for t, n in enumerate(longer):
        at = starts[:n] + t
        now = (before[:n] @ model.follow if t else before) * model.draw[classes[at]]
        scale[at] = now.sum(1)
        before = ahead[at] = now / scale[at][:, None]
    share, follow = ahead, np.zeros((STATES, STATES))
    behind = np.ones((len(starts), STATES))
    for t in range(len(longer) - 1, 0, -1):
        at = starts[: longer[t]] + t
        part = behind[: longer[t]] * model.draw[classes[at]] / scale[at][:, None]
        follow += ahead[at - 1].T @ part * model.follow
        share[at] = ahead[at] * behind[: longer[t]]
        behind[: longer[t]] = part @ model.follow.T
    share[starts] = ahead[starts] * behind
    draw = np.stack([np.bincount(classes, share[:, k], CLASSES) for k in range(STATES)], 1)
    return np.concatenate([share[starts].sum(0), follow.ravel(), draw.ravel(), [np.log10(scale).sum()]])


def fit(docs: DataFrame, seed: int = 11) -> Model:
    """Learn from every ``text`` by rounds of Baum-Welch over all of them, until their probability settles."""

    def classify(batches):
        for part in slices(batches):
            hashes, begins = tokens(part["text"])
            yield pa.RecordBatch.from_pydict({"classes": [classes_of(hashes).astype(np.uint16).tobytes()], "begins": [begins.astype(np.int64).tobytes()]})

    sequences = stored(docs.select("text").mapInArrow(classify, "classes binary, begins binary"), "hidden_markov")
    model, before = Model.random(seed), -np.inf
    for _ in range(MOST_ROUNDS):
        counts = _all_expected(sequences, model)
        model = Model.of(counts)
        mean = counts[-1] / max(1.0, counts[STATES + STATES**2 : -1].sum())
        if mean - before < SETTLED:
            break
        before = mean
    return model


def _all_expected(sequences: DataFrame, model: Model) -> np.ndarray:
    """The expected counts of all tasks, added up by Spark: one value for each parameter."""
    given, size = (model.first, model.follow, model.draw), STATES + STATES**2 + CLASSES * STATES + 1

    def count(batches):
        total = np.zeros(size)
        for batch in batches:
            for classes, begins in zip(batch["classes"], batch["begins"], strict=True):
                total += expected(Model(*given), np.frombuffer(classes.as_buffer(), np.uint16).astype(np.int64), np.frombuffer(begins.as_buffer(), np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "value": total})

    found = sequences.mapInArrow(count, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    counts = np.zeros(size)
    counts[found["place"].to_numpy(int)] = found["value"]
    return counts


def log_likelihood(model: Model, factor: np.ndarray, classes: np.ndarray, known: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each text's log10 probability, apart from that of its tokens within their classes.

    ``factor`` divides a class's probability; a token that is not known says
    nothing about the state.
    """
    order = np.argsort(-np.diff(begins), kind="stable")
    starts, longer = _by_length(begins)
    ratio = np.concatenate([model.draw / factor[:, None], np.ones((1, STATES))])
    drawn = np.where(known, classes, CLASSES)
    total = np.zeros(len(starts))
    state = np.broadcast_to(model.first, (len(starts), STATES))
    for t, n in enumerate(longer):
        now = (state[:n] @ model.follow if t else state) * ratio[drawn[starts[:n] + t]]
        size = now.sum(1)
        total[:n] += np.log10(size)
        state = now / size[:, None]
    out = np.empty(len(total))
    out[order] = total
    return out


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of those for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (log10 probability if each token
    were drawn alone, by its count in training texts plus one) and ``score``
    (log10 probability under the hidden Markov model).  Both spread the same
    total over the known words and one unknown word.  A null or empty text
    has one token, its end.  Repeated rows are scored and learned from each.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    sharded, shards = dealt(rows)
    buckets = max(1, shards // 4)

    def count(group: pa.Table) -> pa.Table:
        found, begins = tokens(group["text"])
        keys, place = np.unique(found, return_inverse=True)
        learned = np.repeat(group["learn"].to_numpy(), np.diff(begins))
        return sent(group["shard"][0].as_py(), keys, np.bincount(place[learned], minlength=len(keys)), buckets)

    counts = stored(totals(sharded.groupBy("shard").applyInArrow(count, SENT)), "hidden_markov")

    def by_class(batches):
        sums = np.zeros((2, CLASSES))
        for batch in batches:
            for total, keys in zip(batch["totals"].to_pylist(), batch["keys"].to_pylist(), strict=True):
                classes = np.frombuffer(keys, np.uint16) >> (16 - CLASS_BITS)
                n = _unpacked(total, len(classes))
                sums += np.bincount(classes, n, CLASSES), np.bincount(classes, n > 0, CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "n": sums[0], "words": sums[1]})

    sizes = counts.where("shard = -1").select("totals", "keys").mapInArrow(by_class, "class long, n double, words double").groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).orderBy("class").toPandas()
    n, vocabulary = (int(sizes[c].sum()) for c in ("n", "words"))
    each = np.zeros(CLASSES)
    each[sizes["class"].to_numpy(int)] = sizes["n"] + sizes["words"]
    # What a state draws leaves out the unknown word's share, as the classes' own sizes do.
    factor = np.maximum(each, 1) / max(1, n + vocabulary)
    model = fit(rows.where("learn"))
    draw = np.where(each[:, None] > 0, model.draw, 0)
    sent_model = docs.sparkSession.sparkContext.broadcast((model.first, model.follow, draw / np.maximum(draw.sum(0), 1e-300), factor))

    def rate(group: pa.Table, answers: pa.Table) -> pa.Table:
        first, follow, draw, factor = sent_model.value
        found, begins = tokens(group["text"])
        keys, place = np.unique(found, return_inverse=True)
        count = received(answers, keys, buckets)[place]
        sums = lambda x: np.diff(np.append(0.0, np.cumsum(x))[begins])
        base = np.add.reduceat(np.log10((count + 1) / (n + vocabulary + 1)), begins[:-1])
        hidden = log_likelihood(Model(first, follow, draw), factor, classes_of(found), count > 0, begins)
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "n_tokens": np.diff(begins),
                "n_known": sums(count > 0).astype(np.int64),
                "train_tokens": np.full(group.num_rows, n),
                "base_score": base,
                "score": base + hidden,
            }
        )

    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")] + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")])
    return sharded.groupBy("shard").cogroup(counts.where("shard >= 0").groupBy("shard")).applyInArrow(rate, schema)
