"""Score texts for toxicity with logistic regression trained by FTRL-proximal.

Features are hashed words, neighbouring pairs and pairs with a word between
them; each counts once per text.  Per-coordinate learning rates suit rare
and frequent features alike, and L1 regularisation leaves few non-zero
weights, so that the model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.rows import add_columns
from tarmac.llm.words import LOWER, Texts, Words, distinct_per_text, mix, slices

BITS = 20
#: Labelled documents to fit on, at most: training takes one task, so its work is bounded.
LARGEST_SAMPLE = 20_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 8.0, 1.0
THRESHOLD = 0.3

_IS_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_FOLDED = np.where(_IS_MARK, 32, LOWER).astype(np.uint8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As text positions and feature numbers, repeats included; ASCII punctuation parts words."""
    texts = Texts.of(column)
    words = Words.of(Texts(_FOLDED[texts.data], texts.offsets))
    owner, h, end = words.text_of, words.hashes, np.repeat(words.offsets[1:], words.counts)
    at, found = [owner], [h]
    for gap in (1, 2):
        first = np.flatnonzero(np.arange(len(h)) + gap < end)
        at.append(owner[first])
        found.append(mix(h[first] * np.uint64(2 * gap + 1) + h[first + gap]))
    return np.concatenate(at), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Model:
    """Non-zero weights by feature, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        dense = np.zeros(1 << BITS, np.float64)
        dense[self.index] = self.weight
        at, found = features(column)
        counts = dense[found] != 0
        at, found = distinct_per_text(at[counts], found[counts])
        return 1 / (1 + np.exp(-self.bias - np.bincount(at, dense[found], minlength=len(column))))


def train(rows: list[tuple[np.ndarray, int]]) -> Model:
    """Fit on pairs of distinct features and label, in the order given, several times over."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    weigh = lambda z, n: np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    for _ in range(EPOCHS):
        for found, label in rows:
            zi, ni = z[found], n[found]
            w = weigh(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[found] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[found] = ni + g * g
    w = weigh(z, n)
    index = np.flatnonzero(w[:-1])
    return Model(index, w[index], float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, largest_sample: int = LARGEST_SAMPLE, seed: int = 5) -> Model | None:
    """Learn from documents with a ``toxic`` label of 0 or 1; None where there are none.

    Beyond ``largest_sample`` labelled documents, a sample of about that many
    is taken by hashed id, the same on every run.
    """
    marked = labels.where("toxic IN (0, 1)").select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, largest_sample / max(1, chosen.count()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    sample = docs.select("doc_id", "text").join(marked.where(draw < share), "doc_id")

    def run(batches):
        rows = []
        for part in slices(batches):
            at, found = distinct_per_text(*features(part["text"]))
            cuts = np.searchsorted(at, np.arange(part.num_rows + 1))
            for i, (key, label) in enumerate(zip(part["doc_id"].to_pylist(), part["toxic"].to_pylist(), strict=True)):
                rows.append((str(key), np.append(found[cuts[i] : cuts[i + 1]], 1 << BITS), label))
        rows.sort(key=lambda r: r[0])  # the same order on every run, then a random one
        if rows:
            model = train([rows[i][1:] for i in np.random.default_rng(seed).permutation(len(rows))])
            yield pa.RecordBatch.from_pydict({"index": np.append(model.index, -1), "weight": np.append(model.weight, model.bias)})

    learned = sample.repartition(1).mapInArrow(run, "index long, weight double").toPandas()
    if learned.empty:
        return None
    index, weight = learned["index"].to_numpy(), learned["weight"].to_numpy()
    return Model(index[index >= 0], weight[index >= 0], float(weight[index < 0][0]))


def score(docs: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; a null text scores like an empty one.

    Without a model every score is 0.  An input column named ``toxicity`` is
    replaced; ``keep`` names the other columns to return.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model and (model.index, model.weight, model.bias))

    def compute(part: pa.Table) -> list[pa.Array]:
        return [pa.array(Model(*sent.value).score(part["text"]) if sent.value else np.zeros(part.num_rows))]

    return add_columns(docs, compute, {"toxicity": T.DoubleType()}, keep)
