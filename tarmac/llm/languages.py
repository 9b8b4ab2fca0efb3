"""Tell the language of texts with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a
row are bound into one vector by multiplying theirs, shifted by their place;
the vectors of all texts of a language are bundled into its profile by
adding them.  A text gets the language whose profile has the largest cosine
with the sum of its own vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.rows import add_columns
from tarmac.llm.words import Texts, slices

DIMENSIONS = 4096
NONE = "und"


_letters: dict[int | None, np.ndarray] = {}


def _is_letter() -> np.ndarray:
    if None not in _letters:
        _letters[None] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters[None]


def _letter(code: int) -> np.ndarray:
    """The random vector of a code point; it depends on nothing else."""
    if code not in _letters:
        _letters[code] = np.random.default_rng((7, code)).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return _letters[code]


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct letter triples (as three code points each), then text position and triple of each occurrence.

    Letters are lower-cased; other characters count as one space between words, and a
    text starts and ends with one.
    """
    texts = Texts.of(pc.utf8_lower(column))
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    places = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    n, lengths = len(places) - 1, np.diff(places)
    padded = np.zeros(len(codes) + 2 * n, np.int64)
    padded[np.arange(len(codes)) + 2 * np.repeat(np.arange(n), lengths) + 1] = np.where(_is_letter()[codes], codes, 0)
    owner = np.repeat(np.arange(n), lengths + 2)
    keep = np.ones(len(padded), bool)
    keep[1:] = (padded[1:] != 0) | (padded[:-1] != 0) | (owner[1:] != owner[:-1])
    padded, owner = padded[keep], owner[keep]
    alphabet = np.flatnonzero(np.bincount(padded, minlength=1))
    dense, size = np.searchsorted(alphabet, padded), len(alphabet)
    whole = owner[2:] == owner[:-2]
    found, at = ((dense[:-2] * size + dense[1:-1]) * size + dense[2:])[whole], owner[2:][whole]
    if size**3 <= 1 << 24:
        distinct = np.flatnonzero(np.bincount(found, minlength=1))
        number = np.zeros(size**3, np.int64)
        number[distinct] = np.arange(len(distinct))
        found = number[found]
    else:
        distinct, found = np.unique(found, return_inverse=True)
    triples = alphabet[np.stack([distinct // size**2, distinct // size % size, distinct % size], 1)]
    return triples, at, found


def bound(triples: np.ndarray) -> np.ndarray:
    """The bound vector of each letter triple."""
    letters, place = np.unique(triples, return_inverse=True)
    vectors = np.stack([_letter(int(c)) for c in letters])
    a, b, c = place.reshape(-1, 3).T
    return np.roll(vectors, 2, 1)[a] * np.roll(vectors, 1, 1)[b] * vectors[c]


def _blocks(n: int, size: int = 2048):
    return [slice(i, i + size) for i in range(0, n, size)]


def profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each non-null ``lang``, from all its texts.

    Tasks add up the vectors of their own texts first, so what is shuffled
    depends on tasks and languages, not on texts.
    """

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches):
            triples, at, found = trigrams(part["text"])
            langs = part["lang"].chunk(0).dictionary_encode()
            names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            if not len(found):
                continue
            counts = np.bincount(lang_of[at] * len(triples) + found, minlength=len(names) * len(triples)).reshape(len(names), -1)
            for block in _blocks(len(triples)):
                for name, vector in zip(names, counts[:, block].astype(np.float32) @ bound(triples[block]).astype(np.float32), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS), "value": np.round(vector)})

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = parts.mapInArrow(bundle, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    whole = sums.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("profile"))
    return {r["lang"]: np.array(r["profile"]) for r in whole.orderBy("lang").collect()}


def identify(docs: DataFrame, known: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``.

    The score is the best cosine's share of all positive ones, from 0 to 1.
    A text without a letter, or any text where no profile is known, gets
    ``und`` and 0; of equal cosines the first language by name wins.  Input
    columns with these two names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        (sorted(known), np.stack([known[k] / (np.linalg.norm(known[k]) or 1) for k in sorted(known)]).astype(np.float32) if known else None)
    )

    def compute(part: pa.Table) -> list[pa.Array]:
        names, unit = sent.value
        triples, at, found = trigrams(part["text"])
        if not names or not len(found):
            return [pa.array([NONE] * part.num_rows), pa.array(np.zeros(part.num_rows))]
        # The text's own length divides every cosine alike, so products with the profiles suffice.
        near = np.concatenate([bound(triples[b]).astype(np.float32) @ unit.T for b in _blocks(len(triples))])
        total = np.stack([np.bincount(at, near[found, k], minlength=part.num_rows) for k in range(len(names))], 1)
        best, some = total.argmax(1), np.bincount(at, minlength=part.num_rows) > 0
        above = np.maximum(total, 0)
        share = np.divide(above.max(1), above.sum(1), out=np.zeros(len(above)), where=above.sum(1) > 0)
        return [pa.array([names[i] if s else NONE for i, s in zip(best, some, strict=True)]), pa.array(np.where(some, share, 0.0))]

    return add_columns(docs, compute, {"lang_pred": T.StringType(), "lang_score": T.DoubleType()}, keep)
