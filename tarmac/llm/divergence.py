"""Find what sets each source of a language apart from its other sources.

A term's share of a group is its count there plus one over the total plus
the vocabulary, in parts of ``SCALE``.  How far two shares differ depends on
the two counts alone, so terms are put into cells by their counts, and the
difference is worked out once for each cell: sums multiply it by the number
of terms in the cell, and rankings order the cells first and spell out only
the terms of those that reach the ranks asked for.  All arithmetic is on
whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import LOWER, Texts, slices

SCALE = 1_000_000_000
#: Documents of a language that a term must be in to count, and ranks reported for terms.
LEAST_DOCUMENTS, RANKS = 3, 200
#: Letters A to Z and every character beyond ASCII.
IS_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])


def _terms(texts: Texts) -> tuple[np.ndarray, pa.DictionaryArray]:
    """For every term of the texts: the position of its text, and the term."""
    inside = IS_LETTER[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    letters = np.append(0, np.cumsum(inside))
    offsets = np.append(letters[starts], letters[-1])
    body = LOWER[texts.data[inside]]
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body))
    return np.searchsorted(texts.offsets, starts, "right") - 1, terms.dictionary_encode()


def _count(batches):
    """Occurrences and documents of each term by language and source, for one run of texts at a time."""
    for part in slices(batches):
        owner, terms = _terms(Texts.of(part["text"]))
        if not len(owner):
            continue
        group = pa.array([f"{len(a)},{a}{b}" for a, b in zip(part["lang"].to_pylist(), part["source"].to_pylist(), strict=True)]).dictionary_encode()
        _, example = np.unique(group.indices.to_numpy(), return_index=True)
        term, n = terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
        in_text, times = np.unique(owner * n + term, return_counts=True)
        cell = group.indices.to_numpy().astype(np.int64)[in_text // n] * n + in_text % n
        cells, place = np.unique(cell, return_inverse=True)
        rows = pa.array(example[cells // n])
        yield pa.RecordBatch.from_arrays(
            [
                part["lang"].take(rows).combine_chunks(), part["source"].take(rows).combine_chunks(), terms.dictionary.take(pa.array(cells % n)).cast(pa.string()),
                pa.array(np.bincount(place, times).astype(np.int64)), pa.array(np.bincount(place)),
            ],
            names=["lang", "source", "term", "n", "documents"],
        )


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """A count's share in parts of SCALE, from 1."""
    whole = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", (whole(count) + 1) * F.lit(SCALE).cast("decimal(10,0)"), whole(total) + whole(vocabulary)) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language over all its terms.

    A term in neither source adds to the cell of counts (0, 0).  Those in one
    or both are moved from there, which takes the sources that have a term,
    not all of them; terms with equal counts everywhere are moved together.
    """
    n = F.col("n")
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("n"))
    one = alike.select("lang", "n", F.explode("counts").alias("x")).groupBy("lang", "x.source", F.col("x.n").alias("count")).agg(F.sum("n").alias("n"))
    two = alike.where(F.size("counts") > 1).select("lang", "n", "counts", F.explode("counts").alias("x")).select("lang", "n", "x", F.explode("counts").alias("y")).where("x.source != y.source")
    two = two.groupBy("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"), F.col("x.n").alias("a"), F.col("y.n").alias("b")).agg(F.sum("n").alias("n"))
    others = groups.select("lang", F.col("source").alias("item"))
    moved = lambda df, *cells: df.select("lang", "source", "item", F.inline(F.array(*(F.struct(F.lit(a).cast("long").alias("a") if isinstance(a, int) else a.alias("a"), F.lit(b).cast("long").alias("b") if isinstance(b, int) else b.alias("b"), (sign * n).alias("n")) for a, b, sign in cells))))
    count, a, b = F.col("count"), F.col("a"), F.col("b")
    left = one.join(others, "lang").where("source != item")
    right = one.withColumnRenamed("source", "own").join(others, "lang").where("own != item").select("lang", F.col("item").alias("source"), F.col("own").alias("item"), "count", "n")
    both = groups.select("lang", "source", F.col("vocabulary").alias("n")).join(others, "lang").where("source != item")
    cells = moved(both, (0, 0, 1)).union(moved(left, (count, 0, 1), (0, 0, -1))).union(moved(right, (0, count, 1), (0, 0, -1)))
    cells = cells.union(moved(two, (a, b, 1), (a, 0, -1), (0, b, -1), (0, 0, 1)))
    cells = cells.groupBy("lang", "source", "item", "a", "b").agg(F.sum("n").alias("n")).where("n != 0")
    known = cells.join(groups, ["lang", "source"]).join(groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other")), ["lang", "item"])
    value = _difference(_share(a, F.col("total"), F.col("vocabulary")), _share(b, F.col("other"), F.col("vocabulary")))
    sums = known.groupBy("lang", "source", "item").agg(F.sum(value.cast("decimal(19,0)") * n).cast("long").alias("value"))
    return both.select("lang", "source", "item").join(sums, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _typical(terms: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """The terms that are most over-represented in each source, with their ranks."""
    by_source = terms.select("lang", "term", F.col("n").alias("in_lang"), F.inline("counts"))
    cells = by_source.groupBy("lang", "source", "n", "in_lang").agg(F.count("*").alias("terms"))
    p = _share(F.col("n"), F.col("total"), F.col("vocabulary"))
    q = _share(F.col("in_lang"), F.col("lang_total"), F.col("vocabulary"))
    cells = cells.join(groups, ["lang", "source"]).where(p > q).withColumn("value", _difference(p, q))
    # Cells of equal value share their ranks; few values lie before the last rank asked for.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    order = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC)")
    values = values.withColumn("order", order).where(F.col("order") <= ranks)
    before = F.expr("coalesce(sum(terms) OVER (PARTITION BY lang, source ORDER BY value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    reached = values.withColumn("before", before).where(F.col("before") < ranks).select("lang", "source", "value", "before")
    chosen = cells.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "in_lang", "value", "before")
    spelt = by_source.join(chosen, ["lang", "source", "n", "in_lang"])
    spelt = spelt.withColumn("place", F.expr("row_number() OVER (PARTITION BY lang, source, value ORDER BY term)")).where(F.col("place") <= ranks)
    return spelt.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= ranks).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how far sources differ, and by which terms.

    Terms are runs of letters A-Z, in lower case, and of characters beyond
    ASCII, in at least ``least_documents`` documents of their language.  Part
    ``pair`` has every other source of the language with the summed
    difference of all terms' shares, part ``term`` the terms that a source
    has more of than its language, up to ``ranks``.  A difference is
    ``(p - q)² / q``, cut to a whole number; the largest comes first, then the
    item that sorts first as UTF-8.

    A null text, language or source counts as empty.  Repeated rows count
    each time.  A source without terms still has pairs; without any term in
    the language their value is 0.  Other columns are not read.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    each = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), each)
    terms = stored(terms.where(F.col("documents") >= least_documents).select("lang", "term", "n", "counts"), "divergence")

    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("vocabulary"))
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.fillna(0), "divergence")

    pairs = _pairs(terms, groups)
    pairs = pairs.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"))
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").union(part(_typical(terms, groups, ranks), "term"))
