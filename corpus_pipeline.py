"""Turn a folder's raw documents into a training corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, lines, mixing, near_duplicates, toxicity
from tarmac.llm.rows import column
from tarmac.llm.storage import stored


# Every stage returns the columns it was given, whatever their names.  A null text counts as an empty
# one; rows that repeat an id are judged each by their own text; an empty table stays empty.

def _text_and_rest(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id``, ``text`` and a struct of the other columns, whose names then can't clash with added ones."""
    return docs.select("doc_id", "text", F.struct(*(column(c) for c in docs.columns if c != "text")).alias("rest"))


def _columns_of(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows of ``_text_and_rest``, some of them changed."""
    values = {"text": F.col("text")} | changed
    return found.select(*(values.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = toxicity.fit(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _columns_of(docs, toxicity.score(_text_and_rest(docs), model).where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those left with nothing go."""
    left = lines.remove_repeated(_text_and_rest(docs)).where("n_lines_removed = 0 OR text != ''")
    return _columns_of(docs, left, n_chars=F.when(F.col("n_lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("rest.n_chars")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    spare = near_duplicates.group(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*map(column, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = decontaminate.mark_items(_text_and_rest(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _columns_of(docs, marked.where(F.size("items_held") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out to bring sources closer to equal shares, in random order."""
    return mixing.replicate(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
