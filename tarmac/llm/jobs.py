"""Corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import conversations as conversation_repair
from tarmac.llm import decontaminate, divergence, hidden_markov, languages, lines, mixing, near_duplicates, passages, quality, substrings, token_ids, toxicity
from tarmac.llm.rows import is_in_fold
from tarmac.session import new_work_dir


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the latest policy."""
    return quality.apply_policy(quality.ledger(_read(spark, tables_dir, "documents")))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources brought closer to equal shares, in random order."""
    return mixing.replicate(_read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = _read(spark, tables_dir, "documents")
    held_out = is_in_fold("doc_id", 4, 2)
    known = languages.profiles(docs.where(~held_out))
    found = languages.identify(docs, known, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels in three of four folds."""
    docs = _read(spark, tables_dir, "documents")
    held_out = is_in_fold("doc_id", 4, 2)
    model = toxicity.fit(docs.where(~held_out), _read(spark, tables_dir, "labels"))
    score = F.col("toxicity")
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its containment."""
    found = decontaminate.mark_items(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("items_held").alias("item")).select("doc_id", "item.*")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return lines.remove_repeated(_read(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines_removed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, similar by 85 percent or more; the smallest id stays."""
    groups = near_duplicates.group(_read(spark, tables_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def recurring_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words without passages of 35 or more that recur, as counts and a digest."""
    left = passages.remove_recurring(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of six of seven folds."""
    docs = _read(spark, tables_dir, "documents")
    held_out = is_in_fold("doc_id", 7, 2)
    return hidden_markov.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def copied_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes without strings of 50 or more that an earlier one has, as counts and a digest."""
    left = substrings.remove_copied(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("body", 256).alias("kept_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation and its cheapest repair, with a digest of the repaired turns."""
    found = conversation_repair.repair(turns, conversations)
    text = F.array_join(F.expr("transform(repaired, t -> concat(t.role, ':', t.text))"), "\n")
    return found.select(*(c for c in found.columns if c != "repaired"), F.sha2(text, 256).alias("repaired_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source differs from the others of its language, and by which terms."""
    return divergence.audit(_read(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum, as read back from the corpus's files of token ids.

    ``tokenizer`` is the path of a tokenizer's definition, by default that of
    the 50,000-word byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    definition = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text()
    docs, path = _read(spark, tables_dir, "documents"), new_work_dir(spark, "token_ids")
    token_ids.write(docs, definition, path)
    found = token_ids.read(spark, path, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
