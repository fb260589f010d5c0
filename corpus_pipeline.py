"""Cleans a corpus of documents and encodes it: each stage reads what the one before it kept.

Stages take ``(spark, docs, tables_dir)``, where ``docs`` has at least
``doc_id``, ``text``, ``lang`` and ``n_chars``. All but the last keep those columns and
any others; rows without an id, empty texts and repeated rows pass through
every stage unless its own rule rejects them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import bpe_codec, decontamination, language_id, line_dedup, similarity_join
from wxlake.llm.columns import free_names, read_table
from wxlake.workspace import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fills in missing languages, and drops documents in which none can be told: those that are null or have no letter."""
    names, prototypes = language_id.learn_prototypes(docs)
    (found,) = free_names(docs, "found_language")
    marked = docs.withColumn(found, language_id.language(F.col("text"), names, prototypes))
    kept = marked.where(~F.col(f"{found}.lang").eqNullSafe(language_id.UNDETERMINED))
    return kept.withColumn("lang", F.coalesce("lang", f"{found}.lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines that an earlier document has, and documents of which nothing but blanks remains."""
    kept = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.BLANKS)) != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each class of near copies."""
    (rejected,) = free_names(docs, "rejected_id")
    copies = similarity_join.near_copies(docs).where("doc_id != class_id").select(F.col("doc_id").alias(rejected)).distinct()
    return docs.join(copies, docs["doc_id"] == copies[rejected], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    found = decontamination.leaks(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: ``doc_id``, ``token_ids``, ``decoded_text``."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return bpe_codec.encode_and_decode(docs, vocabulary).select("doc_id", "token_ids", "decoded_text")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
