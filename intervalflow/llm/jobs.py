"""Corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.llm import decontamination, embeddings, fill_in_middle, language, lines, mixing, quality, sharding, simhash, text_classes, token_files, toxicity
from intervalflow.llm.common import read_table
from intervalflow.session import new_run_dir

SHARDS = 8
#: Wanted parts of all tokens by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.simhash_components(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal counts that keep equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, also with other numbers or names."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    return lines.without_repeated_passages(read_table(spark, folder, "documents"))


def held_out(id_column: str) -> Column:
    """One row in five, by a checksum of its id, never used for fitting."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the labelled rows that aren't held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    model = toxicity.train(documents, labels)
    return documents.select(
        "doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that languages reach their parts of all tokens."""
    members, mix = mixing.mix_to_targets(read_table(spark, folder, "documents"), LANGUAGE_SHARES, class_column="lang")
    rate = mix.rate(F.col("p"))
    return members.select(F.col("id").alias("doc_id"), "tokens", F.col("p").alias("domain_probabilities"), rate.alias("rate"), mixing.copies_of(rate, F.col("id")).alias("copies"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with letter statistics learned from documents of known language."""
    classes = text_classes.train_classes(read_table(spark, folder, "documents"), class_column="lang")
    return language.identify_languages(read_table(spark, folder, "pages"), classes)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files.

    The tokenizer's file is looked for in the folder that TOKENIZER_DIR names.
    """
    target = new_run_dir(spark, "token-files")
    found = token_files.tokenized_documents(
        read_table(spark, folder, "documents"), target, tokenizer_path=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2
    )
    return found.withColumnRenamed("id", "doc_id")


def documents_with_moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, part lengths and checksums of every document, with the middle of half of them moved to the end."""
    return fill_in_middle.documents_with_moved_middles(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(read_table(spark, folder, "documents"))
