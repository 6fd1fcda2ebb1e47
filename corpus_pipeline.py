"""From raw documents to training shards, in five stages.

Toxic documents are rejected, near copies reduced to one document each, documents with
benchmark items removed, languages brought to their wanted parts of all tokens by
repeating documents of the rarer ones, and the rest dealt to even shards. Every stage
reads the table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.llm import decontamination, mixing, sharding, simhash, toxicity
from intervalflow.llm.common import read_table, small_side, stored
from intervalflow.llm.jobs import LANGUAGE_SHARES, SHARDS


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't in the first column of ``rejected``. Documents without an id stay."""
    removed = small_side(stored(rejected.select(F.col(rejected.columns[0]).alias("removed_id")).distinct(), "rejected"))
    return documents.join(removed, documents["doc_id"] == removed["removed_id"], "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity score under one half."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, docs["text"]) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash.simhash_components(docs, shingle_words=4, radius=4)
    return without(docs, groups.where("id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without(docs, decontamination.contaminated(docs, read_table(spark, folder, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that languages reach their parts of all tokens; none is dropped."""
    _, mix = mixing.mix_to_targets(docs, LANGUAGE_SHARES, class_column="lang", keep_all=True)
    copies = F.greatest(F.lit(1), mixing.copies_of(mix.rate_of_text(docs["text"]), docs["doc_id"]))
    repeated = F.explode(F.sequence(F.lit(1), copies))
    return docs.select([docs[f"`{c}`"] for c in docs.columns] + [repeated.alias("copy number")]).select([f"`{c}`" for c in docs.columns])


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.balanced_shards(docs, SHARDS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
