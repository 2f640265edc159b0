"""From raw documents to sharded training data: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.llm.decontamination import without_leaks
from feedworks.llm.mixing import mix_sources
from feedworks.llm.near_duplicates import without_near_duplicates
from feedworks.llm.quality import good_documents
from feedworks.llm.sharding import shard_rows
from feedworks.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, corpus_table(spark, base, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, corpus_table(spark, base, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mix the sources to their target weights; documents of small sources are repeated."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Shuffle the mix into shards; the rows get their shard and slot."""
    return shard_rows(docs, ["doc_id", "text"])


#: Name and function of each stage; each one reads what the one before it has written.
STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under ``base`` and return the sharded mix."""
    docs = corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name}")
    return docs
