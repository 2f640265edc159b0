"""Reading the corpus tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.session import run_folder
from feedworks.sources.tables import table_path

#: Words are runs of characters other than ASCII white space (Java and Python regex alike).
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, pages, embeddings, benchmark) stored as Parquet."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation and no step runs twice.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
