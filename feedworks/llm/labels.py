"""Labelled documents: the split into training and held-out rows, and joins that spare the corpus a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import bloom

FOLDS = 5
FILTER_BLOCKS = 65_536


def held_out(doc_id="doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """doc_id and the 0 or 1 in column ``name``, as ``label``, of the rows that models may learn from."""
    return labels.select("doc_id", F.col(name).alias("label")).filter(~held_out() & F.col("label").isin(0, 1))


def likely_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents and few others, as doc_id and text.

    A 4 MB Bloom filter of the labelled ids picks them without a shuffle, so that a
    join with the labels moves little more than what they need.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        bloom.build(labels.select(F.xxhash64("doc_id").alias("hash")), FILTER_BLOCKS))

    @F.pandas_udf("boolean")
    def labelled(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(bloom.may_contain(table.value, part.to_numpy()))

    return docs.select("doc_id", "text").filter(labelled(F.xxhash64("doc_id")))
