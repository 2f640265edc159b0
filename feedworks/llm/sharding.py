"""Reproducible shuffle of a corpus into equally long shards.

Rows get global numbers 0..n-1 in an order that depends on their content only.
A Feistel network permutes those numbers, so the place of a row in the shuffled
corpus, and with it its shard and slot, can be computed from its number alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.tables import corpus_table

SHARDS = 24
SEED = 20_260_803
ROUNDS = 6


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixing function (multiply and shift), the round function of the network."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """Map row numbers 0..n-1 one to one onto 0..n-1.

    The network works on the smallest even number of bits that holds n - 1. A
    result outside 0..n-1 is permuted again until it falls inside (cycle
    walking), which keeps the mapping one to one; fewer than four walks are
    expected.
    """
    half = np.uint64(max(1, math.ceil(max(n - 1, 1).bit_length() / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(seed * 1_000_003 + i * 7_919) % 2**63 for i in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (_scramble(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, by: list[str], n: int, name: str = "row_number") -> DataFrame:
    """Number the n rows of ``df`` from 0 without gaps, in an order set by the columns ``by``.

    Rows are dealt by hash into about 4 * sqrt(n) buckets, numbered within their
    bucket and shifted by the rows in earlier buckets. The table of shifts has one
    row per bucket (400,000 for 10 billion rows), which bounds its broadcast. Rows
    equal in every column of ``by`` share a bucket and are interchangeable.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(4 * math.isqrt(n) + 1))
    shifts = (df.groupBy(bucket.alias("_bucket")).count()
              .select("_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*by))
    return (df.withColumn("_bucket", bucket).join(F.broadcast(shifts), "_bucket")
            .withColumn(name, place + F.col("_before") - 1).drop("_bucket", "_before"))


def shard_rows(df: DataFrame, by: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps) to every row.

    Shards differ by one row at most. The same rows, seed and shard count give the
    same places on every run, however the input is split. ``by`` should identify a
    row; rows equal in it swap places among themselves only. Nulls are values like
    any other, repeated rows keep a place each, an empty table stays empty, and
    input columns named shard or slot are replaced.
    """
    n = df.count()

    @F.pandas_udf("long")
    def shuffled(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(permute(part.to_numpy(), n, seed))

    placed = number_rows(df.drop("shard", "slot"), by, n, "_row").withColumn("_place", shuffled("_row"))
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_row", "_place"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and text checksum.

    ``law`` says what the shards promise: row counts at most one apart, so adding a
    shard moves rows between all of them and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = corpus_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, rows.columns).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
