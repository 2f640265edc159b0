"""Fingerprints of texts that compare like compressors do: by the phrases that Lempel-Ziv parsing finds.

A text is cut into phrases, each the shortest piece not yet in the text's own
dictionary. Texts that would compress well together share many phrases. The
fingerprint keeps the smallest hashes of the phrase set, from which the share of
common phrases of any two texts can be estimated.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from feedworks.llm.tables import corpus_table

#: Hashes in a fingerprint; likeness is mostly off by less than 1 / sqrt(SIZE).
SIZE = 128
#: Bytes of a hash; six make eight characters.
BYTES = 6
#: Texts hashed together.
TEXTS = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def parse(text: bytes) -> np.ndarray:
    """The text's phrases in order, each as 256 times the number of the phrase that it extends, plus its last byte.

    Phrases are numbered from 1; 0 is the empty one.
    """
    known: dict[int, int] = {}
    at = new = 0
    for byte in text:
        key = at + byte
        if key in known:
            at = known[key]
        else:
            at, new = 0, new + 256
            known[key] = new
    return np.fromiter(known, np.int64, len(known))


def phrase_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A hash of every phrase of each text, set by the phrase's bytes alone.

    A phrase's hash is its shorter one's times a constant plus its last byte. All are
    followed down to the empty phrase at once, in steps that double.
    """
    parsed = [parse(text) for text in texts]
    ends = np.cumsum([0, *map(len, parsed)])
    keys = np.concatenate([[0], *parsed]).astype(np.int64)
    starts = np.concatenate([[0], np.repeat(ends[:-1], np.diff(ends))])
    shorter = np.where(keys >> 8, (keys >> 8) + starts, 0)
    value, times = (keys & 255).astype(np.uint64) + np.uint64(1), np.full(len(keys), FACTOR, np.uint64)
    value[0], times[0] = 0, 1
    while shorter.any():
        value, times, shorter = value[shorter] * times + value, times[shorter] * times, shorter[shorter]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return [value[a + 1:b + 1] for a, b in zip(ends, ends[1:])]


def smallest(hashes: np.ndarray) -> bytes:
    """The SIZE smallest hashes, ascending, BYTES each; fewer if there are fewer."""
    hashes = hashes >> np.uint64(64 - 8 * BYTES)
    if len(hashes) > SIZE:
        hashes = np.partition(hashes, SIZE - 1)[:SIZE]
    return np.sort(hashes).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BYTES:].tobytes()


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each whole text, eight characters a hash; null counts as empty, and empty gives ''."""
    done = []
    for top in range(0, len(text), TEXTS):
        part = [(x or "").encode("utf-8", "surrogatepass") for x in text[top:top + TEXTS]]
        done += [base64.b64encode(smallest(x)).decode() for x in phrase_hashes(part)]
    return pd.Series(done, dtype=object)


def share_of_phrases(a: str, b: str) -> float:
    """The estimated share of the phrases of either text that both have."""
    if a == b:
        return 1.0
    ours, theirs = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (a, b))
    # Characters do not sort like the hashes that they stand for, so those are compared.
    least = sorted(ours | theirs, key=base64.b64decode)[:SIZE]
    return sum(x in ours and x in theirs for x in least) / len(least)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprinted texts are, from 0 to 1: 1 for equal texts, also empty ones; null with a null."""
    return pd.Series([None if x is None or y is None else share_of_phrases(x, y) for x, y in zip(a, b)], dtype="float64")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, ``n_chars`` and ``fingerprint``; rows are judged alone, so repeated rows stay."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       fingerprint("text").alias("fingerprint"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every stored document."""
    return fingerprint_documents(corpus_table(spark, base, "documents"))
