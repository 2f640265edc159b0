"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Letters and signs count as words of their own, and a word that repeats the one
before it is written as ``=``, so that n-grams show junk signs, separators and
stuttering whatever the words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedworks.llm.labels import held_out, training_labels
from feedworks.llm.tables import corpus_table

#: Weights in the model, a power of two.
FEATURES = 2**18
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
EPOCHS = 5
#: Step size, its smoothing, and the L1 and L2 penalties of follow-the-regularised-leader.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.02
THRESHOLD = 0.3

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's one- and two-word n-grams; the values have length 1 as a vector."""
    words = np.fromiter(map(xxh3_64_intdigest, TOKEN.findall((text or "").lower())), np.uint64)
    words[1:][words[1:] == words[:-1]] = xxh3_64_intdigest("=")
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    at, count = np.unique(np.concatenate([words, pairs]) >> np.uint64(46), return_counts=True)
    return at.astype(np.int64), np.sqrt(count / max(1, count.sum()))


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts, labels) -> np.ndarray:
    """Weights after EPOCHS passes over the texts; the last weight is the intercept."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    rows = [features(text) for text in texts]
    for _ in range(EPOCHS):
        for (at, value), label in zip(rows, labels):
            at, value = np.append(at, FEATURES), np.append(value, 1.0)
            w = weights(z[at], n[at])
            gradient = (logistic(w @ value) - label) * value
            after = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(n[at])) / ALPHA * w
            n[at] = after
    return weights(z, n)


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the model in one task on TRAINING_ROWS labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and label. Without labelled documents every weight is 0
    and every score 0.5.
    """
    def fitted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *parts]).sort_values("doc_id", kind="stable")
        model = fit(rows["text"], rows["label"].astype(float))
        at = np.flatnonzero(model)
        yield pd.DataFrame({"at": at, "weight": model[at]})

    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").repartition(1)
    found = rows.mapInPandas(fitted, "at long, weight double").toPandas()
    model = np.zeros(FEATURES + 1)
    model[found["at"].to_numpy(np.int64)] = found["weight"].to_numpy(float)
    return model


def with_quality(docs: DataFrame, model: np.ndarray, name: str = "score") -> DataFrame:
    """Add the chance that ``text`` is of good quality, 0 to 1, computed from the whole text.

    Null and empty texts get the score of the intercept; repeated rows stay; an
    input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text):
            at, value = features(text)
            return float(logistic(shared.value[at] @ value + shared.value[-1]))
        for part in parts:
            yield pd.Series([one(text) for text in part], dtype=float)

    return docs.withColumn(name, score("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a quality score of THRESHOLD or more, with their own columns."""
    model = train(docs, training_labels(labels, "quality"))
    return with_quality(docs, model, "_quality").filter(F.col("_quality") >= THRESHOLD).drop("_quality")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs, training_labels(corpus_table(spark, base, "labels"), "quality"))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
