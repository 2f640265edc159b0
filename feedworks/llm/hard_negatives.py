"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

Each vector has a code of one bit per dimension, the signs after a random
rotation, and its alignment, the cosine between the rotated vector and its code.
Counting common bits gives an anchor's product with the code. What the code
leaves out of the vector is orthogonal to it, so by Cauchy-Schwarz the score lies
in an interval that is certain. Only vectors whose interval reaches the wanted
scores are scored in full, in integers. The answer is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.tables import corpus_table, stored

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of its positive's.
LOWEST, HIGHEST = 30, 90
#: Components become whole numbers after this factor.
SCALE = 256
#: Bits for each of an anchor's components when it is compared with codes.
LEVELS = 6
#: Anchors sent to all tasks at once, about; more are answered in several passes.
ANCHORS = 16_384
#: Pairs compared at once.
PAIRS = 1 << 21
SEED = 7


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """The random rotation for vectors of this length, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))[0]


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(flags, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Coded:
    """Integer vectors of one length with their ids, labels, lengths, codes and alignments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        real = values.astype(np.float64)
        self.norms = np.linalg.norm(real, axis=1)
        self.turned = real @ rotation(values.shape[1])
        signs = self.turned > 0
        self.codes = _bits(signs)
        along = np.where(signs, self.turned, -self.turned).sum(axis=1) / math.sqrt(values.shape[1])
        self.align = np.minimum(1, along / np.maximum(self.norms, 1e-300))


def intervals(anchors: Coded, part: slice, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every score of these anchors with these rows."""
    turned, norms = anchors.turned[part], anchors.norms[part, None]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**LEVELS - 1), 1e-300)
    level = np.rint((turned - low) / step).astype(np.int64)
    shared = np.zeros((len(turned), len(rows.ids)), np.int64)
    for k in range(LEVELS):
        plane = _bits((level >> k) & 1 == 1)
        for word in range(plane.shape[1]):
            shared += np.bitwise_count(plane[:, word, None] & rows.codes[None, :, word]).astype(np.int64) << k
    ones = np.bitwise_count(rows.codes).sum(axis=1, dtype=np.int64)
    rounded = low + step * level
    root = math.sqrt(turned.shape[1])
    along = (2 * (low * ones + step * shared) - rounded.sum(axis=1, keepdims=True)) / root
    off = np.linalg.norm(turned - rounded, axis=1, keepdims=True) + 1e-9 * norms
    rest = np.sqrt(np.maximum(norms**2 - np.maximum(np.abs(along) - off, 0)**2, 0))
    middle, width = rows.align * along, rows.align * off + np.sqrt(1 - rows.align**2) * rest + 1e-7 * norms
    return rows.norms * (middle - width), rows.norms * (middle + width)


def scores(anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer products; in floating point where all sums stay exact, as that is faster."""
    if len(rows) and float(np.abs(anchor).max()) * float(np.abs(rows).max()) * len(anchor) < 2**53:
        return (rows.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return rows @ anchor


def best(found: pd.DataFrame, key: list[str], n: int) -> pd.DataFrame:
    """The n highest scores for each key, ties by the smaller id."""
    found = found.sort_values([*key, "score", "id"], ascending=[True] * len(key) + [False, True])
    return found[found.groupby(key).cumcount() < n]


def _by_length(rows: pd.DataFrame) -> list[Coded]:
    """The rows of a task, coded, one group for each length of vector."""
    sizes = rows["value"].map(len)
    return [Coded(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                  np.frombuffer(b"".join(part["value"]), np.int64).reshape(len(part), -1))
            for _, part in rows.groupby(sizes)]


def _least_wanted(bound: np.ndarray, n: int) -> np.ndarray:
    """The n-th highest lower bound of each row: what scores below it cannot be among the n best."""
    if bound.shape[1] < n:
        return np.full(len(bound), -np.inf)
    return np.partition(bound, -n, axis=1)[:, -n]


def _strips(anchors: list[Coded], parts: Iterator[pd.DataFrame]) -> Iterator[tuple[Coded, slice, Coded]]:
    """Anchors and rows of equal length, few enough at a time."""
    for part in parts:
        for rows in _by_length(part) if len(part) else ():
            for group in anchors:
                if group.values.shape[1] == rows.values.shape[1]:
                    step = max(1, PAIRS // len(rows.ids))
                    for top in range(0, len(group.ids), step):
                        yield group, slice(top, top + step), rows


def _positives(rows: DataFrame, anchors, n: int) -> DataFrame:
    """The n best rows of each anchor's own label, as anchor_id, id, score and place (from 1)."""
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"anchor_id": [], "id": [], "score": []}, dtype="int64")
        reached: dict[int, int] = {}
        for group, strip, others in _strips(anchors.value, parts):
            ids = group.ids[strip]
            wanted = (group.labels[strip, None] == others.labels) & (ids[:, None] != others.ids)
            low, high = intervals(group, strip, others)
            floor = np.maximum(_least_wanted(np.where(wanted, low, -np.inf), n), [reached.get(i, -np.inf) for i in ids])
            wanted &= high >= floor[:, None]
            new = [found]
            for i in np.flatnonzero(wanted.any(axis=1)):
                near = np.flatnonzero(wanted[i])
                new.append(pd.DataFrame({"anchor_id": ids[i], "id": others.ids[near],
                                         "score": scores(group.values[strip][i], others.values[near])}))
            found = best(pd.concat(new), ["anchor_id"], n)
            full = found.groupby("anchor_id")["score"].agg(["size", "min"])
            reached = full["min"][full["size"] == n].to_dict()
        yield found

    found = rows.mapInPandas(search, "anchor_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).filter(F.col("place") <= n)


def _negatives(rows: DataFrame, anchors, wanted, n: int, lowest: int, highest: int) -> DataFrame:
    """The n best rows of other labels in the score range of each positive."""
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"anchor_id": [], "place": [], "id": [], "score": []}, dtype="int64")
        reached: dict[tuple[int, int], int] = {}
        for group, strip, others in _strips(anchors.value, parts):
            ids = group.ids[strip]
            other = group.labels[strip, None] != others.labels
            low, high = intervals(group, strip, others)
            goals = [wanted.value.get(i, ()) for i in ids]
            open_, near = [], np.zeros_like(other)
            for place in range(max(map(len, goals), default=0)):
                goal = np.array([x[place] if place < len(x) else -1 for x in goals], np.float64)
                bottom, top = goal * lowest / 100, np.where(goal < 0, -np.inf, goal * highest / 100)
                sure = other & (low >= bottom[:, None]) & (high <= top[:, None])
                floor = np.maximum.reduce([bottom, _least_wanted(np.where(sure, low, -np.inf), n),
                                           np.array([reached.get((i, place), -np.inf) for i in ids])])
                slack = 1e-9 * np.abs(goal) + 1e-6
                fits = other & (high >= (floor - slack)[:, None]) & (low <= (top + slack)[:, None])
                open_.append(fits)
                near |= fits
            new = [found]
            for i in np.flatnonzero(near.any(axis=1)):
                at = np.flatnonzero(near[i])
                score = scores(group.values[strip][i], others.values[at])
                for place, goal in enumerate(goals[i]):
                    fits = open_[place][i, at] & (lowest * goal <= 100 * score) & (100 * score <= highest * goal)
                    if fits.any():
                        new.append(pd.DataFrame({"anchor_id": ids[i], "place": place, "id": others.ids[at[fits]],
                                                 "score": score[fits]}))
            found = best(pd.concat(new), ["anchor_id", "place"], n)
            full = found.groupby(["anchor_id", "place"])["score"].agg(["size", "min"])
            reached = full["min"][full["size"] == n].to_dict()
        yield found

    found = rows.mapInPandas(search, "anchor_id long, place long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives for the rows that meet the SQL condition ``anchors``, from vec_id, embedding and label.

    A score is the integer product of two vectors whose components became
    floor(SCALE * x). An anchor's positives are its best other rows of the same label.
    For each, the result lists the best rows of other labels whose score is at least
    ``lowest`` and at most ``highest`` percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Ties go
    to the smaller vec_id.

    Rows without vec_id or label, and those whose vector is null or empty or holds a null
    or non-finite component, take no part. Of rows with one vec_id the least counts.
    Vectors are compared with those of their own length. Scores must fit 63 bits. Other
    columns are ignored. Anchors are sent to all tasks in blocks of about ANCHORS, and
    the rows stay where they are.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))

    @F.pandas_udf("binary")
    def whole(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([np.floor(np.asarray(x, np.float64) * SCALE).astype(np.int64).tobytes() for x in part])

    one = (vectors.filter(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
           .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")))
    rows = stored(one.select("vec_id", F.col("row.label").alias("label"), whole("row.embedding").alias("value")),
                  "negative-vectors")
    chosen = rows.filter(anchors)
    blocks = math.ceil(chosen.count() / ANCHORS)
    results = []
    for block in range(blocks):
        mine = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if mine.empty:
            continue
        sent = spark.sparkContext.broadcast(_by_length(mine))
        best_own = stored(_positives(rows, sent, positives), "positives")
        goals = best_own.orderBy("anchor_id", "place").toPandas().groupby("anchor_id")["score"].agg(list).to_dict()
        found = _negatives(rows, sent, spark.sparkContext.broadcast(goals), negatives, lowest, highest)
        own = best_own.select("anchor_id", (F.col("place") - 1).alias("place"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score"))
        results.append(stored(found.join(own, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    everything = results[0]
    for more in results[1:]:
        everything = everything.union(more)
    return everything


def embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for one in a hundred of the stored embeddings."""
    return hard_negatives(corpus_table(spark, base, "embeddings"), "vec_id % 100 = 0")
