"""Near-duplicate embeddings: every pair of vectors with a cosine of at least the threshold.

Vectors are turned into the order of their principal components and compared tile
by tile. A tile pair adds up the leading dimensions of all its pairs first. What
the other dimensions can still add is at most the product of the two vectors'
lengths in them, so a pair is dropped as soon as it cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.components import components
from feedworks.llm.tables import corpus_table, stored

THRESHOLD = 0.95
#: Vectors in a tile, about.
TILE = 4096
#: Rows of one tile that are multiplied at once.
STRIP = 512
#: Shares of the dimensions after which pairs are sifted.
CUTS = (0.25, 0.5, 1.0)


def unit(packed: pd.Series) -> np.ndarray:
    """The vectors in double precision, each of length 1."""
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The principal axes of all vectors, the strongest first, from sums of products per task."""
    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = unit(part["packed"])
            total = rows.T @ rows
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    found = vectors.mapInPandas(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).toPandas()
    matrix = np.zeros((found["i"].max() + 1,) * 2)
    matrix[found["i"], found["j"]] = found.iloc[:, 2]
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of pairs whose cosine reaches the threshold; only i < j if both tiles are the same."""
    dims = a.shape[1]
    cuts = [max(1, round(dims * c)) for c in CUTS]
    rest_a, rest_b = ([np.linalg.norm(x[:, c:], axis=1) for c in cuts] for x in (a, b))
    slack = 1e-12
    for top in range(0, len(a), STRIP):
        rows = slice(top, top + STRIP)
        dot = a[rows, :cuts[0]] @ b[:, :cuts[0]].T
        i, j = np.nonzero(dot + np.outer(rest_a[0][rows], rest_b[0]) >= threshold - slack)
        dot, i = dot[i, j], i + top
        if within:
            dot, i, j = dot[i < j], i[i < j], j[i < j]
        for k in range(1, len(cuts)):
            part = slice(cuts[k - 1], cuts[k])
            dot = dot + np.einsum("nd,nd->n", a[i, part], b[j, part])
            last = k == len(cuts) - 1
            near = dot >= threshold if last else dot + rest_a[k][i] * rest_b[k][j] >= threshold - slack
            dot, i, j = dot[near], i[near], j[near]
        yield i, j


def join_least(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked places one label, the least of theirs, through all links given."""
    while len(i):
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], least)
        np.minimum.at(label, label[j], least)
        label[:] = label[label]
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]


def tiled(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Add each vector's ``tile`` and the ``first`` and ``last`` tile that it must be compared with.

    Tiles are ranges of the strongest component with about TILE vectors each. Unit
    vectors within the threshold differ by sqrt(2 - 2 * threshold) at most in any
    direction, so tiles further apart than that need no comparison.
    """
    spark = vectors.sparkSession
    axes = spark.sparkContext.broadcast(axes)

    @F.pandas_udf("double")
    def strongest(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(unit(part) @ axes.value[:, 0])

    placed = stored(vectors.withColumn("at", strongest("packed")), "embedding-tiles")
    tiles = max(1, math.ceil(placed.count() / TILE))
    edges = np.array(placed.approxQuantile("at", [k / tiles for k in range(tiles)], 0.1 / tiles)[1:])
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    last = np.append(np.searchsorted(edges, edges + reach, "right"), tiles - 1)
    bounds = spark.sparkContext.broadcast((edges, np.searchsorted(last, np.arange(tiles)), last))

    @F.pandas_udf("tile long, first long, last long")
    def reached(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        edges, first, last = bounds.value
        for part in parts:
            tile = np.searchsorted(edges, part.to_numpy())
            yield pd.DataFrame({"tile": tile, "first": first[tile], "last": last[tile]})

    return placed.select("id", "copies", "packed", reached("at").alias("_t")).select("id", "copies", "packed", "_t.*")


def compared(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Per tile pair, each linked vector's links (copies included) and the least id it reaches there."""
    axes = vectors.sparkSession.sparkContext.broadcast(axes)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, copies, tile = (rows[c].to_numpy() for c in ("id", "copies", "tile"))
        turned = unit(rows["packed"]) @ axes.value
        low, high = np.flatnonzero(tile == rows["low"].iloc[0]), np.flatnonzero(tile == rows["high"].iloc[0])
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in near_pairs(turned[low], turned[high], threshold, within):
            i, j = low[i], high[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_least(label, i, j)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "peer": ids[label[linked]]})

    pairs = (vectors.withColumn("other", F.explode(F.sequence("first", "last")))
             .select("id", "copies", "packed", "tile", F.least("tile", "other").alias("low"),
                     F.greatest("tile", "other").alias("high")))
    return pairs.groupBy("low", "high").applyInPandas(compare, "id long, links long, peer long")


def linked_vectors(rows: DataFrame, threshold: float) -> DataFrame:
    """vec_id, n_links and component_id of vectors of one length, from vec_id and ``packed`` vectors."""
    classes = stored(rows.groupBy("packed").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "embedding-classes")
    axes = principal_axes(classes)
    found = stored(compared(tiled(classes, axes, threshold), axes, threshold), "embedding-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    of_class = (classes.join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
                .select("packed", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    return rows.join(of_class, "packed").select("vec_id", "n_links", "component_id")


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept, from vec_id and embedding.

    n_links counts the other vectors within the threshold, component_id is the least
    vec_id reachable over such links, and kept marks the vector that stands for its
    component. Equal vectors are compared once and counted as often as they occur.
    Vectors are compared with those of their own length, one length after the other.
    Null, zero and non-finite vectors link with nothing, nor do rows without vec_id. A
    repeated row counts as one more copy. Other columns are ignored, and an empty table
    gives an empty result.
    """
    value = F.col("embedding")
    sound = F.coalesce((F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
        & F.col("vec_id").isNotNull(), F.lit(False))

    @F.pandas_udf("binary")
    def packed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([(np.asarray(x, np.float64) + 0.0).tobytes() for x in part])

    rows = stored(vectors.filter(sound).select("vec_id", F.size(value).alias("length"), packed(value).alias("packed")), "embeddings")
    lengths = [row["length"] for row in rows.groupBy("length").count().filter("count > 1").orderBy("length").collect()]
    linked = vectors.sparkSession.createDataFrame([], "vec_id long, n_links long, component_id long")
    for length in lengths:
        linked = linked.union(linked_vectors(rows.filter(F.col("length") == length).drop("length"), threshold))
    return (vectors.select("vec_id").join(linked.dropDuplicates(["vec_id"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def deduplicated_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links, component and keeper of every stored embedding."""
    return near_duplicates(corpus_table(spark, base, "embeddings"))
