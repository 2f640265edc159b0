"""Near-duplicate documents: an exact Jaccard join over word n-grams by signature trees.

A document's set holds its distinct five-word shingles as 64-bit hashes. Sets that
can link meet under a root, a rare shingle that both hold; sets without such a
shingle drop out early. Below a root, sets form a tree: a node has the OR of its
sets' token bitmaps and the range of their sizes. Two nodes are compared only if
their bitmaps and sizes allow enough common shingles, down to pairs of sets, which
are compared exactly. Nodes whose sets are all connected already are passed over,
so a large group of near copies costs about one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedworks.llm import bloom
from feedworks.llm.components import components
from feedworks.llm.tables import corpus_table, stored
from feedworks.llm.words import word_hashes

WORDS = 5
#: Two sets link when 100 * common >= PERCENT * union.
PERCENT = 75
#: 8 MB, sharp up to about 7 million shared shingles; beyond that more sets reach the exact join.
FILTER_BLOCKS = 131_072
#: Shingles of the sets that one task compares at once, about.
SLICE = 400_000
#: Sets whose bitmaps one task compares at once, about.
ROWS = 3_000
#: Sets in a leaf of the tree, and bits in a bitmap.
LEAF, BITS = 64, 2048


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, no words are none."""
    words = word_hashes(text)
    count = min(WORDS, len(words))
    if not count:
        return words
    out = words[:len(words) - count + 1].copy()
    for k in range(1, count):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - count + 1 + k]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(out ^ (out >> np.uint64(32)) if count == WORDS else ~out)


def spare(n):
    """Shingles that the shorter head of a linked pair shares beyond the first, for sets of n."""
    return n // 12 + 1


def head(tokens: np.ndarray) -> np.ndarray:
    """The least hashes of a set, enough that linked sets share some of them.

    A set of n shares at least 3/4 of its shingles with a linked one. So at most n/4
    of its first n/4 + s are missing there, and the heads share s, for the smaller
    set's s.
    """
    return tokens[:len(tokens) // 4 + spare(len(tokens))]


def needed(n):
    """The least number of head shingles that a set of n shares with any linked set."""
    return spare(-(-n * PERCENT // 100))


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """One bit for each value of the tokens modulo BITS."""
    marks = np.zeros(BITS, bool)
    marks[(tokens & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(marks).view(np.uint64)


class Tree:
    """Sets in order of size with their bitmaps, grouped into leaves with combined bitmaps and size ranges."""

    def __init__(self, maps: pd.Series, sizes: np.ndarray):
        self.maps, self.sizes = np.frombuffer(b"".join(maps), np.uint64).reshape(len(maps), -1), sizes
        self.extra = sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        starts = np.arange(0, len(sizes), LEAF)
        self.low, self.high = (f.reduceat(sizes, starts) for f in (np.minimum, np.maximum))
        self.most_extra = np.maximum.reduceat(self.extra, starts)
        self.any = np.bitwise_or.reduceat(self.maps, starts, axis=0)


def may_link(maps_a, extra_a, low_a, high_a, maps_b, extra_b, low_b, high_b) -> np.ndarray:
    """Which pairs of nodes (or sets) can hold a linked pair, by size and by the most shingles in common.

    Common shingles set common bits; shingles that share a bit within a set count as extra.
    """
    common = np.bitwise_count(maps_a[:, None] & maps_b[None]).sum(axis=2, dtype=np.int64)
    common += np.minimum(extra_a[:, None], extra_b[None])
    least = low_a[:, None] + low_b[None]
    return ((common * (100 + PERCENT) >= PERCENT * least) & (high_a[:, None] * 100 >= PERCENT * low_b[None])
            & (high_b[None] * 100 >= PERCENT * low_a[:, None]))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def tree_pairs(a: Tree, b: Tree, label: list[int], offset: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets from two trees (or one with itself) that may link and are not connected yet.

    Sets of ``b`` are numbered from ``offset``. ``label`` leads each set to the first of
    those it is connected with; a caller that confirms a pair may join their labels
    between two steps, and pairs within a component are then passed over.
    """
    nodes = np.argwhere(may_link(a.any, a.most_extra, a.low, a.high, b.any, b.most_extra, b.low, b.high))
    if a is b:
        nodes = nodes[nodes[:, 0] <= nodes[:, 1]]
    for x, y in nodes[np.argsort(nodes[:, 1] - nodes[:, 0], kind="stable")] * LEAF:
        p, q = slice(x, min(x + LEAF, len(a.sizes))), slice(y, min(y + LEAF, len(b.sizes)))
        apart = (np.array([first_of(label, i) for i in range(p.start, p.stop)])[:, None]
                 != np.array([first_of(label, offset + j) for j in range(q.start, q.stop)])[None])
        if not apart.any():
            continue
        near = apart & may_link(a.maps[p], a.extra[p], a.sizes[p], a.sizes[p], b.maps[q], b.extra[q], b.sizes[q], b.sizes[q])
        for i, j in np.argwhere(near) + (x, y):
            if (a is not b or i < j) and first_of(label, i) != first_of(label, offset + j):
                yield i, offset + j


def first_of(label: list[int], i: int) -> int:
    while label[i] != i:
        label[i] = label[label[i]]
        i = label[i]
    return i


def linked_sets(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the sets of each root in one bucket, confirmed on the sets themselves."""
    a, b = [], []
    for _, group in rows.groupby(["root", "slice"], sort=False):
        group = group.sort_values("n", kind="stable")
        ids, sets = group["set_id"].to_numpy(), [np.frombuffer(t, np.uint64) for t in group["tokens"]]
        label = list(range(len(ids)))
        tree = Tree(group["map"], group["n"].to_numpy()) if len(ids) > 3 else None
        for i, j in tree_pairs(tree, tree, label, 0) if tree else combinations(range(len(ids)), 2):
            if linked(sets[i], sets[j]):
                r, s = first_of(label, i), first_of(label, j)
                label[max(r, s)] = min(r, s)
                a.append(ids[i])
                b.append(ids[j])
    return pd.DataFrame({"a": a, "b": b}, dtype="int64")


def possible_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs that may link in one group: sides 0 and 1 with each other, or side 2 within itself.

    ``known`` is a set's component so far; sets of one component are passed over.
    """
    rows = rows.sort_values(["side", "n"], kind="stable")
    ids, known, side, sizes = (rows[c].to_numpy() for c in ("set_id", "known", "side", "n"))
    _, first, place = np.unique(known, return_index=True, return_inverse=True)
    cut = int((side == 0).sum())
    found = []
    if 0 < cut < len(ids):
        found = list(tree_pairs(Tree(rows["map"][:cut], sizes[:cut]), Tree(rows["map"][cut:], sizes[cut:]), first[place].tolist(), cut))
    elif not cut and (side == 2).all():
        tree = Tree(rows["map"], sizes)
        found = list(tree_pairs(tree, tree, first[place].tolist(), 0))
    return pd.DataFrame({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]}, dtype="int64")


def shingled(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Per document its set's size and id, and, if it may link, the likely shared part of its head and the whole set."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part["text"]:
                tokens = shingles(text)
                first = head(tokens)
                first = first[bloom.may_contain(shared.value, first)]
                may = len(tokens) > 0 and len(first) >= needed(len(tokens))
                rows.append((len(tokens), set_id(tokens), *((first.view(np.int64), bitmap(tokens).tobytes(), tokens.tobytes())
                                                            if may else (None, None, None))))
            yield pd.DataFrame(rows, columns=["n", "set_id", "head", "map", "tokens"]).assign(doc_id=part["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        read, "n long, set_id long, head array<long>, map binary, tokens binary, doc_id long")


def set_id(tokens: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(tokens.tobytes())).view(np.int64))


def shared_shingles(docs: DataFrame) -> DataFrame:
    """Shingles (``hash``) in the heads of two or more different sets, and how many heads hold them."""
    def heads(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 500):
                sets = [shingles(text) for text in part["text"].iloc[at:at + 500]]
                first = [head(tokens) for tokens in sets]
                yield pd.DataFrame({"hash": np.concatenate([np.array([], np.uint64), *first]).view(np.int64),
                                    "set_id": np.repeat([set_id(t) for t in sets], [len(f) for f in first])})

    return (docs.select("text").mapInPandas(heads, "hash long, set_id long").groupBy("hash")
            .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("heads"))
            .filter("low < high").select("hash", "heads"))


def in_slices(rows: DataFrame, by: list[str], seed: int, least: int = 1, slices: str = f"ceil(count(*) / {ROWS})") -> DataFrame:
    """Split groups of at least ``least`` rows: add ``slices``, their number, and each row's ``slice``."""
    sizes = rows.groupBy(*by).agg(F.expr(slices).cast("int").alias("slices"), F.count("*").alias("members"))
    return (rows.join(sizes.filter(F.col("members") >= least).drop("members"), by)
            .withColumn("slice", F.pmod(F.xxhash64("set_id", F.lit(seed)), F.col("slices")).cast("int")))


LINKS = "a long, b long"


def placed_sets(chosen: DataFrame, rows: DataFrame, holders: DataFrame) -> DataFrame:
    """The sets at each root and slice chosen for them.

    The few ids get their holder first, so that the tokens are dealt out only once.
    """
    return (rows.join(chosen.join(holders, "set_id"), ["set_id", "holder"]).withColumn("at", F.explode("at"))
            .select("set_id", "n", "map", "tokens", "at.root", "at.slice"))


def confirmed_links(pairs: DataFrame, rows: DataFrame, holders: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets link, with the holders of both looked up before any tokens move."""
    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)

    held = pairs.join(holders.toDF("a", "holder_a"), "a").join(holders.toDF("b", "holder_b"), "b")
    tokens = rows.select("set_id", "holder", "tokens")
    return (held.join(tokens.toDF("a", "holder_a", "tokens_a"), ["a", "holder_a"])
            .join(tokens.toDF("b", "holder_b", "tokens_b"), ["b", "holder_b"])
            .filter(confirmed("tokens_a", "tokens_b")).select("a", "b"))


def links_between(rows: DataFrame, holders: DataFrame, roots: DataFrame) -> DataFrame:
    """Links that connect all sets that any chain of linked pairs connects.

    ``rows`` has the set of each document, and ``holders`` names the document
    (``holder``) in whose row each different set is read. A first pass compares each
    set under two of its roots, in slices, and connects most groups. What it leaves
    are roots with sets of two or more components. There, the largest component is
    compared with all other sets found beside it under any root, and those others
    with each other under their root, again in slices. This second
    pass moves bitmaps only; pairs that they let through are confirmed on the sets.
    """
    sizes = roots.select("set_id", "n").distinct()
    ends = roots.groupBy("set_id", "n").agg(F.array(F.min("hash"), F.max("hash")).alias("ends"))
    chosen = in_slices(ends.select("set_id", "n", F.posexplode("ends").alias("k", "root")), ["root"], 0, 2,
                       f"ceil(sum(n) / {SLICE})").select(
        "set_id", "root", F.pmod(F.xxhash64("set_id", "k"), F.col("slices")).alias("slice"))
    chosen = chosen.groupBy("set_id").agg(F.collect_set(F.struct("root", "slice")).alias("at"))
    buckets = max(200, sizes.agg(F.sum("n")).first()[0] // (2 * SLICE) if sizes.head(1) else 1)
    placed = placed_sets(chosen, rows, holders).withColumn("bucket", F.pmod(F.xxhash64("root", "slice"), F.lit(buckets)))
    links = stored(placed.groupBy("bucket").applyInPandas(linked_sets, LINKS), "near-links")
    reached = components(links).select(F.col("node").alias("set_id"), "component")
    known = stored(sizes.join(reached, "set_id", "left").select(
        "set_id", "n", F.coalesce("component", "set_id").alias("known")), "near-known")
    at_root = roots.drop("n").join(known, "set_id")
    groups = at_root.groupBy("hash", "known").agg(F.count("*").alias("members"))
    main = groups.groupBy("hash").agg(F.max_by("known", F.struct("members", "known")).alias("main"),
                                      F.count("*").alias("groups")).filter("groups > 1")
    others = stored(at_root.join(main, "hash").filter("known != main").select("hash", "set_id", "n", "known", "main"), "near-others")

    visitors = others.select("main", "set_id", "n", "known").distinct()
    hosts = in_slices(known.join(visitors.select(F.col("main").alias("known")).distinct(), "known")
                      .select("set_id", "n", "known", F.col("known").alias("main")), ["main"], 2)
    hosts_at = hosts.select("main", "slice", "set_id", "known", F.lit(0).alias("side"))
    counts = hosts.select("main", "slices").distinct()
    guests = in_slices(visitors, ["main"], 3).drop("slices").withColumnRenamed("slice", "part")
    guests_at = guests.join(counts, "main").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    parts = guests.groupBy("main").agg((F.max("part") + 1).alias("parts"))
    hosts_at = hosts_at.join(parts, "main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first = hosts_at.select("main", "slice", "part", "set_id", "known", "side").union(
        guests_at.select("main", "slice", "part", "set_id", "known", F.lit(1)))

    lists = others.groupBy("hash").agg(F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("list"),
                                       F.count_distinct("known").alias("groups"), F.count("*").alias("members")).filter("groups > 1")
    once = lists.groupBy("list", "members").agg(F.min("hash").alias("hash")).select("hash")
    rest = in_slices(others.join(once, "hash"), ["hash"], 4, 2).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    second = rest.select("hash", F.least("slice", "other").alias("slice"), F.greatest("slice", "other").alias("part"), "set_id",
                         "known", F.when(F.col("slice") == F.col("other"), 2).when(F.col("slice") < F.col("other"), 0)
                         .otherwise(1).alias("side"))
    maps = rows.join(holders, ["set_id", "holder"]).select("set_id", "n", "map")
    # Bitmaps are few bytes but much work: a stated number of tasks keeps Spark from merging them by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = [g.join(maps, "set_id").repartition(tasks, g.columns[0], "slice", "part")
             .groupBy(g.columns[0], "slice", "part").applyInPandas(possible_links, LINKS) for g in (first, second)]
    pairs = stored(pairs[0].union(pairs[1]).distinct(), "near-pairs")
    return links.union(confirmed_links(pairs, rows, holders))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id reachable over links.

    Documents link when their shingle sets have a Jaccard similarity of PERCENT / 100
    or more; equal sets are one. Null texts and texts without words have no shingles
    and link with nothing. Repeated rows get a row each; a null doc_id never names a
    group that has another. Other columns are ignored, and an empty table gives an
    empty result.
    """
    shared = stored(shared_shingles(docs), "near-shared")
    rows = stored(shingled(docs, bloom.build(shared, FILTER_BLOCKS)), "near-sets")
    likely = rows.filter("tokens IS NOT NULL").withColumn("holder", F.coalesce("doc_id", F.lit(-1)))
    holders = likely.groupBy("set_id").agg(F.min("holder").alias("holder"))
    # Copies of a set have the same head and go before it is spread over rows.
    heads = likely.select("set_id", "n", "head").distinct().select("set_id", "n", F.explode("head").alias("hash")).join(shared, "hash")
    least = F.floor(F.ceil(F.col("n") * PERCENT / 100) / 12) + 1
    roots = (heads.groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("heads", "hash"))).alias("all"))
             .withColumn("take", F.size("all") - least + 1).filter("take > 0")
             .select("set_id", "n", F.explode(F.slice("all", F.lit(1), F.col("take").cast("int"))).alias("root"))
             .select("set_id", "n", "root.hash"))
    roots = stored(roots, "near-roots")
    reached = components(links_between(likely, holders, roots))
    least_doc = rows.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    by_set = least_doc.join(reached, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", F.coalesce("component", "set_id").alias("component"))
    least_of = by_set.groupBy("component").agg(F.min("first").alias("component_id"))
    found = by_set.join(least_of, "component").select("set_id", "component_id")
    return (rows.select("doc_id", "n", "set_id").join(found, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates, with its own columns.

    Repeated rows leave one. Rows without doc_id cannot be told apart; they stay
    if any of them is not a near duplicate of a document that has one.
    """
    kept = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(corpus_table(spark, base, "documents"))
