"""A trie of conversations: which ones begin with the same turns, and how much text a shared beginning saves.

The trie is a burst trie. All conversations start in one container. A container
with too many of them bursts: its top becomes a head of the trie, and its
conversations move to containers of their own by their next turn. What remains
are containers of bounded size. Each is sorted and swept once, and neighbours in
that order show where paths part. The heads are few, so they are added up last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128

from feedworks.llm.tables import corpus_table, stored

#: Bytes of a turn's id in a packed path.
ID = 16
#: A container may hold this share of all conversations, so a level of the trie has fewer heads than this.
HEADS = 8192
#: Containers of up to this many conversations never burst.
LEAST = 64
#: Up to this many repeated turn numbers are sent to all tasks; more are joined by a shuffle.
SENT = 100_000
ROWS = 10_000

NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation as ``conv_id`` and ``path``, its turns in order, from conv_id, turn, role and text.

    An element of a path holds ``id``, a digest of role and text, and ``chars``, the
    text's length. Null roles and texts count as empty. Turns are ordered by number,
    null first, those of one number by role and text. Repeated rows stay repeated
    turns, rows without conv_id are left out, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    shared = stored(rows.groupBy("conv_id", "turn").count().filter("count > 1").select(
        F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn")), "shared-turn-numbers")
    some = shared.count()
    if some:
        # Only these rows need their texts compared, so only they are sorted with them.
        same = (F.col("conv_id") == F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn"))
        shared = F.broadcast(shared) if some <= SENT else shared
        order = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
        rows = (rows.join(shared, same, "left_anti").withColumn("nth", F.lit(0))
                .union(rows.join(shared, same, "left_semi").withColumn("nth", order)))
    else:
        rows = rows.withColumn("nth", F.lit(0))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    turn = F.struct("turn", "nth", digest.alias("id"), F.length("text").alias("chars"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("path")).select(
        "conv_id", F.transform("path", lambda x: F.struct(x["id"].alias("id"), x["chars"].alias("chars"))).alias("path"))


def _packed(paths: DataFrame) -> DataFrame:
    """Paths as the joined bytes of their turn ids and an array of text lengths."""
    ids = F.unhex(F.array_join(F.transform("path", lambda x: x["id"]), ""))
    return paths.select("conv_id", ids.alias("ids"), F.transform("path", lambda x: x["chars"]).alias("chars"))


def end_nodes(paths: DataFrame) -> DataFrame:
    """The node at which each conversation ends: ``conv_id`` and ``node``."""
    @F.pandas_udf("binary")
    def digests(ids: pd.Series) -> pd.Series:
        return pd.Series([xxh3_128(x).digest() for x in ids])

    return _packed(paths).select("conv_id", digests("ids").alias("node"))


def _burst(paths: DataFrame, limit: int) -> dict[bytes, dict]:
    """The heads of the trie: all nodes with more than ``limit`` conversations, by their digest.

    Each pass looks at twice as many levels as the one before, below the heads that
    the last one ended with, so long shared beginnings take few passes.
    """
    context = paths.sparkSession.sparkContext
    heads, first, levels = {}, 0, 2
    while True:
        above = context.broadcast({key for key, head in heads.items() if head["depth"] == first - 1})

        def grow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                seen: dict[bytes, list] = {}
                for conv, ids, chars in zip(part["conv_id"].tolist(), part["ids"], part["chars"]):
                    length = len(ids) // ID
                    if length < first:
                        continue
                    digest = xxh3_128(ids[:ID * max(first - 1, 0)])
                    parent = digest.digest() if first else None
                    if first and parent not in above.value:
                        continue
                    for depth in range(first, min(first + levels, length + 1)):
                        if depth:
                            digest.update(ids[ID * (depth - 1):ID * depth])
                        node = digest.digest()
                        found = seen.get(node)
                        if found is None:
                            seen[node] = [node, parent, depth, int(chars[depth - 1]) if depth else 0, conv, 1]
                        else:
                            found[4] = min(found[4], conv)
                            found[5] += 1
                        parent = node
                yield pd.DataFrame(list(seen.values()), columns=["node", "parent", "depth", "chars", "conv_id", "n"])

        rows = (paths.mapInPandas(grow, "node binary, parent binary, depth long, chars long, conv_id long, n long")
                .groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"))
                .filter(F.col("n") > limit).collect())
        heads.update((bytes(row["node"]), row.asDict()) for row in rows)
        if not any(row["depth"] == first + levels - 1 for row in rows):
            return heads
        first, levels = first + levels, levels * 2


class _Node:
    """An open node of the sweep and what is known of its subtree so far."""

    __slots__ = ("digest", "chars", "least", "n", "leaves", "saved", "children")

    def __init__(self, digest, chars):
        self.digest, self.chars = digest, chars
        self.least, self.n, self.leaves, self.saved, self.children = None, 0, 0, 0, []

    def add(self, least: int, n: int, leaves: int, saved: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n, self.leaves, self.saved = self.n + n, self.leaves + leaves, self.saved + saved


def _sweep(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers whose conversations come sorted by path.

    Only the nodes on the current path are open. A finished node waits for its
    parent, whose smallest conversation it names.
    """
    columns = [field.split()[0] for field in NODE.split(", ")]
    path: list[_Node] = []
    done: list[list] = []
    before, top, head = b"", 0, None

    def close():
        node = path.pop()
        depth = top + len(path)
        node.add(node.least, 0, 0 if node.children else 1, (node.n - 1) * node.chars)
        for child in node.children:
            child[4] = node.least
        done.extend(node.children)
        row = [node.digest.digest(), path[-1].digest.digest() if path else head, node.least, depth, None, node.n,
               len(node.children), node.leaves, node.saved]
        if path:
            path[-1].children.append(row)
            path[-1].add(node.least, node.n, node.leaves, node.saved)
        else:
            done.append(row)

    for part in parts:
        for conv, ids, chars, new_top, new_head in zip(part["conv_id"].tolist(), part["ids"], part["chars"],
                                                       part["top"].tolist(), part["head"]):
            same, most = 0, min(len(before), len(ids))
            while same < most and before[same:same + ID] == ids[same:same + ID]:
                same += ID
            same //= ID
            if path and same < top:
                same = -1
            while path and top + len(path) - 1 > same:
                close()
            if not path:
                top, head = new_top, new_head
                path.append(_Node(xxh3_128(ids[:ID * top]), int(chars[top - 1]) if top else 0))
            for depth in range(top + len(path), len(ids) // ID + 1):
                digest = path[-1].digest.copy()
                digest.update(ids[ID * (depth - 1):ID * depth])
                path.append(_Node(digest, int(chars[depth - 1])))
            path[-1].add(conv, 1, 0, 0)
            before = ids
            if len(done) >= ROWS:
                yield pd.DataFrame(done, columns=columns)
                done.clear()
    while path:
        close()
    yield pd.DataFrame(done, columns=columns)


def _head_rows(heads: dict[bytes, dict], tops: dict[bytes, dict]) -> list[tuple]:
    """Node rows of the heads, from the sums over the containers right below each of them."""
    rows = {}
    total = {node: [0, 0, 0] for node in heads}
    for node, head in sorted(heads.items(), key=lambda x: -x[1]["depth"]):
        below = tops.get(node, {"n": 0, "leaves": 0, "saved": 0})
        children, leaves, saved = (a + b for a, b in zip(total[node], (below["n"], below["leaves"], below["saved"])))
        leaves, saved = leaves if children else 1, saved + (head["n"] - 1) * head["chars"]
        parent = head["parent"] and bytes(head["parent"])
        if parent:
            for i, x in enumerate((1, leaves, saved)):
                total[parent][i] += x
        rows[node] = (node, parent, head["conv_id"], head["depth"], heads[parent]["conv_id"] if parent else None,
                      head["n"], children, leaves, saved)
    return list(rows.values())


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie's nodes, one for each different beginning of a path, from ``conv_id`` and ``path``.

    ``node`` and ``parent`` are digests of the turns that lead there, ``conv_id`` and
    ``parent_conv_id`` the smallest conversations through them (null above the root),
    ``depth`` the number of turns. ``n_convs`` counts the conversations that start
    with these turns, ``n_children`` the next turns, ``n_leaves`` the nodes below, or
    this one, without a next turn. ``saved_tokens`` adds up, here and below, the
    characters of each node's last turn for all conversations but the first.

    Conversations without turns belong to the root; without conversations there is
    no node. conv_id should be unique. Null paths count as empty. A conversation is
    one row of about 20 bytes a turn. The heads number fewer than HEADS times the
    mean number of turns, whatever the size of the corpus.
    """
    spark = paths.sparkSession
    packed = stored(_packed(paths).select("conv_id", F.coalesce("ids", F.lit(b"")).alias("ids"),
                                          F.coalesce("chars", F.array().cast("array<int>")).alias("chars")), "trie-paths")
    limit = max(LEAST, packed.count() // HEADS)
    heads = _burst(packed, limit)
    known = spark.sparkContext.broadcast(set(heads))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            tops, above, nodes = [], [], []
            for ids in part["ids"]:
                digest, depth, head = xxh3_128(), 0, None
                while (node := digest.digest()) in known.value:
                    head, node = node, None
                    if depth == len(ids) // ID:
                        break
                    digest.update(ids[ID * depth:ID * (depth + 1)])
                    depth += 1
                tops.append(depth), above.append(head), nodes.append(node)
            # Conversations that end at a head are counted there already.
            yield part.assign(top=tops, head=above, container=nodes)[[x is not None for x in nodes]]

    containers = packed.mapInPandas(deal, "conv_id long, ids binary, chars array<int>, top long, head binary, container binary")
    swept = (containers.repartition("container").sortWithinPartitions("ids", "conv_id").drop("container")
             .mapInPandas(_sweep, NODE))
    if not heads:
        return swept
    swept = stored(swept, "trie-nodes")
    tops = (swept.filter("parent_conv_id is null").groupBy("parent")
            .agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect())
    rows = spark.createDataFrame(_head_rows(heads, {bytes(x["parent"]): x.asDict() for x in tops}), NODE)
    named = rows.select(F.col("node").alias("parent"), F.col("conv_id").alias("_least"))
    return (swept.join(F.broadcast(named), "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_least")).select(rows.columns).union(rows))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The trie of all stored conversations."""
    return prefix_trie(conversation_paths(corpus_table(spark, base, "conversations")))
