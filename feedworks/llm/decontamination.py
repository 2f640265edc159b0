"""Benchmark items that leaked into documents, found under an edit distance over words.

The CGK embedding walks along a word sequence: at each step it writes the word
under its pointer and moves on or stays, as a random bit of that word and step
decides. Two sequences a few edits apart fall into step again soon, so their
walks agree in most places. Each of ROUNDS hash tables samples a few places of
one such walk, for the items and for windows at every word of every document.
Items and windows that agree are compared by exact edit distance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.tables import corpus_table
from feedworks.llm.words import word_hashes

#: An item counts as leaked if a passage is within this many edits per word of the item.
EDITS_PER_WORD = 0.2
#: Shorter items are found by their exact word sequence only; single words do not identify a leak.
MIN_WORDS = 8
#: Hash tables. All see the same edits, so a few items with nearly a fifth of their words edited are missed.
ROUNDS = 16
#: Sampled places of a walk of so many steps; the first is always the start.
SAMPLES, STEPS = 5, 11
#: Items under BRIEF words also get tables of shorter walks, so that one edit spoils fewer of them.
BRIEF, BRIEF_ROUNDS, BRIEF_SAMPLES, BRIEF_STEPS = 12, 24, 3, 5
#: Each table embeds an item from a place of its own on, the most telling word of so many random ones.
DRAWS = 3
#: Items held in memory at once; a longer benchmark is searched for in several passes.
ITEMS_PER_PASS = 20_000
#: Words of documents that are searched together.
CHUNK = 500_000
SEED = 5


def edit_distance_within(item: list, passage: list) -> int:
    """The least number of word edits that turn some part of the passage into the item.

    Bit-parallel: one integer holds a column of the distance table as differences.
    """
    ones, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    up, down, score = ones, 0, len(item)
    best = score
    for word in passage:
        same = where.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(across | up) & ones, up & across
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ~(same | down | rise) & ones, rise & (same | down)
    return best


class LeakFinder:
    """The items and their hash tables; small enough to send to every executor."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, words) for i, text in items if len(words := word_hashes(text)) >= MIN_WORDS]
        self.short: dict[int, dict[tuple, list]] = {}
        for i, text in items:
            words = tuple(word_hashes(text).tolist())
            if 2 <= len(words) < MIN_WORDS:
                self.short.setdefault(len(words), {}).setdefault(words, []).append(i)
        random = np.random.default_rng(SEED)
        common = Counter(word for _, words in self.items for word in set(words.tolist()))
        brief = [n for n, (_, words) in enumerate(self.items) if len(words) < BRIEF]
        self.rounds = [self.table(range(len(self.items)), random, common, SAMPLES, STEPS, MIN_WORDS)
                       for _ in range(ROUNDS if self.items else 0)]
        self.rounds += [self.table(brief, random, common, BRIEF_SAMPLES, BRIEF_STEPS, BRIEF_SAMPLES)
                        for _ in range(BRIEF_ROUNDS if brief else 0)]

    def table(self, members, random: np.random.Generator, common: Counter, samples: int, length: int, room: int) -> tuple:
        """One hash table over some items, whose walks start at least ``room`` words before the item's end."""
        steps = np.sort(random.choice(np.arange(1, length), samples - 1, replace=False))
        bits = random.integers(1, 2**63, length, dtype=np.uint64) | np.uint64(1)
        offsets = np.zeros(len(self.items), np.int64)
        first, second = np.zeros(2**20, bool), np.zeros(2**20, bool)
        table: dict[int, list[int]] = {}
        for n in members:
            words = self.items[n][1]
            offsets[n] = min(random.integers(0, len(words) - room + 1, DRAWS).tolist(), key=lambda at: common[int(words[at])])
            padded = np.append(words, np.zeros(STEPS, np.uint64))
            first[int(words[offsets[n]] >> np.uint64(44))] = True
            _, key = self.walk(padded, offsets[n:n + 1], steps, bits, second, build=True)
            table.setdefault(int(key[0]), []).append(n)
        return steps, bits, offsets, first, second, table, np.array(sorted(table), np.uint64)

    @staticmethod
    def walk(words: np.ndarray, start: np.ndarray, steps: np.ndarray, bits: np.ndarray, second: np.ndarray,
             build: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Keys made of the words at the sampled steps, for walks from each place in ``start``.

        ``second`` marks the keys that items have at the second sampled step; walks
        with any other end there and are left out. ``build`` sets the marks.
        """
        at, word = start, words[start]
        key = word.copy()
        for step in range(1, steps[-1] + 1):
            at = at + (word * bits[step] >> np.uint64(63)).astype(np.int64)
            word = words[at]
            if step in steps:
                key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
            if step == steps[0]:
                mark = (key >> np.uint64(44)).astype(np.int64)
                if build:
                    second[mark] = True
                kept = second[mark]
                start, at, word, key = start[kept], at[kept], word[kept], key[kept]
        return start, key

    def find_short(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, 0) for every item under MIN_WORDS words that a text holds word for word."""
        for length, items in self.short.items():
            keys = self.sequence_keys(np.array(list(items), np.uint64).ravel(), length)[::length]
            found = self.sequence_keys(words, length)
            at = np.flatnonzero(np.isin(found, keys))
            text = np.searchsorted(ends, at, "right")
            inside = at + length <= ends[np.minimum(text, len(ends) - 1)]
            at, text = at[inside], text[inside]
            _, first = np.unique(np.column_stack([text.astype(np.uint64), found[at]]), axis=0, return_index=True)
            for k in first.tolist():
                for item in items.get(tuple(words[at[k]:at[k] + length].tolist()), ()):
                    yield int(text[k]), item, 0

    @staticmethod
    def sequence_keys(words: np.ndarray, length: int) -> np.ndarray:
        """One key for the ``length`` words from each place on."""
        places = max(0, len(words) - length + 1)
        key = words[:places].copy()
        for k in range(1, length):
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + places]
        return key

    def find(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every item that leaked into a text, with its fewest edits."""
        ends = np.cumsum([len(t) for t in texts])
        words = np.concatenate([*texts, np.zeros(STEPS, np.uint64)])
        yield from self.find_short(words[:-STEPS], ends)
        tried, found, mark = set(), {}, (words[:-STEPS] >> np.uint64(44)).astype(np.int64)
        for steps, bits, offsets, first, second, table, keys in self.rounds:
            at, key = self.walk(words, np.flatnonzero(first[mark]), steps, bits, second)
            near = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            for place, hit in zip(at[keys[near] == key].tolist(), key[keys[near] == key].tolist()):
                text = int(np.searchsorted(ends, place, "right"))
                for n in table[hit]:
                    _, item = self.items[n]
                    start, allowed = place - int(offsets[n]), math.floor(len(item) * EDITS_PER_WORD)
                    if (n, start) in tried or found.get((text, n)) == 0:
                        continue
                    tried.add((n, start))
                    low = max(start - allowed, int(ends[text]) - len(texts[text]))
                    passage = words[low:min(start + len(item) + allowed, int(ends[text]))].tolist()
                    edits = edit_distance_within(item.tolist(), passage)
                    if edits <= min(allowed, found.get((text, n), allowed)):
                        found[text, n] = edits
        for (text, n), edits in found.items():
            yield text, self.items[n][0], edits


def leak_finders(benchmark: DataFrame) -> Iterator[LeakFinder]:
    """Finders for the whole benchmark, each with about ITEMS_PER_PASS items at most."""
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    passes = math.ceil(items.count() / ITEMS_PER_PASS)
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        yield LeakFinder(sorted(map(tuple, part.collect()), key=lambda x: (x[1], x[0] is None, x[0] or 0)))


def chunks(texts) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word hashes of consecutive texts, about CHUNK words at a time, with the number of the first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(word_hashes(text))
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id and the fewest edits.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Null and empty
    texts leak nothing, items under MIN_WORDS words must occur word for word, those
    of one word are not searched, repeated rows are reported once each, and empty
    tables give an empty result.
    """
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for finder in leak_finders(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def search(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for part in parts:
                ids = part["doc_id"].astype(object)
                rows = [(ids.iloc[first + text], item, edits) for first, texts in chunks(part["text"])
                        for text, item, edits in shared.value.find(texts)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

        result = result.union(docs.select("doc_id", "text").mapInPandas(search, result.schema))
    return result


def free_of(finder: LeakFinder, docs: DataFrame) -> Column:
    """True for texts that hold none of the finder's items."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf("boolean")
    def free(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            clean = np.ones(len(part), bool)
            for first, texts in chunks(part):
                clean[[first + text for text, _, _ in shared.value.find(texts)]] = False
            yield pd.Series(clean)

    return free("text")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    for finder in leak_finders(benchmark):
        docs = docs.filter(free_of(finder, docs))
    return docs


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
