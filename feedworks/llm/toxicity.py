"""Toxicity from two Kneser-Ney models, one of toxic and one of ordinary texts.

Each model estimates a word from four levels: the word after the one before it, the
word alone, its stem (the first letters, which inflected forms share), and counts
pooled over both classes.
Counts are Kneser-Ney continuation counts: in how many documents a word or pair
occurs, and how many different words a stem begins. From every share a discount is taken
and given to the next level, so rare expressions are judged by the shared counts
and say little about the class. A text's score compares its mean log
likelihood per word under the two models.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.labels import held_out, likely_labelled, training_labels
from feedworks.llm.tables import corpus_table, stored

STEM = 5
#: Counts taken off each entry, as counts of the class that has fewer. The number is the same for a
#: corpus of any size, so a larger one tells more expressions apart.
DISCOUNT = 4
#: Texts whose words and pairs are summed up at a time.
COUNTED_TEXTS = 2_000
#: Stands between the words of a pair, and in no word.
AND = "_"
#: Pairs, words and stems that are sent to the executors at most; a larger model is joined with the texts' words.
HELD_ENTRIES = 500_000
#: The discount also takes this many times the entry's share of the pooled counts, in which both classes
#: weigh the same. An entry speaks for a class only if its share there is MARGIN / (2 - MARGIN) times that
#: in the other, 2.3 times; words of one language or topic, about as common in both, speak for neither.
MARGIN = 1.4
#: Scored documents that the final two-parameter calibration is fitted on, at most.
CALIBRATION_ROWS = 20_000

WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def pairs_of(words: list[str]) -> Iterator[str]:
    """Each word with the one before it."""
    return map(AND.join, zip(words, words[1:]))


class Ratios(dict):
    """Log of toxic over ordinary likelihood by word; an unknown word takes its stem's.

    Pairs hold what the word before adds to that.
    """

    def __init__(self, words: dict, stems: dict, pairs: dict, unknown: float):
        super().__init__(words)
        self.stems, self.pairs, self.unknown = stems, pairs, unknown

    def __missing__(self, word):
        return self.stems.get(word[:STEM], self.unknown)

    def __reduce__(self):
        return Ratios, (dict(self), self.stems, self.pairs, self.unknown)

    def mean(self, text: str | None) -> float:
        words = words_of(text)
        added = sum(self.pairs[pair] for pair in pairs_of(words) if pair in self.pairs) if self.pairs else 0.0
        return (sum(map(self.__getitem__, words)) + added) / max(1, len(words))


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """A pair's words as one number: the second one's id above that of the first."""
    return (ids[1:] << np.uint64(32) | ids[:-1]).view(np.int64)


def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a word or a pair of words, summed up for some texts at a time."""
    for part in parts:
        for start in range(0, len(part), COUNTED_TEXTS):
            some = part.iloc[start:start + COUNTED_TEXTS]
            texts = [words_of(text) for text in some["text"]]
            names = sorted(set().union(*texts))
            place = {word: k for k, word in enumerate(names)}
            ids = np.array([zlib.crc32(word.encode()) for word in names], np.uint64)
            words, pairs = ([], []), ([], [])
            for text, label in zip(texts, some["label"]):
                at = np.fromiter(map(place.__getitem__, text), np.int64, len(text))
                words[label].append(np.unique(at))
                pairs[label].append(np.unique(pair_keys(ids[at])))
            seen = [np.bincount(np.concatenate(w), minlength=len(names)) if w else np.zeros(len(names), np.int64) for w in words]
            yield pd.DataFrame({"word": names, "pair": 0, "ordinary": seen[0], "toxic": seen[1]})
            for label, keys in enumerate(pairs):
                if keys:
                    keys, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield pd.DataFrame({"word": None, "pair": keys, "ordinary": n * (1 - label), "toxic": n * label})


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents of each class (``ordinary``, ``toxic``) that hold a ``word`` or a pair of them.

    All pairs of both classes are counted, as numbers made of their words' checksums. Those
    that the discount leaves nothing of are dropped, and the others get their words back.
    """
    # One kind of join for every size, so that what is shuffled grows with the input and not in a jump.
    counts = (likely_labelled(docs, labels).join(labels.hint("merge"), "doc_id").select("text", "label")
              .mapInPandas(counted, "word string, pair long, ordinary long, toxic long")
              .groupBy("word", "pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
              .filter(F.col("word").isNotNull() | (F.greatest("ordinary", "toxic") > DISCOUNT)))
    counts = stored(counts, "toxicity-hashed-counts")
    words = counts.filter("word IS NOT NULL").drop("pair")
    pairs = counts.filter("word IS NULL").drop("word")
    # Of words with one checksum, the most frequent stands for all.
    names = words.groupBy(F.crc32(F.encode("word", "UTF-8")).alias("id")).agg(F.max_by("word", F.struct(F.col("ordinary") + F.col("toxic"), "word")).alias("name"))
    first, second = F.col("pair").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("pair", 32)
    pairs = (pairs.withColumn("id", first).join(names.withColumnRenamed("name", "first"), "id")
             .withColumn("id", second).join(names.withColumnRenamed("name", "second"), "id"))
    return words.unionByName(pairs.select(F.concat_ws(AND, "first", "second").alias("word"), "ordinary", "toxic"))


def class_totals(counts: DataFrame) -> list[float]:
    return [float(t or 0) for t in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()]


def level(counts: DataFrame, name: str, total: list[float] | None = None) -> tuple[DataFrame, list[float]]:
    """The entries that exceed the discount in either class, and each class's share left for the next level.

    The result has the discounted share of each class and the entry's share of the
    pooled counts. Shares are of ``total``, each class's count of all entries by default.
    """
    total = total or class_totals(counts)
    if min(total) == 0:
        none = F.lit(0.0)
        return counts.select(name, none.alias("ordinary"), none.alias("toxic"), none.alias("shared")).limit(0), [1.0, 1.0]
    cut = DISCOUNT / min(total)
    share = [F.col(k) / t for k, t in zip(("ordinary", "toxic"), total)]
    pooled = (share[0] + share[1]) / 2
    over = [F.greatest(s - cut - MARGIN * pooled, F.lit(0.0)) for s in share]
    shares = counts.select(name, over[0].alias("ordinary"), over[1].alias("toxic"), pooled.alias("shared"))
    table = shares.filter("ordinary > 0 OR toxic > 0")
    return table, [1 - (taken or 0.0) for taken in table.agg(F.sum("ordinary"), F.sum("toxic")).first()]


def word_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Log of toxic over ordinary likelihood as ``ratio``, by ``word``, ``stem`` and ``pair``, and that of unknown words.

    A pair's is what it adds to its second word's.
    """
    pair_counts, counts = (counts.filter(F.contains("word", F.lit(AND)) == is_pair) for is_pair in (True, False))
    stems = stored(counts.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(
        F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count_if(F.col("toxic") > 0).alias("toxic")), "toxicity-stems")
    words, rest = level(counts, "word")
    stems, stem_rest = level(stems, "stem")
    stems = stems.select("stem", *[(F.col(k) / F.col("shared") + left).alias(f"stem_{k}")
                                   for k, left in zip(("ordinary", "toxic"), stem_rest)], "shared")
    of_word = [F.col(k) + left * F.col("shared") * F.coalesce(f"stem_{k}", F.lit(stem_left))
               for k, left, stem_left in zip(("ordinary", "toxic"), rest, stem_rest)]
    by_word = (words.withColumn("stem", F.substring("word", 1, STEM)).join(stems.drop("shared"), "stem", "left")
               .select("word", F.log(of_word[1] / of_word[0]).alias("ratio")))
    by_stem = stems.select("stem", F.log(rest[1] * F.col("stem_toxic") / (rest[0] * F.col("stem_ordinary"))).alias("ratio"))
    by_word, by_stem = stored(by_word, "toxicity-word-ratios"), stored(by_stem, "toxicity-stem-ratios")
    unknown = math.log(rest[1] * stem_rest[1] / (rest[0] * stem_rest[0]))
    pairs, pair_rest = level(pair_counts, "word", class_totals(counts))
    second = F.substring_index("word", AND, -1)
    alone = F.exp(F.coalesce("word_ratio", "stem_ratio", F.lit(unknown)))
    by_pair = (pairs.select(F.col("word").alias("pair"), second.alias("word"), "ordinary", "toxic", "shared")
               .join(by_word.withColumnRenamed("ratio", "word_ratio"), "word", "left").withColumn("stem", F.substring("word", 1, STEM))
               .join(by_stem.withColumnRenamed("ratio", "stem_ratio"), "stem", "left")
               .select("pair", F.log((F.col("toxic") + pair_rest[1] * F.col("shared") * alone)
                                     / (F.col("ordinary") + pair_rest[0] * F.col("shared")) / alone).alias("ratio")))
    return by_word, by_stem, stored(by_pair, "toxicity-pair-ratios"), unknown


def train(docs: DataFrame, labels: DataFrame) -> tuple[Ratios | tuple, float, float]:
    """The word ratios and the slope and intercept that turn a text's mean ratio into a chance.

    Counts cover every labelled document; ``labels`` has doc_id and label. Without
    documents of both classes every score is 0.5.
    """
    *tables, unknown = ratios = word_ratios(stored(word_counts(docs, labels), "toxicity-counts"))
    if sum(table.count() for table in tables) <= HELD_ENTRIES:
        ratios = Ratios(*(dict(table.toPandas().itertuples(index=False, name=None)) for table in tables), unknown)
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "label").limit(CALIBRATION_ROWS))
    return ratios, *calibrate(with_ratio(docs.select("doc_id", "text").join(sample, "doc_id"), ratios))


def with_ratio(docs: DataFrame, ratios: Ratios | tuple) -> DataFrame:
    """Add ``_ratio``, the mean log ratio of toxic to ordinary likelihood over all words of ``text``."""
    if not isinstance(ratios, Ratios):
        return with_joined_ratio(docs, *ratios)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def mean_ratio(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([shared.value.mean(text) for text in part], dtype=float)

    return docs.withColumn("_ratio", mean_ratio("text"))


def with_joined_ratio(docs: DataFrame, words: DataFrame, stems: DataFrame, pairs: DataFrame, unknown: float) -> DataFrame:
    """Add ``_ratio`` from tables of any size: each text's words and pairs are joined with them and summed up again.

    Texts are told apart by their hash. Equal texts add up to the same mean.
    """
    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [(key, words_of(text)) for key, text in zip(part["_text"], part["text"])]
            rows = [(key, word, n) for key, words in texts for word, n in Counter([*words, *pairs_of(words)]).items()]
            if rows:
                yield pd.DataFrame(rows, columns=["_text", "word", "n"])

    key = F.md5("text")
    is_pair = F.contains("word", F.lit(AND))
    words = words.withColumn("known", F.col("ratio")).drop("ratio").union(pairs.select("pair", "ratio"))
    ratio = F.when(is_pair, F.coalesce("known", F.lit(0.0))).otherwise(F.coalesce("known", stems["ratio"], F.lit(unknown)))
    means = (docs.select(key.alias("_text"), "text").dropna().mapInPandas(counted, "_text string, word string, n long")
             .join(words, "word", "left").join(stems, F.substring("word", 1, STEM) == stems["stem"], "left")
             .groupBy("_text").agg((F.sum(F.col("n") * ratio) / F.sum(F.when(~is_pair, F.col("n")))).alias("_ratio")))
    return (docs.withColumn("_text", key).join(means, "_text", "left").drop("_text")
            .withColumn("_ratio", F.coalesce("_ratio", F.lit(0.0))))


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the logistic curve of ``label`` over ``_ratio``, by Newton's method.

    It is fitted on CALIBRATION_ROWS pairs of numbers at most; if there are more, a hash
    of the text chooses.
    """
    rows = (scored.select("_ratio", "label", F.xxhash64("text").alias("_key")).orderBy("_key").limit(CALIBRATION_ROWS)
            .toPandas())
    if rows["label"].nunique() < 2 or rows["_ratio"].std() == 0:
        return 0.0, 0.0
    scale = rows["_ratio"].std()
    x = np.column_stack([rows["_ratio"] / scale, np.ones(len(rows))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6]),
                             x.T @ (p - rows["label"]) + np.array([0.1, 1e-6]) * w)
    return float(w[0] / scale), float(w[1])


def with_toxicity(docs: DataFrame, model: tuple[Ratios | tuple, float, float], name: str = "score") -> DataFrame:
    """Add the chance that ``text`` is toxic, 0 to 1, computed from the whole text.

    Null and empty texts count as texts without evidence for either class; repeated
    rows stay; an input column of that name is replaced.
    """
    ratios, slope, intercept = model
    return (with_ratio(docs, ratios)
            .withColumn(name, 1 / (1 + F.exp(-(slope * F.col("_ratio") + intercept)))).drop("_ratio"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs, training_labels(corpus_table(spark, base, "labels"), "toxic"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
