"""URL rules by host and path: a Bloom filter picks possible matches, a join confirms them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import bloom
from feedworks.llm.tables import corpus_table

#: Verdict, host and start of the path. A rule covers its host and all subdomains.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Verdict for a URL that no rule covers.
UNLISTED = "allow"
#: The filter takes 64 bytes a block, 1 MB in all, and stays sharp up to about 800,000 rules.
FILTER_BLOCKS = 16_384
MAX_BROADCAST_RULES = 100_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", PARTS, group), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that covers each ``url``, and its ``verdict``.

    ``rules`` has verdict, host and path. Each URL is looked up under every parent
    domain of its host and every start of its path that is as long as some rule's
    path. Only the look-ups that the Bloom filter lets through reach the join, which
    removes its false positives. A small rule list is broadcast after a count; a
    longer one is shuffled. Null, empty and odd URLs match no rule and get the
    verdict UNLISTED; repeated rows stay; input columns with the added names are
    replaced.
    """
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("_path")).distinct().collect())
    table = urls.sparkSession.sparkContext.broadcast(
        bloom.build(rules.select(F.xxhash64("_host", "_path").alias("hash")), FILTER_BLOCKS))

    @F.pandas_udf("boolean")
    def listed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(bloom.may_contain(table.value, part.to_numpy()))

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    pages = split_url(urls.drop("host", "path", "rule", "verdict"))
    kept = pages.columns
    lookups = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.struct(
        d.alias("host"), s.alias("path")))))
    tried = (pages.withColumn("_row", F.monotonically_increasing_id())
             .withColumn("_try", F.explode_outer(lookups))
             .withColumn("_hit", listed(F.xxhash64("_try.host", "_try.path")))
             .withColumns({"_in": F.when(F.col("_hit"), F.col("_try.host")),
                           "_at": F.when(F.col("_hit"), F.col("_try.path"))}).drop("_try", "_hit"))
    if rules.count() <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    found = tried.join(rules, (F.col("_in") == F.col("_host")) & (F.col("_at") == F.col("_path")), "left")
    rule = F.when(F.col("_host").isNotNull(), F.struct(
        (F.length("_host") + F.length("_path")).alias("length"), F.length("_host").alias("host_length"),
        F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict")))
    return (found.groupBy("_row").agg(F.first(F.struct(*kept)).alias("_page"), F.max(rule).alias("_best"))
            .select("_page.*", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(UNLISTED)).alias("verdict")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL under RULES."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = corpus_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "url")
