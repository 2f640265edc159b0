"""A blocked Bloom filter: set membership in bounded memory, without false negatives.

A key sets PROBES bits within one 512-bit block, so a lookup touches one cache
line. Spark tasks build the blocks and numpy reads them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBES = 6
WORDS_PER_BLOCK = 8


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The block of each 64-bit hash and its bit positions (0 to 511) in that block."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    step = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(9)
    return block, [(step >> np.uint64(9 * i)) & np.uint64(511) for i in range(PROBES)]


def build(keys: DataFrame, blocks: int) -> np.ndarray:
    """A filter of ``blocks`` * 64 bytes over the long column ``hash`` of ``keys``.

    Its size is set by ``blocks`` alone; more keys raise the share of false
    positives, never the memory. Null hashes are skipped.
    """
    def words(parts):
        table = np.zeros(blocks * WORDS_PER_BLOCK, np.uint64)
        for part in parts:
            block, bits = _places(part["hash"].to_numpy(), blocks)
            for bit in bits:
                np.bitwise_or.at(table, (block * np.uint64(8) + (bit >> np.uint64(6))).astype(np.int64),
                                 np.uint64(1) << (bit & np.uint64(63)))
        used = np.flatnonzero(table)
        yield pd.DataFrame({"words": [used.astype(np.int32).tobytes()], "bits": [table[used].tobytes()]})

    # Keys of one block meet in one task, so the tasks return each word of the filter once.
    dealt = keys.select("hash").dropna().repartition(F.pmod(F.shiftrightunsigned("hash", 32), F.lit(blocks)))
    table = np.zeros(blocks * WORDS_PER_BLOCK, np.uint64)
    for words_set, bits in dealt.mapInPandas(words, "words binary, bits binary").toLocalIterator():
        table[np.frombuffer(words_set, np.int32)] |= np.frombuffer(bits, np.uint64)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash may be a key of the filter; False is certain."""
    block, bits = _places(hashes, len(table) // WORDS_PER_BLOCK)
    hit = np.ones(len(hashes), bool)
    for bit in bits:
        word = table[(block * np.uint64(8) + (bit >> np.uint64(6))).astype(np.int64)]
        hit &= (word >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return hit
