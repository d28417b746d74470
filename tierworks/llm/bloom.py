"""Bloom filters that are built and probed with built-in functions only.

A filter is a table of 64-bit words. A key belongs to one word and sets one bit in each quarter of it, so a probe is a
single lookup. Words without bits are not stored. A filter never has more than ``max_words`` rows, which is what makes
it safe to broadcast. More keys only mean more false positives, and those cost time but never change a result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tierworks.llm.frames import unused_column_name
from tierworks.runtime import materialize

# 2**29 bits, which pass about 2% of the absent keys while they hold 50 million.
MAX_WORDS = 2**23

_LANES, _LANE_BITS = 4, 16


@dataclass(frozen=True)
class BloomFilter:
    """The stored (``word``, ``bits``) rows of a filter, and the number of words that keys are spread over."""

    table: DataFrame
    words: int

    @classmethod
    def of_keys(
        cls, rows: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """A filter that holds every key of the rows. Null is a key like any other."""
        return cls._merged(
            rows.select(
                _word_index(key, max_words).alias("word"), _bit_mask(key).alias("bits")
            ),
            max_words,
        )

    @classmethod
    def of_repeated_keys(
        cls, rows: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """A filter that holds every key that occurs more than once in some stored rows, and few others.

        Each task inserts its keys into a filter that grows with the table, and counts the insertions per word. In the
        merged filter, a quarter with as many bits as insertions proves that the word's keys all differ. The remaining
        words are folded into a filter of bounded size.
        """
        words = max_words * (2 * rows.count() // max_words + 1)
        seen = rows.groupBy(_word_index(key, words).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits"), F.count("*").alias("insertions")
        )
        lanes = (
            shiftright("bits", lane * _LANE_BITS).bitwiseAND(2**_LANE_BITS - 1)
            for lane in range(_LANES)
        )
        collided = seen.filter(greatest(*map(bit_count, lanes)) < col("insertions"))
        return cls._merged(
            collided.withColumn("word", col("word") % max_words), max_words
        )

    @classmethod
    def _merged(cls, words: DataFrame, count: int) -> BloomFilter:
        return cls(
            materialize(words.groupBy("word").agg(bit_or("bits").alias("bits"))), count
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose key is certainly not in the filter, and those whose key may be. Neither are shuffled."""
        word = unused_column_name(rows, "word")
        bits = unused_column_name(rows, "bits")
        probed = rows.join(
            broadcast(self.table.toDF(word, bits)),
            _word_index(key, self.words) == col(word),
            "left",
        )
        hit = col(bits).bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        return probed.filter(~hit).drop(word, bits), probed.filter(hit).drop(word, bits)


def _word_index(key: Column, words: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 4 * _LANES) % words


def _bit_mask(key: Column) -> Column:
    """One bit per quarter, each chosen by four bits of the hash that the choice of the word leaves unused."""
    hashed = xxhash64(key)
    one = lit(1).cast("long")
    places = (
        shiftright(hashed, 4 * lane).bitwiseAND(_LANE_BITS - 1) + lane * _LANE_BITS
        for lane in range(_LANES)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, at.cast("int")) for at in places),
    )
