"""Prefilter a large table by the keys of an incremental batch to avoid shuffling the whole table.

The batch's keys are added to a Bloom filter: a table of 64-bit words in which each key sets three bits of one word.
The filter is broadcast and probed while the existing rows are scanned. Its size is fixed, so a very large batch
only raises the false positive rate, which is about 5% at ten keys per word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of words in the Bloom filter. Each takes about 30 bytes on every executor.
WORDS_SETTING = "spark.bankstrata.prefilterWords"
DEFAULT_WORDS = 2**21


def split_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows whose keys may occur in ``incoming`` and the rest, without shuffling either.

    The first result holds every row that matches an incoming key under GROUP BY equality, plus a few false positives.
    The key columns must have the same types on both sides.
    """
    word_count = int(
        existing.sparkSession.conf.get(WORDS_SETTING, None) or DEFAULT_WORDS
    )
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {word_count})").alias(
        "_word"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )

    bloom_filter = incoming.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = existing.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*existing.columns), joined.filter(
        ~may_match
    ).select(*existing.columns)
