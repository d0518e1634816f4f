"""A membership filter of fixed size, to drop most non-members before data is shuffled.

It never loses a member. Its size does not depend on the data, so it can be sent to every task; with
very many members it lets more others through, which an exact join afterwards removes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23  # 2**23 bits, one megabyte


def build(df: DataFrame, value: str, bits: int = BITS) -> np.ndarray:
    """The filter of all values of a column of 64-bit hashes, as an array of words with 2**``bits`` bits, one for each slot.

    Each value fills two slots.
    """
    high = F.shiftrightunsigned(F.col(value), 64 - bits)
    next_ones = F.shiftrightunsigned(F.col(value), 64 - 2 * bits).bitwiseAND(F.lit((1 << bits) - 1))
    filled = (df.where(F.col(value).isNotNull()).select(F.explode(F.array(high, next_ones)).alias("slot"))
              .groupBy(F.shiftright("slot", 5).cast("int").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")))
    words = np.zeros(1 << (bits - 5), np.uint32)
    rows = filled.toArrow()
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return words


def may_contain(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may be members; all members are among them."""
    values, bits = values.astype(np.uint64), words.size.bit_length() + 4
    found = np.flatnonzero(_filled(words, values >> np.uint64(64 - bits)))
    both = _filled(words, (values[found] >> np.uint64(64 - 2 * bits)) & np.uint64((1 << bits) - 1))
    out = np.zeros(values.size, bool)
    out[found[both]] = True
    return out


def _filled(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (words[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
