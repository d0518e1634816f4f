"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A long text is cut in halves, each half is encoded by itself, and the two id lists are joined: only a
window around the cut is encoded again. The window grows until both its edges lie where a visible
character is followed by a space. There the split pattern always ends a match, whatever stands on
either side, so every token outside the window is final. Decoding concatenates the bytes of the halves.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.llm import batches as memory

#: How a text is split before merging: contractions, words, numbers and signs, each with the space before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of at most so many characters, and so many ids, are leaves of the tree.
LEAF = 1 << 14


@functools.cache
def load_ranks(ranks_file: str):
    """The encoding of a rank file, with the bytes length of each id."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        widths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), widths


def _final_cut(text: str, i: int) -> bool:
    return i in (0, len(text)) or (text[i] == " " and not text[i - 1].isspace())


def _window(text: str, low: int, cut: int, high: int) -> tuple[int, int]:
    """The smallest window tried around ``cut`` whose edges are final, within ``low`` and ``high``."""
    reach, left, right = 16, None, None
    while left is None or right is None:
        if left is None:
            first = max(low, cut - reach)
            left = low if first == low else next((i for i in range(cut - 1, first, -1) if _final_cut(text, i)), None)
        if right is None:
            last = min(high, cut + reach)
            right = next((i for i in range(cut + 1, last) if _final_cut(text, i)), high if last == high else None)
        reach *= 2
    return left, right


def encode_tree(text: str, encode: Callable[[str], np.ndarray], widths: np.ndarray, leaf: int = LEAF,
                low: int = 0, high: int | None = None) -> np.ndarray:
    """The ids of ``text[low:high]``, equal to encoding it at once."""
    high = len(text) if high is None else high
    if high - low <= leaf:
        return encode(text[low:high])
    cut = (low + high) // 2
    left = encode_tree(text, encode, widths, leaf, low, cut)
    right = encode_tree(text, encode, widths, leaf, cut, high)
    first, last = _window(text, low, cut, high)
    replaced = len(text[first:cut].encode()), len(text[cut:last].encode())
    keep = left.size - np.searchsorted(np.cumsum(widths[left[::-1]]), replaced[0] + 1) if replaced[0] else left.size
    skip = np.searchsorted(np.cumsum(widths[right]), replaced[1] + 1) if replaced[1] else 0
    return np.concatenate([left[:keep], encode(text[first:last]), right[skip:]])


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = LEAF) -> bytes:
    """The bytes of ``ids``."""
    if ids.size <= leaf:
        return decode(ids.tolist())
    half = ids.size // 2
    return decode_tree(ids[:half], decode, leaf) + decode_tree(ids[half:], decode, leaf)


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in column ``ids``, which replaces one of that name.

    No special tokens are added, and their names inside texts are ordinary text. Null and empty texts
    have an empty list.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, widths = load_ranks(ranks_file)

        def once(part: str) -> np.ndarray:
            return np.array(encoding.encode_ordinary(part), np.int32)

        for texts in batches:
            lists = [encode_tree(value.as_py() or "", once, widths) for value in texts]
            ends = np.cumsum([0, *map(len, lists)])
            flat = np.concatenate(lists) if lists else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
        memory.give_back()

    return docs.withColumn(ids, encoded(text))


def decode(docs: DataFrame, ranks_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that ``ids`` stand for in column ``decoded``; a null list gives no bytes."""

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, _ = load_ranks(ranks_file)
        for lists in batches:
            yield pa.array([decode_tree(np.asarray(value.values) if value.is_valid else np.zeros(0, np.int32),
                                        encoding.decode_bytes) for value in lists], pa.binary())
        memory.give_back()

    return docs.withColumn(decoded, joined(ids))
