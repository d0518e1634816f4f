"""Exact token counts of a subword tokenizer, without making the tokens of any document.

The pieces of such a tokenizer never reach over the start of a word, so a document's count is the sum
over its words of the pieces of each word. A text is cut into pre-tokens (a run of spaces with the
word behind it); the pieces of each distinct pre-token are counted once, and the counts are joined to
the documents' pre-token frequencies and summed. The join is made within each task: frequencies of
all documents would be larger than the texts, so they never leave the task that counted them.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # what the tokenizer writes for a space
_PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Counts of so many distinct pre-tokens are remembered by a task before it starts anew.
REMEMBERED = 500_000


@functools.cache
def load_pieces(model_file: str):
    """The tokenizer of a model file; refuses models whose pieces reach over the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    across = any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.vocab_size()))
    if across or "".join(model.encode(" a  b", out_type=str)) != f"{SPACE}{SPACE}a{SPACE}{SPACE}b":
        raise ValueError(f"{model_file}: its tokens depend on more than single words")
    return model


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text; together they are the text with a space before it."""
    return _PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []


def count_tokens(text: Column, model_file: str) -> Column:
    """The number of tokens of each text, without begin, end or other added tokens. Null counts as empty."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, pieces = load_pieces(model_file), {SPACE: 1}  # a last space is a token; nothing else is so short
        for texts in batches:
            totals = []
            for value in texts:
                frequencies = Counter(pre_tokens(value.as_py() or ""))
                if new := [p for p in frequencies if p not in pieces]:
                    if len(pieces) > REMEMBERED:
                        pieces = {SPACE: 1}
                        new = [p for p in frequencies if p != SPACE]
                    # the tokenizer puts a space before what it is given
                    pieces.update(zip(new, map(len, model.encode([p[1:] for p in new], num_threads=1))))
                totals.append(sum(pieces[p] * n for p, n in frequencies.items()))
            yield pa.array(totals, pa.int64())

    return counted(text)


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty: 0 bytes and 0 tokens. Columns of these names are replaced.
    """
    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "n_tokens": count_tokens(F.col(text), model_file)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
