"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all training: a fifth of them, by the checksum of their id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def some_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones each time: those whose key has the smallest hashes.

    Keys must be distinct. Rows far beyond the last place are dropped where they are, so that tasks hand on few more than are taken.
    """
    place = F.xxhash64(F.lit(7), F.col(key))
    about = df.agg(F.approx_count_distinct(key, 0.02)).first()[0]
    return df.where((place / F.lit(2.0 ** 64) + 0.5) * about <= 1.2 * most + 100).orderBy(place, key).limit(most)


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``most`` labelled documents that are not held out.

    Labels that are null are left out; an id with several labels has its greatest. The sample's ids are
    chosen before they meet the texts, so only they are sent to where the documents are.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label")))
    chosen = some_rows(known, "id", most)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
