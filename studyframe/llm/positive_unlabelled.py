"""A quality classifier from trusted positives and unlabelled web text.

No bad document is ever labelled. The unlabelled documents are a mixture of good ones, whose share (the
class prior) is estimated, and bad ones. Subtracting the good ones' part from the mixture's risk gives an
unbiased estimate of the bad ones' risk; it is kept from going negative, where it would only reward
memorising the sample. The model is a small network on statistics of a text's bytes, words and lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe.llm import words
from studyframe.llm.samples import some_rows

#: Most trusted and most unlabelled documents that a model is fitted on.
TRUSTED, UNLABELLED = 8000, 12000
HIDDEN, STEPS, BATCH = 16, 1200, 512

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>=+~^_@\\/{}[]", b"\"'()-", b"\n", b" \t\r"]
_MEMBERS = np.array([np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in _CLASSES])
FEATURES = len(_CLASSES) + 8


def text_features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of numbers for each text: shares of kinds of characters, lengths, and how much repeats."""
    n = at.size - 1
    out = np.zeros((n, FEATURES))
    size = np.diff(at)
    for k, members in enumerate(_MEMBERS):
        sums = np.concatenate([[0], np.cumsum(members[data])])
        out[:, k] = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(size, 1)
    found, first = words.word_hashes(data, at)
    pairs, first_pair = words.shingles(found, first, 2)
    count = np.diff(first)
    for i in range(n):
        own, own_pairs = found[first[i]:first[i + 1]], pairs[first_pair[i]:first_pair[i + 1]]
        if own.size:
            _, times = np.unique(own, return_counts=True)
            out[i, -8] = times.size / own.size ** 0.8  # the vocabulary of a longer text grows more slowly
            out[i, -7] = times.max() / own.size
            out[i, -6] = np.unique(own_pairs).size / own_pairs.size
    out[:, -5] = np.log1p(count)
    out[:, -4] = size / np.maximum(count, 1) / 10
    out[:, -3] = np.log1p(size) / 5
    out[:, -2] = np.sqrt(out[:, 4])
    out[:, -1] = np.sqrt(out[:, 0])
    return out


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones, from scores that tell the two samples apart.

    Whatever region is chosen, the unlabelled share in it is at least the prior times the trusted share.
    The smallest ratio over regions of low scores taken away bounds the prior. It errs to the low side: with
    too high a prior the good ones would explain the whole mixture, and nothing would be learned as bad.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.5, 26))
    ratios = []
    for cut in cuts:
        good, mixed = (trusted >= cut).mean(), (unlabelled >= cut).mean()
        ratios.append((mixed - 2 * np.sqrt(mixed * (1 - mixed) / unlabelled.size)) / good)
    return float(np.clip(min(ratios), 0.05, 0.98))


def _score(x: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w["a"] + w["b"])
    return hidden, hidden @ w["c"] + x @ w["e"] + w["d"]


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, seed: int = 0) -> dict:
    """Minimise the non-negative unbiased risk; without a ``prior``, a first fit estimates it."""
    both = np.concatenate([trusted, unlabelled])
    centre, spread = both.mean(0), both.std(0) + 1e-3
    good, mixed = (np.clip((s - centre) / spread, -6, 6) for s in (trusted, unlabelled))

    def descend(share: float | None, good: np.ndarray, mixed: np.ndarray) -> dict:
        rng = np.random.default_rng(seed)
        w = {"a": rng.normal(0, 0.3, (good.shape[1], HIDDEN)), "b": np.zeros(HIDDEN), "c": np.zeros(HIDDEN),
             "e": np.zeros(good.shape[1]), "d": np.zeros(1)}
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            x = np.concatenate([good[rng.integers(0, len(good), BATCH)], mixed[rng.integers(0, len(mixed), BATCH)]])
            hidden, score = _score(x, w)
            p = 1 / (1 + np.exp(-score))
            as_bad = np.logaddexp(0, score)
            push = np.zeros(2 * BATCH)
            if share is None:  # tell the samples apart
                push[:BATCH], push[BATCH:] = p[:BATCH] - 1, p[BATCH:]
            elif as_bad[BATCH:].mean() - share * as_bad[:BATCH].mean() >= 0:
                push[:BATCH], push[BATCH:] = share * (p[:BATCH] - 1) - share * p[:BATCH], p[BATCH:]
            else:  # the bad ones' risk fell below zero: step back from what made it so
                push[:BATCH], push[BATCH:] = share * p[:BATCH], -p[BATCH:]
            push /= BATCH
            inner = push[:, None] * w["c"] * (1 - hidden * hidden)
            found = {"a": x.T @ inner, "b": inner.sum(0), "c": hidden.T @ push, "e": x.T @ push, "d": push.sum(keepdims=True)}
            for k, g in found.items():
                g = g + 1e-4 * w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] = w[k] - 0.01 * (1 - (step - 1) / STEPS) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return w

    if prior is None:  # scores of documents that the first fit did not see
        apart = descend(None, good[::2], mixed[::2])
        prior = estimate_prior(_score(good[1::2], apart)[1], _score(mixed[1::2], apart)[1]) if min(len(good), len(mixed)) > 1 else 0.5
    return descend(prior, good, mixed) | {"centre": centre, "spread": spread, "prior": prior}


def probabilities(features: np.ndarray, model: dict) -> np.ndarray:
    """The probability that each row is good."""
    scaled = np.clip((features - model["centre"]) / model["spread"], -6, 6)
    return 1 / (1 + np.exp(-np.clip(_score(scaled, model)[1], -50, 50)))


def _of_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    data, at = words.utf8(texts)
    for i, j in words.runs(at):
        yield text_features(data[at[i]:at[j]], at[i:j + 1] - at[i])


def feature_column(text: str) -> Column:
    """The features of each text as an array; null counts as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        flat = np.concatenate([np.zeros((0, FEATURES)), *_of_runs(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * FEATURES), pa.array(flat.ravel()))

    return features(text)


def learn(trusted: DataFrame, docs: DataFrame, text: str = "text") -> dict:
    """A model from ``trusted`` (``id``, ``text``: good documents) and the unlabelled ``docs``.

    Without trusted documents it finds every document good.
    """
    good = trusted.select(feature_column("text").alias("f")).limit(TRUSTED).toArrow()["f"].to_pylist()
    docs = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    mixed = some_rows(docs.select("key").distinct(), "key", UNLABELLED)
    mixed = (docs.join(F.broadcast(mixed), "key", "left_semi").dropDuplicates(["key"])
             .select(feature_column("text").alias("f")).toArrow()["f"].to_pylist())
    if not good or not mixed:
        return fit(np.zeros((1, FEATURES)), np.zeros((1, FEATURES)), 0.98)
    return fit(np.array(good), np.array(mixed))


def with_scores(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality in ``score``, which replaces a column of that name.

    Null and empty texts are scored like any other. Repeated rows have equal scores.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(probabilities(f, model) for f in _of_runs(texts))]))

    return docs.withColumn("score", scored(text))
