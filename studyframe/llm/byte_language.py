"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and labels every position with a language;
a document's probabilities are the mean over its positions. It is written and trained in numpy, by
backpropagation through time, on windows from a bounded sample of labelled documents, in which every
language has an equal part or all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.llm import batches as memory
from studyframe.llm import words

UNKNOWN = "und"
#: The sample: so many documents, and from each so many pieces of so many characters, spread over its whole text.
DOCUMENTS, PIECES, PIECE = 4000, 12, 64
HIDDEN, TRAIN_WIDTH, BATCH, STEPS = 12, 48, 256, 160
#: Texts are read in windows of so many bytes, of which so many are computed at once.
WIDTH, TOGETHER = 96, 1024
_PAD = 256  # follows the last byte of a text that doesn't fill its window


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, -1, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def start(languages: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Random parameters: for each direction input, recurrent and output weights, and the output's bias."""
    rng, weights = np.random.default_rng(seed), {}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = rng.normal(0, 0.3, (_PAD + 1, 3 * HIDDEN))
        weights[f"{way}_state"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN))
        weights[f"{way}_out"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, languages))
    return {k: v.astype(np.float32) for k, v in weights.items()} | {"bias": np.zeros(languages, np.float32)}


def _states(codes: np.ndarray, weights: dict, way: str, kept: list | None = None) -> np.ndarray:
    """The state after each position, for windows in columns; ``kept`` collects what training needs."""
    inputs, recurrent, n = weights[f"{way}_in"], weights[f"{way}_state"], HIDDEN
    state = np.zeros((codes.shape[1], n), np.float32)
    out = np.empty((*codes.shape, n), np.float32)
    for t in range(len(codes)) if way == "ahead" else range(len(codes) - 1, -1, -1):
        given, own = inputs[codes[t]], state @ recurrent
        gates = _sigmoid(given[:, :2 * n] + own[:, :2 * n])
        keep, use = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n:] + use * own[:, 2 * n:])
        if kept is not None:
            kept.append((t, state, keep, use, own[:, 2 * n:], fresh))
        state = fresh + keep * (state - fresh)
        out[t] = state
    return out


def position_probabilities(codes: np.ndarray, weights: dict) -> np.ndarray:
    """The probability of each language at each position of each window (positions in rows)."""
    scores = (_states(codes, weights, "ahead") @ weights["ahead_out"] + _states(codes, weights, "back") @ weights["back_out"]
              + weights["bias"])
    scores -= scores.max(axis=2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    return scores


def gradients(codes: np.ndarray, labels: np.ndarray, weights: dict) -> tuple[float, dict[str, np.ndarray]]:
    """The mean cross-entropy over all positions that hold a byte, and its gradient for every parameter."""
    kept = {way: [] for way in ("ahead", "back")}
    states = {way: _states(codes, weights, way, kept[way]) for way in kept}
    scores = sum(states[way] @ weights[f"{way}_out"] for way in kept) + weights["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    error = np.exp(scores)
    error /= error.sum(axis=2, keepdims=True)
    real = (codes != _PAD)[:, :, None]
    count = max(1, int(real.sum()))
    own = np.take_along_axis(error, np.broadcast_to(labels[None, :, None], (*codes.shape, 1)), 2)
    loss = float(-(np.log(own + 1e-9) * real).sum() / count)
    error[:, np.arange(labels.size), labels] -= 1
    error *= real / np.float32(count)
    found, n = {"bias": error.sum((0, 1))}, HIDDEN
    for way in kept:
        found[f"{way}_out"] = np.einsum("tbh,tbc->hc", states[way], error, optimize=True)
        given = np.zeros_like(weights[f"{way}_in"])
        recurrent, into = np.zeros_like(weights[f"{way}_state"]), error @ weights[f"{way}_out"].T
        later = np.zeros_like(states[way][0])
        for t, before, keep, use, own_fresh, fresh in reversed(kept[way]):
            later = later + into[t]
            d_fresh = later * (1 - keep) * (1 - fresh * fresh)
            d_keep = later * (before - fresh) * keep * (1 - keep)
            d_use = d_fresh * own_fresh * use * (1 - use)
            d_own = np.concatenate([d_keep, d_use, d_fresh * use], axis=1)
            np.add.at(given, codes[t], np.concatenate([d_keep, d_use, d_fresh], axis=1))
            recurrent += before.T @ d_own
            later = later * keep + d_own @ weights[f"{way}_state"].T
        found[f"{way}_in"], found[f"{way}_state"] = given, recurrent
    return loss, {k: v.astype(np.float32) for k, v in found.items()}


def train(pieces: list[bytes], labels: np.ndarray, languages: int, steps: int = STEPS, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network to pieces of text of known language, with Adam."""
    rng, weights = np.random.default_rng(seed), start(languages, seed)
    codes = np.full((TRAIN_WIDTH, len(pieces)), _PAD, np.int64)
    for i, piece in enumerate(pieces):
        own = np.frombuffer(piece[:TRAIN_WIDTH], np.uint8)
        codes[:own.size, i] = own
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(pieces), BATCH)
        _, found = gradients(codes[:, chosen], labels[chosen], weights)
        size = min(1.0, 5 / (1e-9 + np.sqrt(sum(float((g * g).sum()) for g in found.values()))))
        rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / steps))
        for k, g in found.items():
            mean[k] += 0.1 * (g * size - mean[k])
            square[k] += 0.01 * ((g * size) ** 2 - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return weights


def document_probabilities(data: np.ndarray, at: np.ndarray, weights: dict) -> np.ndarray:
    """The mean probability of each language over all bytes of each text; zeros for an empty one."""
    sizes = np.diff(at)
    windows = -(-sizes // WIDTH)
    text = np.repeat(np.arange(sizes.size), windows)
    nth = np.arange(text.size) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = at[:-1][text] + nth * WIDTH
    left = at[1:][text] - begin
    totals = np.zeros((sizes.size, weights["bias"].size))
    padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)]).astype(np.int16)
    for i in range(0, text.size, TOGETHER):
        part = slice(i, i + TOGETHER)
        places = np.arange(WIDTH)[:, None]
        real = places < left[part]
        codes = np.where(real, padded[begin[part] + places], _PAD)
        found = np.einsum("tbc,tb->bc", position_probabilities(codes, weights), real.astype(np.float32), optimize=True)
        np.add.at(totals, text[part], found)
    return totals / np.maximum(sizes, 1)[:, None]


def last_place(sizes: list[int], most: int) -> float:
    """Up to which place all languages are taken if they give ``most`` documents together."""
    left = sorted(sizes)
    while left and left[0] * len(left) < most:
        most -= left.pop(0)
    return most / len(left) if left else max(sizes)


def fit(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], dict]:
    """The languages and the network learned from ``docs``; rows without a language or text are left out."""
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), text)
    spread = F.greatest(F.length(text) - PIECE, F.lit(0)) + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        F.col(text), (F.pmod(F.xxhash64(F.col("id"), i), spread) + 1).cast("int"), F.lit(PIECE)))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size")).collect()
    languages = sorted(row.lang for row in sizes)
    if not languages:
        return [UNKNOWN], start(1)
    # a document's place within its language, as its hash has it: the first places of all languages are taken
    place = (F.xxhash64(F.lit(7), "id") / F.lit(2.0 ** 64) + 0.5) * F.col("size")
    last = last_place([row.size for row in sizes], DOCUMENTS)
    sizes = F.broadcast(docs.sparkSession.createDataFrame(sizes, "lang string, size long"))
    sample = (known.join(sizes, "lang").withColumn("place", place).where(F.col("place") <= 1.2 * last + 20)
              .select("id", "lang", pieces.alias("pieces"), "place").orderBy("place", "id").limit(DOCUMENTS).collect())
    found = [(piece.encode(), languages.index(row.lang)) for row in sample for piece in dict.fromkeys(row.pieces)]
    return languages, train([piece for piece, _ in found], np.array([label for _, label in found]), len(languages))


def identify(docs: DataFrame, model: tuple[list[str], dict], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its probability), which replace columns of these names.

    A text that is null, empty or without letters is ``und`` with score 0. Repeated rows have equal results.
    """
    languages, weights = model

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, at = words.utf8(texts)
            found = [document_probabilities(data[at[i]:at[j]], at[i:j + 1] - at[i], weights) for i, j in words.runs(at)]
            found = np.concatenate(found) if found else np.zeros((0, len(languages)))
            letters = np.array([any(map(str.isalpha, value.as_py() or "")) for value in texts], bool)
            best = found.argmax(1) if len(found) else np.zeros(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array([languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], pa.string()),
                 pa.array(np.where(letters, np.clip(found.max(1), 0, 1), 0.0) if len(found) else [], pa.float64())], ["lang", "score"])
        memory.give_back()

    return (docs.withColumn("__found", predicted(text))
            .withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found"))
