"""Toxicity of texts whose writers disguise words: noisy-channel decoding, then scoring.

A disguised word is read as a lattice: each character may stand for itself or for the letters it
imitates, separators may be dropped, and a run of one letter may be one or two of them. The Viterbi
path under a character language model, counted over the whole corpus, restores the word. Signs at a
word's end may be letters or punctuation, so it is read both ways; and a word with letters doubled is
also read as the lexicon's word with fewer of them, unless it is an ordinary word itself.

Restored words are scored with a lexicon of words and word beginnings that is learned from labelled
documents. A toxic document needs only one insult, and everything else in it is ordinary, so a text is
as toxic as the entries found in it, however long it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.llm import batches as memory
from studyframe.llm import words

#: The letters that a sign or digit imitates.
IMITATES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou"}
#: Log-probabilities of the channel: a letter written as a sign, a character put in, a run drawn out.
_AS_SIGN, _PUT_IN, _DRAWN_OUT = math.log(0.1), math.log(0.002), math.log(0.3)
#: Most labelled documents that a lexicon is learned from.
LABELLED = 6000
#: A lexicon entry must be found in so many different toxic documents, and be toxic so often.
LEAST_TOXIC, LEAST_SHARE = 3, 0.8
#: Entries toxic so often are learned even where others explain the same documents.
SURE = 0.97
#: Beginnings of words of these lengths are entries too, as endings vary.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Of so many learned words with one beginning, the beginning is learned instead.
ENDINGS = 3
#: Words that a task remembers before it starts anew.
REMEMBERED = 200_000
#: Texts of the corpus are folded to these classes: not a letter, a to z, other letters.
_CLASSES = 28
_FOLDED = np.zeros(256, np.int64)
_FOLDED[65:91] = _FOLDED[97:123] = np.arange(1, 27)
_FOLDED[128:] = 27

_SPACED = re.compile(r"(?<![^\s\"'(\[{<«¿¡])[^\s.,;:](?:[ ._*-][^\s.,;:]){3,}(?=[.,;:!?\"')\]}>»]*(?:\s|\Z))")
#: So many one-letter words may stand before a spaced word, as in "u r a".
_ONE_LETTER_WORDS = 3
_BEFORE, _BEHIND = ".,;:?\"'([{<«¿¡#%&-_", ".,;:!?\"')]}>»#%&|*$+-_"
_PUNCTUATION = "".join(sign for sign in _BEHIND if sign not in IMITATES)
_DRAWN, _DOUBLED = re.compile(r"(.)\1\1"), re.compile(r"(.)\1")
_RUN, _LAST_RUN = re.compile(r"(.)\1*", re.S), re.compile(r"(.)\1*\Z", re.S)


def count_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The log-probability of each character after two others, counted over all of ``docs``.

    The table has a number for each three of 28 character classes, so its size is fixed.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES ** 3, np.int64)
        for batch in batches:
            data, at = words.utf8(batch.column(0))
            for i, j in words.runs(at):
                codes = _FOLDED[data[at[i]:at[j]]]
                counts += np.bincount((codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:], minlength=counts.size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"trigram": found, "n": counts[found]})

    table = np.full(_CLASSES ** 3, 0.1)
    rows = docs.select(text).mapInArrow(counted, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    table[rows["trigram"].to_numpy()] += rows["n"].to_numpy()
    table = table.reshape(_CLASSES, _CLASSES, _CLASSES)
    return np.log(table / table.sum(axis=2, keepdims=True))


def _class(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """What each character, or run of one character, may stand for, with the channel's log-probability."""
    steps = []
    for run in re.finditer(r"(.)\1*", word.lower(), re.S):
        char, times = run[1], len(run[0])
        if char.isalpha():
            steps.append([(char * times, 0.0)] if times < 3 else [(char, _DRAWN_OUT), (char * 2, _DRAWN_OUT)])
        else:
            letters = IMITATES.get(char, "")
            share = _AS_SIGN - math.log(max(1, len(letters)))
            steps.append([("", _PUT_IN)] + [(letter * k, share) for letter in letters for k in ((1,) if times == 1 else (1, 2))])
    return steps


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one."""
    paths = {(0, 0): (0.0, None)}  # by the classes of the last two characters; letters are linked backwards
    for options in lattice(word):
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, channel in options:
                x, y, total = a, b, score + channel
                for letter in letters:
                    code = _class(letter)
                    total += model[x, y, code]
                    x, y = y, code
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = total, (text, letters)
        paths = after
    best, parts = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda p: p[0])[1], []
    while best:
        best, letters = best
        parts.append(letters)
    return "".join(reversed(parts))


def plain_word(word: str, model: np.ndarray) -> str:
    """A word in lower case without signs around it; restored if it is disguised."""
    core = word.lstrip(_BEFORE).rstrip(_BEHIND)
    if core.isalpha() and not _DRAWN.search(core.lower()):
        return core.lower()
    return restore(core, model)


def readings(word: str, model: np.ndarray) -> set[str]:
    """The plain words that a word may be: without the signs around it, and with those that imitate letters."""
    found = {plain_word(word, model)}
    core = word.lstrip(_BEFORE).rstrip(_BEHIND)
    if not core:
        return found
    begin = len(word) - len(word.lstrip(_BEFORE))
    whole = word[begin:].rstrip(_PUNCTUATION)
    ends = {core, whole}
    if len(whole) > len(core):  # the last sign may be punctuation behind others that are letters
        ends.add(whole[:max(len(core), _LAST_RUN.search(whole, len(core)).start())].rstrip(_PUNCTUATION))
    if begin and word[begin - 1] in IMITATES:
        ends |= {word[begin - 1] + end for end in ends}
    return found | {restore(end, model) for end in ends - {core}}


def spaced_words(text: str) -> set[str]:
    """Words written with a sign or space between their letters, with and without one-letter words before them."""
    found = set()
    for run in _SPACED.findall(text):
        found.update(run[2 * k:] for k in range(_ONE_LETTER_WORDS + 1) if len(run) - 2 * k >= 5)
    return found


def entries_of(plain: Iterable[str]) -> set[str]:
    """The lexicon entries that a text's plain words match.

    These are the words, their beginnings (``stem~``), and beginnings that two or more of them share (``stem~~``).
    """
    found, shared = set(), set()
    for word in plain:
        if len(word) > 2:
            found.add(word)
            for n in BEGINNINGS:
                if len(word) <= n:
                    break
                stem = word[:n] + "~"
                if stem in found:
                    shared.add(stem + "~")
                found.add(stem)
    return found | shared


class PlainWords:
    """The plain words of texts, with each distinct word decoded once; only those a lexicon may know, if there is one."""

    def __init__(self, model: np.ndarray, lexicon: Iterable[str] | None = None):
        self.model, self.lexicon = model, None if lexicon is None else {entry.rstrip("~") for entry in lexicon}
        self.single: dict[str, list[str]] = {}  # the lexicon's entries by their letters without repetition
        for entry in sorted(self.lexicon or ()):
            self.single.setdefault(_RUN.sub(r"\1", entry), []).append(entry)
        self.lengths = sorted({len(letters) for letters in self.single})
        self.nothing: set[str] = set()
        self.found: dict[str, set[str]] = {}

    def _known(self, word: str) -> bool:
        return word in self.lexicon or any(word[:n] in self.lexicon for n in BEGINNINGS)

    def with_fewer_letters(self, word: str) -> set[str]:
        """The words that begin with a lexicon entry once some of the word's repeated letters are single."""
        if not _DOUBLED.search(word) or word in self.lexicon:
            return set()
        runs, letters, found = [run[0] for run in _RUN.finditer(word)], _RUN.sub(r"\1", word), set()
        for n in self.lengths:
            if n > len(letters):
                break
            for entry in self.single.get(letters[:n], ()):
                if all(len(own[0]) <= len(run) for own, run in zip(_RUN.finditer(entry), runs)):
                    found.add(entry + "".join(runs[n:]))
        return found

    def of(self, text: str) -> set[str]:
        seen = set(text.split()) | spaced_words(text)
        for word in [w for w in seen if w not in self.nothing and w not in self.found]:
            plain = readings(word, self.model)
            if self.lexicon is not None:
                plain = {p for p in plain if self._known(p)}.union(*map(self.with_fewer_letters, plain))
            if plain:
                self.found[word] = plain
            else:
                self.nothing.add(word)
        result = set().union(*(self.found[word] for word in seen if word in self.found))
        if len(self.nothing) + len(self.found) > REMEMBERED:
            self.nothing, self.found = set(), {}
        return result


def learn_lexicon(sample: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Entries with the share of toxic documents among those that have them, and the share among documents without any.

    ``sample`` has ``text`` and ``label`` (1: toxic) of a bounded number of documents. Toxic documents that
    share half of their words count once, so the innocent words of a text that was copied often are not
    learned. An entry must be found in toxic documents more often than chance allows among so many entries.
    Ordinary words that are an insult with letters doubled are entries too, as toxic as documents without any.
    """

    @F.arrow_udf("array<string>")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PlainWords(model)
        for texts in batches:
            yield pa.array([sorted(known.of(value.as_py() or "")) for value in texts], pa.list_(pa.string()))

    rows = sample.select("label", decoded("text").alias("words")).toArrow()
    labels = [label == 1 for label in rows["label"].to_pylist()]
    leaders: list[set[str]] = []
    groups: dict[str, set[int]] = {}
    for i in (i for i, label in enumerate(labels) if label):
        own = set(rows["words"][i].as_py())
        group = next((g for g, other in enumerate(leaders) if 2 * len(own & other) > max(len(own), len(other))), len(leaders))
        if group == len(leaders):
            leaders.append(own)
        for entry in entries_of(own):
            groups.setdefault(entry, set()).add(group)
    toxic = {entry: len(found) for entry, found in groups.items() if len(found) >= LEAST_TOXIC}
    clean: Counter[str] = Counter()
    for i in (i for i, label in enumerate(labels) if not label):
        clean.update(entries_of(rows["words"][i].as_py()) & toxic.keys())
    usual = (len(leaders) + 1) / (len(leaders) + labels.count(False) + 2)

    def judged(entry: str, k: int) -> tuple[float, float]:
        share = (k + 0.5) / (k + clean[entry] + 1)
        return share, k * math.log(share / usual) + clean[entry] * math.log((1 - share) / (1 - usual))

    enough, lexicon, known, unsure = math.log(len(groups) + 1) + 3, {}, set(), []
    for entry in sorted(toxic, key=lambda e: (-len(e.rstrip("~")), e)):  # whole words before their beginnings
        share, evidence = judged(entry, toxic[entry])
        if evidence <= enough:
            continue
        if share < SURE:
            unsure.append((-evidence, entry))
            continue
        # a beginning is learned if several learned words share it, or if it explains more than they do
        inside = [e for e in lexicon if e.startswith(entry.rstrip("~"))]
        more = groups[entry] - set().union(*(groups[e] for e in inside))
        if not inside or len(inside) >= ENDINGS or len(more) >= LEAST_TOXIC:
            for e in inside:
                del lexicon[e]
            lexicon[entry] = share
            known |= groups[entry]
    for _, entry in sorted(unsure):  # these must explain documents that nothing better does
        share, evidence = judged(entry, len(groups[entry] - known))
        if share >= LEAST_SHARE and evidence > enough:
            lexicon[entry] = share
            known |= groups[entry]
    left = len(leaders) - len(known)
    otherwise = min(0.4, (left + 0.5) / (left + labels.count(False) + 50))
    insults, ordinary = PlainWords(model, lexicon), set()
    for word in set().union(*(rows["words"][i].as_py() for i, label in enumerate(labels) if not label)):
        if entries_of(insults.with_fewer_letters(word)) & lexicon.keys() and not entries_of([word]) & lexicon.keys():
            ordinary.add(word)
    return lexicon | dict.fromkeys(ordinary, otherwise), otherwise


def with_toxicity(docs: DataFrame, model: np.ndarray, lexicon: dict[str, float], otherwise: float, text: str = "text") -> DataFrame:
    """``docs`` with the probability of being toxic in ``score``, which replaces a column of that name.

    A text is as toxic as the most toxic entry found in it. Null and empty texts, like all texts without
    an entry, have the score ``otherwise``. Repeated rows have equal scores.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PlainWords(model, lexicon)
        for texts in batches:
            found = (entries_of(known.of(value.as_py() or "")) & lexicon.keys() for value in texts)
            yield pa.array([max((lexicon[entry] for entry in entries), default=otherwise) for entries in found], pa.float64())
        del known
        memory.give_back()

    return docs.withColumn("score", scored(text))
