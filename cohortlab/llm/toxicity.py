"""A toxicity score from a string kernel that sees through disguised insults.

The subsequence kernel counts the letter triples that two strings share, also
with other letters between them, each gap at a discount; an insult with
inserted characters stays close to the plain one. Comparing every sentence
with every training sentence would not scale, so the kernel is taken against a
few landmark strings only (the Nyström method): a sentence's features are its
closest match with each landmark. A linear support vector machine on these
features is trained on labelled sentences, and a document is as toxic as its
worst sentence.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import documents, labels
from cohortlab.llm.learning import fit_logistic, fold, labelled_sample

GAP = 0.6
POWER = 6
PIECE = 16
PART = 4
STANDS_OUT = 0.9999
INSERTED = "xqk"
FOLDS = 3
TOXIC_SCORE = 0.7

# Words whose features a worker remembers, some 200 MB, and the most bytes that their features take.
REMEMBERED = 1_000_000
TABLE_BYTES = 150_000_000
TEXTS_AT_ONCE = 500
# Features are kept in one byte each.
STEPS = 255

SPACED_LETTERS = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
NOT_LETTERS = re.compile(r"[\W_]+")
SENTENCE_ENDS = (".", "!", "?")


def _codes(strings: list[str], width: int, fill: int) -> np.ndarray:
    """Character codes of strings, one row each, filled up to ``width``."""
    out = np.full((len(strings), width), fill, np.int32)
    for i, s in enumerate(strings):
        out[i, : len(s)] = np.frombuffer(s.encode("utf-32-le", "replace"), np.int32)[:width]
    return out


def own_kernel(codes: np.ndarray) -> np.ndarray:
    """The kernel of each string with itself, for strings of equal length: every two equal letter triples count ``GAP`` to the power of the letters they span.

    Walks along the strings one letter at a time and keeps, for each place, the
    weight of the single letters and pairs matched so far that end before it.
    """
    steps = np.arange(codes.shape[1])
    ahead = steps[None, :] - steps[:, None]
    discount = np.where(ahead > 0, GAP ** np.maximum(ahead, 0), 0).astype(np.float32)  # from a matched place to later ones
    ones = np.zeros(codes.shape, np.float32)
    twos, total = np.zeros_like(ones), np.zeros(len(codes), np.float32)
    for letter in codes.T:
        match = (letter[:, None] == codes).astype(np.float32)
        total += np.einsum("ij,ij->i", match, twos)
        twos = (twos + (match * ones) @ discount) * GAP
        ones = (ones + match @ discount) * GAP
    return total


class Kernel:
    """Compares strings with landmarks by looking up their letter triples among those of all landmarks."""

    def __init__(self, marks: list[str]):
        codes = [_codes([m], len(m), 0) for m in marks]
        self.letters = np.unique(np.concatenate([c[0] for c in codes]))
        self.own = np.array([own_kernel(c)[0] for c in codes])
        pairs: dict[tuple[int, int], int] = {}
        found: dict[tuple[int, int], np.ndarray] = {}
        for n, c in enumerate(codes):
            at = self._numbers(c)[0]
            for i, j, k in itertools.combinations(range(len(at)), 3):
                pair = pairs.setdefault((at[i], at[j]), len(pairs) + 1)
                found.setdefault((pair, at[k]), np.zeros(len(marks), np.float32))[n] += GAP ** (k - i)
        # Number of a pair by its letters, then of a triple by its pair and last letter; 0 is none.
        self.pairs = np.zeros((len(self.letters) + 1,) * 2, np.int32)
        self.thirds = np.zeros((len(pairs) + 1, len(self.letters) + 1), np.int32)
        for letters, n in pairs.items():
            self.pairs[letters] = n
        for n, key in enumerate(found, 1):
            self.thirds[key] = n
        self.weights = np.stack([np.zeros(len(marks), np.float32), *found.values()])

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the letters, from 1; 0 for those that no landmark has."""
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at + 1, 0)

    def compare(self, strings: list[str]) -> np.ndarray:
        """The kernel of strings of equal length with each landmark.

        Scaled so that a string has 1 with itself, to a power that sets close
        matches apart; 0 without a common triple.
        """
        codes = _codes(strings, len(strings[0]), 0)
        at, total = np.ascontiguousarray(self._numbers(codes).T), np.zeros((len(strings), len(self.own)), np.float32)
        for i, j in itertools.combinations(range(len(at) - 1), 2):
            pair = self.pairs[at[i], at[j]]
            some = np.flatnonzero(pair)
            for k in range(j + 1, len(at)):
                triple = self.thirds[pair[some], at[k][some]]
                has = np.flatnonzero(triple)
                total[some[has]] += np.float32(GAP ** (k - i)) * self.weights[triple[has]]
        return (total / np.sqrt(np.maximum(own_kernel(codes)[:, None] * self.own, 1e-9))) ** POWER


def _pieces(word: str) -> list[str]:
    """A long string as overlapping pieces, so that an insult inside it stands in one of them."""
    return [word[i : i + PIECE] for i in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)]


class Features:
    """Sentence features against a set of landmarks; each distinct word is compared once."""

    def __init__(self, marks: tuple[str, ...]):
        self.marks = list(marks)
        self.kernel = Kernel(self.marks)
        self.most = min(REMEMBERED, TABLE_BYTES // len(marks))
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.used = 0
        self.table = np.zeros((1024, len(self.marks)), np.uint8)

    def similar(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark, 1 for the landmark itself; case and signs between letters are ignored."""
        pieces = [_pieces(NOT_LETTERS.sub("", w)) for w in words]
        out = np.zeros((len(words), len(self.marks)), np.float32)
        nth = itertools.zip_longest(*pieces, fillvalue="")  # the first pieces of all words, then the second ones
        for strings in nth:
            order = sorted((i for i, p in enumerate(strings) if len(p) >= 3), key=lambda i: len(strings[i]))
            for _, same in itertools.groupby(order, key=lambda i: len(strings[i])):
                while some := list(itertools.islice(same, 4096)):
                    out[some] = np.maximum(out[some], self.kernel.compare([strings[i] for i in some]))
        return np.rint(out * STEPS) / np.float32(STEPS)

    def sentences(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text an array with the features of each of its sentences, as whole numbers up to ``STEPS``."""
        texts = iter(texts)
        while group := list(itertools.islice(texts, TEXTS_AT_ONCE)):
            split = [SPACED_LETTERS.sub(lambda m: m[0].replace(" ", ""), (t or "").lower()).split() for t in group]
            seen = set(itertools.chain.from_iterable(split))
            if len(self.rows) + len(seen) > self.most:
                self._forget()
            bare = {w: NOT_LETTERS.sub("", w) for w in seen if w not in self.rows}
            new = sorted({b for b in bare.values() if b not in self.rows})  # words that differ in signs alone share a row
            first, self.used = self.used, self.used + len(new)
            if self.used > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((max(len(self.table), len(new)), len(self.marks)), np.uint8)])
            self.table[first : self.used] = np.rint(self.similar(new) * STEPS)
            self.rows.update(zip(new, range(first, self.used)))
            self.rows.update({w: self.rows[b] for w, b in bare.items()})
            for words in split:
                starts = [0, *(i + 1 for i, w in enumerate(words[:-1]) if w.endswith(SENTENCE_ENDS))]
                found = self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
                yield np.maximum.reduceat(found, starts) if words else np.zeros((0, len(self.marks)), np.uint8)


@functools.lru_cache(maxsize=2)
def features(marks: tuple[str, ...]) -> Features:
    """One set of features for each worker process, kept between its tasks."""
    return Features(marks)


@dataclass
class ToxicityModel:
    marks: tuple[str, ...]
    weights: np.ndarray
    calibration: list[float]

    def worst(self, texts: Iterable[str | None]) -> np.ndarray:
        """The decision value of each text's worst sentence; an empty text has that of a sentence without any match."""
        nothing, weights = self.weights[-1], (self.weights[:-1] / STEPS).astype(np.float32)
        return np.array([max((f @ weights).max() + nothing, nothing) if len(f) else nothing for f in features(self.marks).sentences(texts)])

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic, from the whole text; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            a, b = model.calibration
            return pd.Series(1 / (1 + np.exp(-np.clip(a * model.worst(texts) + b, -500, 500))))

        return scores(text)


def _parts(word: str) -> list[str]:
    """Beginnings and ends of a word, which insults keep when they are bent or joined with other words."""
    return [*(word[:n] for n in range(PART, len(word))), *(word[-n:] for n in range(PART, len(word)))]


def _copies(texts: Iterable[str]) -> Iterator[bool]:
    """Whether a text has mostly runs of three words that earlier texts have."""
    seen: set[int] = set()
    for text in texts:
        words = text.lower().split()
        runs = {hash(run) for run in zip(words, words[1:], words[2:])}
        yield len(runs & seen) > len(runs) / 2
        seen |= runs


def _landmarks(sample: pd.DataFrame) -> tuple[str, ...]:
    """All words that toxic texts have more often than chance explains, given how many words are tried.

    Many forms of one insult are too rare for that each by itself, above all in
    a language with few texts. So word parts are tried too, and the words with a
    part that stands out are tried once more among themselves. Copies of a text
    count once, or each of its rare words would seem to stand out.
    """
    sample = sample[~np.fromiter(_copies(sample.text), bool, len(sample))]
    share = (sample.label == 1).mean()
    if not 0 < share < 1:
        return ("none",)

    def words(label: int) -> Iterator[set[str]]:
        for text in sample.text[sample.label == label]:
            yield {w for w in (NOT_LETTERS.sub("", w) for w in set(text.lower().split())) if 3 <= len(w) <= PIECE}

    def surprising(seen: Counter, other: Counter, tried: int) -> set[str]:
        """Strings so often in toxic texts that chance makes less than one of ``tried`` so (Chernoff's bound)."""
        n = np.array([*seen.values()], float)
        all_texts = n + np.array([other[w] for w in seen])
        p = n / np.maximum(all_texts, 1)
        bound = all_texts * (p * np.log(p / share) + (1 - p) * np.log(np.maximum(1 - p, 1e-9) / (1 - share)))
        return {w for w, yes in zip(seen, (p > share) & (n > 1) & (bound > np.log(tried))) if yes}

    seen = Counter(itertools.chain.from_iterable(words(1)))
    other = Counter(w for t in words(0) for w in t if w in seen)
    parts = Counter(itertools.chain.from_iterable({p for w in t if seen[w] > 1 for p in _parts(w)} for t in words(1)))
    clean = Counter(itertools.chain.from_iterable({p for w in t for p in _parts(w) if p in parts} for t in words(0)))
    stems = surprising(parts, clean, len(parts))
    related = Counter({w: n for w, n in seen.items() if n > 1 and not stems.isdisjoint(_parts(w))})
    marks = surprising(seen, other, len(seen)) | surprising(related, other, len(related))
    return tuple(sorted(marks)) or ("none",)


def _support_vectors(x: np.ndarray, y: np.ndarray, basis: np.ndarray, cost: float = 100.0, steps: int = 25) -> np.ndarray:
    """A linear support vector machine with squared hinge loss on ``x / STEPS @ basis``; the constant is the last weight.

    ``y`` is 1 or -1. Works on a block of rows at a time, so that ``x`` can stay in bytes.
    """
    full = np.eye(len(basis) + 1)
    full[:-1, :-1] = basis
    w = np.zeros(len(full))
    ridge = np.diag([1.0] * (len(w) - 1) + [1e-6]) / cost
    for _ in range(steps):
        squares, sums, direct = np.zeros(full.shape), np.zeros(len(w)), (full @ w).astype(np.float32)
        for i in range(0, len(x), 16384):
            rows = np.column_stack([x[i : i + 16384] / np.float32(STEPS), np.ones(len(x[i : i + 16384]), np.float32)])
            inside = y[i : i + 16384] * (rows @ direct) < 1
            squares += rows[inside].T @ rows[inside]
            sums += y[i : i + 16384][inside] @ rows[inside]
        new = np.linalg.solve(full.T @ squares @ full + ridge, full.T @ sums)
        if np.allclose(new, w, atol=1e-4):
            break
        w = new
    return w


def fit_toxicity(docs: DataFrame, known: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents (see ``labelled_sample``).

    All sentences of texts that aren't toxic are examples of label 0. Of a
    toxic text some sentences are toxic and others are not: those that come
    closer to some landmark than nearly all sentences of the other texts are the
    examples of label 1; the rest of the text is no example. The landmarks that
    a first fit finds toxic are added with a character inserted at each place.
    Without labels of both kinds, the score is the same for all texts.
    """
    sample = labelled_sample(docs, known, label)
    marks = _landmarks(sample)
    if sample.label.nunique() < 2:
        return ToxicityModel(marks, np.zeros(len(marks) + 1), fit_logistic(np.zeros((len(sample), 1)), sample.label.to_numpy()))
    found = [f if len(f) else np.zeros((1, len(marks)), np.uint8) for f in features(marks).sentences(sample.text)]
    x, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    toxic = sample.label.to_numpy()[owner] == 1
    # Nyström: in this basis the dot product of two sentences is their kernel.
    values, vectors = np.linalg.eigh(features(marks).similar(list(marks)).astype(float))
    basis = vectors / np.sqrt(np.maximum(values, 0.05))
    closer = toxic & (x > np.quantile(x[~toxic], STANDS_OUT, axis=0)).any(axis=1)
    examples, y = x[closer | ~toxic], np.where(toxic[closer | ~toxic], 1.0, -1.0)
    w = _support_vectors(examples, y, basis)
    insults = [m for m, d in zip(marks, features(marks).similar(list(marks)) @ (basis @ w[:-1]) + w[-1]) if d > 0.5]
    disguised = features(marks).similar([m[:i] + c + m[i:] for m in insults for i in range(1, len(m)) for c in INSERTED])
    disguised = np.rint(disguised * STEPS).astype(np.uint8)
    w = _support_vectors(np.concatenate([examples, disguised]), np.append(y, np.ones(len(disguised))), basis)
    model = ToxicityModel(marks, np.append(basis @ w[:-1], w[-1]), [1.0, 0.0])
    model.calibration = fit_logistic(model.worst(sample.text)[:, None], sample.label.to_numpy())
    return model


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity score of every document and whether its label was held out."""
    docs, held_out = documents(spark, source), fold("doc_id", FOLDS) == 1
    model = fit_toxicity(docs, labels(spark, source).filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
