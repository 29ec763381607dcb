"""Passages that repeat themselves over and over, found and cut to one period.

A run is a stretch of words that equals itself moved by its period, such as a
line copied fifty times by a broken crawler. All runs of a text come from its
suffix array:

1. suffixes are sorted by doubling the length they are compared by, and the
   ranks of every length are kept;
2. the intervals of suffixes with a common beginning are enumerated with a
   stack. Two neighbouring copies of a period of ``d`` words that aren't
   followed by a third stand in one interval of depth ``d`` but in different
   children of it. So each suffix ``i`` of all children but the largest looks
   up where ``i + d`` and ``i - d`` are sorted;
3. each such square is moved to the left as far as its period holds, which
   gives the whole run; squares of one run with a multiple of its period merge.

A run of at least three periods repeats two thirds of its shortest length, so
texts in which no stretch of that many words occurs twice are done after one
sort of hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _repeats(words: list[bytes], length: int) -> bool:
    """Whether some ``length`` consecutive words occur twice, or seem to by their hashes."""
    if len(words) <= length:
        return False
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = 1
    while width < length:  # hashes of `width` words make those of up to twice as many
        step = min(width, length - width)
        h = (h[:-step] ^ (h[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[step:]
        width += step
    h.sort()
    return bool((h[1:] == h[:-1]).any())


def _sorted_suffixes(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k a rank that two positions share when their next 2**k letters are equal.

    The last rank of each list stands for the end of the text.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    new = np.diff(letters[order], prepend=-1) != 0
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    while not new.all():
        several = np.flatnonzero(~new | ~np.append(new[1:], True))
        at = order[several]
        key = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        within = np.argsort(key)
        order[several] = at = at[within]
        new[several] = np.diff(key[within], prepend=-1) != 0
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[several], several, 0))
        levels.append(rank)
        width *= 2
    return order, levels


def _common_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters from ``a`` and from ``b`` on are equal."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        total += (levels[k][a + total] == levels[k][b + total]).astype(np.int64) << k
    return total


def _common_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters before ``a`` and before ``b`` are equal, for ``a < b``."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        start = a - total - (1 << k)
        same = levels[k][np.maximum(start, 0)] == levels[k][np.maximum(start, 0) + b - a]
        total += (same & (start >= 0)).astype(np.int64) << k
    return total


def _smaller_children(shared: list[int]) -> np.ndarray:
    """All children but the largest of each interval of suffixes: columns first, last, interval's first and last, depth.

    ``shared[k]`` is how many letters the suffixes sorted k-th and before it have in common.
    """
    found, stack = [], [(0, 0, [])]
    for k, depth in enumerate([*shared[1:], 0], 1):
        first = k - 1
        while depth < stack[-1][0]:
            inner, start, children = stack.pop()
            children.append((first, k - 1))
            children.remove(max(children, key=lambda c: c[1] - c[0]))
            found += [(*c, start, k - 1, inner) for c in children]
            first = start
        if depth > stack[-1][0]:
            stack.append((depth, first, []))
        if depth:
            stack[-1][2].append((first, k - 1))
    return np.array(found, np.int64).reshape(-1, 5).T


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Start, length and smallest period of every run, ordered by start and period.

    A run is as long as its period holds, at least ``min_words`` words and
    ``min_periods`` (two or more) periods.
    """
    none = np.zeros((0, 3), np.int64)
    if not _repeats(words, max(1, min_words - min_words // min_periods)):
        return none
    letters = pd.factorize(np.array(words, object))[0].astype(np.int64)
    order, levels = _sorted_suffixes(letters)
    place = levels[-1]
    shared = np.append(0, _common_after(levels, order[:-1], order[1:]))
    first, last, left, right, depth = _smaller_children(shared.tolist())

    sizes = last - first + 1
    child = np.repeat(np.arange(len(sizes)), sizes)
    at = order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[child]]
    squares = [none[:, :2]]
    for ahead in (True, False):
        other = at + depth[child] * (1 if ahead else -1)
        inside = (other >= 0) & (other < len(words))
        slot = place[np.where(inside, other, 0)]
        hit = inside & (left[child] <= slot) & (slot <= right[child]) & ((slot < first[child]) | (slot > last[child]))
        squares.append(np.column_stack([np.minimum(at, other)[hit], depth[child][hit]]))
    begin, period = np.unique(np.concatenate(squares), axis=0).T

    end = begin + 2 * period
    start = begin - _common_before(levels, begin, begin + period)
    long = end - start >= np.maximum(min_words, min_periods * period)
    runs = np.column_stack([start, end - start, period])[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()  # at ASCII white space
        runs = find_runs(words)
        if len(runs):
            ends = np.zeros(len(words) + 1, np.int64)
            np.add.at(ends, runs[:, 0] + runs[:, 2], 1)
            np.add.at(ends, runs[:, 0] + runs[:, 1], -1)
            words = [w for w, covered in zip(words, np.cumsum(ends)) if not covered]
        listed = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
        out.append((listed, b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(out, columns=["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text's words and the text without their repetitions, as a struct ``runs, collapsed``.

    Words are what stands between ASCII white space; ``start`` counts from 0.
    A word goes when any run holds it after the run's first period; the others
    are joined by one space. A null or empty text has no runs and an empty
    ``collapsed``. A text is worked on whole, in memory of some hundred bytes
    a word.
    """
    return F.pandas_udf(_runs_of_texts, RUNS)(text)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one with the most periods and digests of all runs and of the collapsed text.

    Of equally often repeated runs the first counts, then the one with the
    shortest period. Returns a row for each input row; other columns than
    ``doc_id`` and ``text`` aren't read.
    """
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    strongest = F.array_max(
        F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.withColumn("best", strongest).withColumn("listed", F.array_join(listed, ""))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
