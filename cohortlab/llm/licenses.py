"""Licence notices and identifier tags in texts, and how much they restrict use.

One Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over a text's words. What follows a tag ``SPDX-License-Identifier:`` is a
licence expression; a shunting-yard parser evaluates it: of ``A OR B`` the less
restrictive licence counts, of ``A AND B`` the more restrictive one, and
``A WITH exception`` restricts no more than a weak copyleft.
"""

from __future__ import annotations

import functools
import itertools
import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import documents

# Phrases that every scan reports, with their labels.
BASE_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further phrases of common licences' names and grants, with their labels.
NOTICES = {
    "apache license": "apache",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

TAG = "spdx license identifier"

# How much licences restrict use, by the first words of their names; the longest that fits counts.
WEAK_COPYLEFT = 0.4
RESTRICTION = {
    "0bsd": 0.0,
    "agpl": 0.8,
    "apache": 0.1,
    "bsd": 0.1,
    "cc-by": 0.2,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "cc-by-sa": 0.6,
    "cc0": 0.0,
    "gpl": 0.7,
    "isc": 0.1,
    "lgpl": WEAK_COPYLEFT,
    "mit": 0.1,
    "mpl": WEAK_COPYLEFT,
    "reserved": 1.0,
    "unlicense": 0.0,
}
UNKNOWN = 1.0

# A-Z as a-z; all other ASCII characters but letters and digits separate words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TOKEN = re.compile(r"[()]|[0-9a-z][0-9a-z.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

FOUND = "n_words bigint, notices array<struct<start: bigint, label: string, base: boolean>>, licenses array<string>, restriction double"


def restriction(license_id: str) -> float:
    """0 for free use up to 1 for none; a licence that isn't known grants nothing."""
    fits = [name for name in RESTRICTION if license_id == name or license_id.startswith(name + "-")]
    return RESTRICTION[max(fits, key=len)] if fits else UNKNOWN


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """The licences that an expression names and how much it restricts use as a whole.

    Reads as far as the text is an expression, in any letter case; ``with``
    binds before ``and``, ``and`` before ``or``. A last operator without a
    licence after it is ignored, and so are brackets without a partner. None
    if there is no licence.
    """
    licenses: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator != "(":
            right, left = values.pop(), values.pop()
            values.append({"or": min, "and": max, "with": min}[operator](left, right))

    value_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(" and value_next:
            operators.append(token)
        elif token == ")" and not value_next:
            while operators and operators[-1] != "(":
                apply()
            if operators:
                operators.pop()
        elif token in _PRECEDENCE and not value_next:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                apply()
            operators.append(token)
            value_next = True
        elif token not in _PRECEDENCE and token not in "()" and value_next:
            name = token.rstrip(".-")
            if operators and operators[-1] == "with":
                values.append(WEAK_COPYLEFT)
            else:
                licenses.append(name)
                values.append(restriction(name.rstrip("+")))
            value_next = False
        else:
            break
    while value_next and operators:  # what the text broke off after
        operators.pop()
    while operators:
        apply()
    return (licenses, values[0]) if values else None


@functools.lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_NOTICES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: str | None) -> tuple[int, list[dict], list[str], float]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_PLAIN).split()
    joined = b" ".join([b"", *words, b""]).decode("latin-1")
    places, tags, counted, before = [], [], 0, 0
    for end, phrase in _automaton().iter(joined):
        before += joined.count(" ", counted, end)
        counted = end
        start = before - phrase.count(" ") - 1
        (tags if phrase == TAG else places).append((start, start + phrase.count(" ") + 1, phrase))

    licenses, restrictions = [], []
    if tags:
        ends = [m.end() for m in _WORD.finditer(raw)]
        for _, end, _ in tags:
            line = re.split(rb"[\r\n]", raw[ends[end - 1] :], maxsplit=1)[0]
            if value := evaluate(line.decode("utf-8", "replace")):
                licenses += value[0]
                restrictions.append(value[1])
    notices, reach = [], 0
    # By start, longer ones first: a notice inside a longer one is part of that one's name.
    for start, group in itertools.groupby(sorted(places, key=lambda p: (p[0], -p[1])), key=lambda p: p[0]):
        for _, end, phrase in group:
            label = BASE_NOTICES.get(phrase) or NOTICES[phrase]
            notices.append({"start": start, "label": label, "base": phrase in BASE_NOTICES})
            if end > reach:
                restrictions.append(restriction(label))
                reach = end
    return len(words), notices, licenses, max(restrictions, default=0.0)


def _scan_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_scan(t) for t in texts], columns=["n_words", "notices", "licenses", "restriction"])


def license_notices(text: Column | str) -> Column:
    """What a text says about its licence, as a struct.

    ``n_words``; ``notices``, every place of a notice phrase with its ``start``
    (in words from 0), ``label`` and whether it is one of the ``base`` phrases;
    ``licenses``, the identifiers in all tags' expressions; ``restriction``,
    from 0 (free use, or no notice at all) to 1 (all rights reserved), by the
    most restrictive notice. Words are runs of ASCII letters and digits and of
    all other characters beyond ASCII, A-Z as a-z. A null text counts as empty:
    no words and no notices.
    """
    return F.pandas_udf(_scan_all, FOUND)(text)


def license_report(docs: DataFrame) -> DataFrame:
    """One row for each document with its licence labels and how restrictive they are."""
    found = docs.select("doc_id", license_notices("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("notices", lambda n: n.base)
    labels = lambda notices: F.transform(notices, lambda n: n.label)
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform(base, lambda n: n.start)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(labels(base)).alias("base_labels"),
        listed(F.concat(labels("notices"), "licenses")).alias("labels"),
        F.col("restriction").alias("score"),
    )


def corpus_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licence report of the whole corpus."""
    return license_report(documents(spark, source))
