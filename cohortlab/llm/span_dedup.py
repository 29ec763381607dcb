"""Removing passages that stand in several documents, sentence by sentence.

Every run of a few consecutive sentences is hashed and looked up among the
runs of all documents. Only the first occurrence of a run stays; sentences
that lie in any later one are removed, wherever in a document it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import documents, stored

RUN_SENTENCES = 3
RUN_WORDS = 40

BREAK = re.compile(r"((?<=[.!?])\s+|\n\s*)")


def sentence_runs(text: str | None, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> tuple[list[int], list[int], list[int]]:
    """Hash, number of the first sentence and number of sentences of every run.

    A run has ``run_sentences`` sentences, or fewer that have ``run_words``
    words, so one very long sentence is a run. Several runs can start at one
    sentence: a passage ends with the longest of them, and a shorter one may be
    all that another text has. Case and white space make no difference.
    """
    sentences = [s.split() for s in BREAK.split((text or "").lower())[::2]]
    joined = [" ".join(s) for s in sentences]
    hashes, starts, sizes = [], [], []
    for i in range(len(sentences)):
        words = 0
        for size, s in enumerate(sentences[i : i + run_sentences], 1):
            words += len(s)
            if size == run_sentences or words >= run_words:
                hashes.append(xxhash.xxh3_64_intdigest("\n".join(joined[i : i + size])) - (1 << 63))
                starts.append(i)
                sizes.append(size)
    return hashes, starts, sizes


def without_sentences(text: str, drop: set[int]) -> str:
    """``text`` without the sentences of these numbers and the white space after them."""
    parts = BREAK.split(text)
    return "".join(p for i, p in enumerate(parts) if i // 2 not in drop)


def remove_repeated_spans(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> DataFrame:
    """Remove every sentence that lies in a repetition of an earlier run of sentences.

    Earlier means a smaller ``doc_id`` (none comes last), or the same document
    further up. Returns a row for each input row: ``doc_id``, ``text`` (what is
    left), ``removed`` (numbers of the removed sentences, counted from 0) and
    ``source_docs`` (ids of the documents that keep the passages). A null text
    stays null. Rows with the same id and text are one document that is
    delivered twice; they lose the same sentences.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [sentence_runs(t, run_sentences, run_words) for t in batch["text"]]
            yield batch[["doc_id", "key"]].assign(**{c: [r[i] for r in runs] for i, c in enumerate(("hashes", "at", "sizes"))})

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    hashed = stored(rows.mapInPandas(scan, "doc_id bigint, key bigint, hashes array<bigint>, at array<int>, sizes array<int>"), "sentence-runs")
    runs = hashed.select("doc_id", "key", F.explode(F.arrays_zip("hashes", "at", "sizes")).alias("run")).select("doc_id", "key", "run.*")
    here = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "at")
    firsts = runs.groupBy("hashes").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    later = runs.join(firsts, "hashes").filter(here != F.col("first"))
    covered = later.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("sizes") - 1))))).alias("removed"),
        F.array_sort(F.collect_set("first.doc_id")).alias("source_docs"),
    )

    def cut(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or r is None or not len(r) else without_sentences(t, set(r)) for t, r in zip(text, removed)], dtype=object)

    left = rows.join(covered, "key", "left")
    return left.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.pandas_udf(cut, "string")("text", "removed")).alias("text"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("source_docs", F.array().cast("array<bigint>")).alias("source_docs"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one has."""
    return remove_repeated_spans(documents(spark, source))
