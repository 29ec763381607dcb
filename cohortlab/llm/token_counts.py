"""Token counts by source, language and tokenizer version, kept up to date by deltas.

Totals are never counted anew. Each delivery of changed documents is a batch
of signed counts: what is new adds, what is gone subtracts, and a revised
document does both. A batch is summed, stored under its id and never stored
twice, so repeating a delivery after a failure changes nothing, and the totals
are the sum of all batches in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import documents
from cohortlab.llm.tokens import WORD_BPE, encoder, tokenizer_path
from cohortlab.session import work_path
from cohortlab.sources.storage import list_dirs, materialize_table, stored_version

KEYS = ["source", "lang", "tokenizer_version"]
COUNTS = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``tokens`` of each document; a null text has 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer)
        for batch in batches:
            yield batch[["doc_id", "source", "lang"]].assign(tokenizer_version=version, tokens=[len(enc.encode(t)) // 4 for t in batch["text"]])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return rows.mapInPandas(count, "doc_id bigint, source string, lang string, tokenizer_version string, tokens bigint")


def inserted(counts: DataFrame) -> DataFrame:
    """Counts of new documents as changes."""
    return counts.select(*KEYS, "tokens", F.lit(1).alias("sign"))


def deleted(counts: DataFrame) -> DataFrame:
    """Counts of documents that are gone, as they were when inserted, as changes."""
    return counts.select(*KEYS, "tokens", F.lit(-1).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer changed: the old count goes, the new one comes."""
    return deleted(before).unionByName(inserted(after))


def commit_batch(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> DataFrame:
    """Add a batch of signed changes to the totals at ``store``, unless a batch of this id is there already.

    Returns the batch as stored. A commit that was cut off leaves nothing that
    counts. Null sources and languages are keys of their own; an empty batch
    is stored as empty.
    """
    summed = lambda: changes.groupBy(*KEYS).agg(F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("bigint").alias("tokens"))
    return materialize_table(spark, f"{store}/batches/{batch_id}", summed)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all batches; keys without documents are left out."""
    committed = [p for p in (stored_version(spark, d) for d in list_dirs(spark, f"{store}/batches")) if p]
    if not committed:
        return spark.createDataFrame([], COUNTS)
    batches = spark.read.schema(COUNTS).parquet(*committed)
    return batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 OR tokens != 0")


def corpus_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token totals of a corpus that is delivered as one first batch."""
    store = work_path(spark, "llm", f"token-counts-{uuid.uuid4().hex}")
    commit_batch(spark, store, "first", inserted(count_tokens(documents(spark, source), tokenizer_path(), WORD_BPE)))
    return totals(spark, store)
