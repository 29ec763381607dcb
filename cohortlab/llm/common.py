"""Pieces that several corpus operators share."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import work_path

# Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and return that table.

    Later steps then read the table instead of repeating the work, also after
    an executor is lost, and Spark knows its true size when it plans joins.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """What is written in this block goes through Python in batches of about ``size``, however long its texts are."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def one_space(text: Column) -> Column:
    """``text`` with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def anonymous(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns named by position, so that no working column can clash with them."""
    names = [f"_in{i}" for i in range(len(df.columns))]
    return df.toDF(*names), names


def original_row(df: DataFrame, names: list[str]) -> Column:
    """The input row of ``anonymous`` as one struct column ``row`` with its own column names."""
    return F.struct(*[F.col(n).alias(c) for n, c in zip(names, df.columns)]).alias("row")


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def labels(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/labels.parquet")
