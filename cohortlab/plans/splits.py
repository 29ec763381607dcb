"""Chronological train / validation / test splits.

The cut-offs are the times at the 70% and 85% positions of the sorted study
times (repeats kept, nulls dropped), found by exact rank selection without a
global sort; rows are then assigned by comparing their time with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import ntz_literal
from cohortlab.operators.ordering import order_statistics

SPLIT_FRACTIONS = (0.7, 0.85)


def cutoff_positions(n: int, fractions=SPLIT_FRACTIONS) -> list[int]:
    """0-based positions ``floor(n * f)`` in double arithmetic."""
    return [int(n * f) for f in fractions]


def temporal_cutoffs(studies: DataFrame, time_col: str = "study_time", fractions=SPLIT_FRACTIONS) -> tuple[dt.datetime, dt.datetime]:
    """Validation and test cut-offs: the times at 70% and 85% of the sorted non-null times.

    Raises ``ValueError`` when there is no time.
    """
    val, test = order_statistics(studies, time_col, lambda n: cutoff_positions(n, fractions))
    return val, test


def cutoffs_frame(spark: SparkSession, val: dt.datetime, test: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(val, test)], "val_timestamp timestamp_ntz, test_timestamp timestamp_ntz")


def assign_split(df: DataFrame, val: dt.datetime, test: dt.datetime, time_col: str = "study_time") -> DataFrame:
    """Add ``split``: train before ``val``, validation up to ``test``, test from it; null time, no split."""
    t = F.col(time_col)
    split = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t < ntz_literal(val), F.lit("train"))
        .when(t < ntz_literal(test), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("split", split)


SPLIT_NAMES = ("train", "validation", "test")


def split_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")




def split_counts_of(studies: DataFrame, val: dt.datetime, test: dt.datetime, time_col: str = "study_time") -> DataFrame:
    """Rows per split with a non-null time, all three splits listed (zero included)."""
    counted = assign_split(studies.filter(F.col(time_col).isNotNull()), val, test, time_col).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return split_names(studies.sparkSession).join(counted, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
