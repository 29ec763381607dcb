"""Summaries of charted values: hourly windows, look-back features and sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import MICROS_PER_HOUR, time_bucket
from cohortlab.operators.temporal import window_join


def numeric_rows(df: DataFrame, value: str = "valuenum") -> DataFrame:
    """Rows whose numeric value is neither null nor NaN."""
    return df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def summary_aggs(value: str = "valuenum") -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def label_prevalence(df: DataFrame, target: str, task: str | None = None) -> DataFrame:
    """One row: ``task, total, positives, percent``; ``percent`` is null when there are no rows."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.coalesce(F.sum(target), F.lit(0)).cast("bigint").alias("positives")).select(
        F.lit(task or target).alias("task"),
        "total",
        "positives",
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("positives") / F.col("total")).alias("percent"),
    )


def hourly_summary(df: DataFrame, keys: Sequence[str], time_col: str = "charttime", value: str = "valuenum") -> DataFrame:
    """Count, mean, min and max of ``value`` per key and clock hour ``window_start``."""
    hour = time_bucket(time_col, MICROS_PER_HOUR)
    windowed = df.withColumn("window_start", F.timestamp_add("HOUR", hour, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")))
    return windowed.groupBy(*keys, "window_start").agg(*summary_aggs(value))


def lookback_features(
    anchors: DataFrame,
    events: DataFrame,
    entity: str,
    anchor_key: str,
    anchor_time: str,
    event_time: str,
    item: str,
    value: str,
    lookback: dt.timedelta,
) -> DataFrame:
    """Per anchor and item: values of the same entity in ``(t - lookback, t]``.

    Returns ``anchor_key, item, n, mean, min, max, last_value``; ``last_value``
    is the value at the latest event time, ties to the largest value. Events
    after the anchor never count. Events are first collapsed to one row per
    (entity, item, event time) with count, sum, min and max (combined
    map-side), so the window join carries one row per distinct time however
    many rows share it.
    """
    a = anchors.select(anchor_key, entity, anchor_time)
    e = events.groupBy(entity, item, event_time).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).alias("_s"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    pairs = window_join(a, e, entity, anchor_time, event_time, -lookback, dt.timedelta(0))
    return pairs.groupBy(anchor_key, item).agg(
        F.sum("_n").alias("n"),
        (F.sum("_s") / F.sum("_n")).alias("mean"),
        F.min("_lo").alias("min"),
        F.max("_hi").alias("max"),
        F.max(F.struct(F.col(event_time), F.col("_hi"))).getField("_hi").alias("last_value"),
    )


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct ``col`` values per ``key``: a HyperLogLog++ estimate, exact for small counts.

    Keys whose estimate is under twice ``exact_below`` are recounted exactly
    from their own rows only (a semi join to those keys), so small counts are
    exact while large keys cost one sketch each.
    """
    est = df.groupBy(key).agg(F.approx_count_distinct(col, rsd).alias("_est"))
    small = est.filter(F.col("_est") < 2 * exact_below).select(key)
    exact = (
        df.select(key, col)
        .join(small, key, "left_semi")
        .dropna(subset=[col])
        .groupBy(key, col)
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = est.join(exact, key, "left")
    return out.select(key, F.coalesce(F.col("_exact"), F.when(F.col("_est") < 2 * exact_below, F.lit(0)), F.col("_est")).cast("bigint").alias("value"))


def frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counts are a grouped aggregate combined map-side, so a hot key costs one
    partial row per task; the key cardinality (a dictionary) bounds the rest.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).collect()[0][0] or 0
    return counts.filter(F.col("approx_count") >= F.lit(min_share * total))


def approx_percentiles(df: DataFrame, key: str, value: str, percentages: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per key: row count and approximate percentiles (values of the data, non-decreasing)."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(percentages), accuracy).alias("_p"),
    )
    return agg.select(key, "n", *[F.col("_p").getItem(i).alias(f"p{int(round(p * 100))}") for i, p in enumerate(percentages)])
