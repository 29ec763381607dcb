"""Data-quality checks on raw tables: repeats, orphans, late and out-of-range rows.

Each check is one grouped aggregate (map-side combined) or one filter; none
collects rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.cohort import distinct_keys


def duplicate_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, rows, distinct_rows, repeated`` over all columns.

    Grouping treats nulls as equal and NaN as equal to NaN. Binary columns
    (image bytes) are compared by their SHA-256 digest, so the shuffle moves
    32 bytes per value instead of the payload.
    """
    keys = [F.sha2(F.col(f.name), 256).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name) for f in df.schema.fields]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def foreign_key_report(child: DataFrame, child_name: str, links: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row per foreign key of one child table: ``child, parent, rows, null_keys, orphans``.

    ``links`` lists ``(child_key, parent, parent_name, parent_key)``. The child
    is scanned once: each parent is reduced to its distinct keys and
    left-joined in turn (each child row finds at most one partner per key),
    and a single aggregate counts every link.
    """
    keys = [ck for ck, _, _, _ in links]
    joined = child.select(*[F.col(k).alias(f"_c{i}") for i, k in enumerate(dict.fromkeys(keys))])
    index = {k: i for i, k in enumerate(dict.fromkeys(keys))}
    for j, (ck, parent, _, pk) in enumerate(links):
        hits = distinct_keys(parent, pk, f"_p{j}").withColumn(f"_h{j}", F.lit(True))
        joined = joined.join(hits, F.col(f"_c{index[ck]}") == F.col(f"_p{j}"), "left")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for j, (ck, _, _, _) in enumerate(links):
        c = F.col(f"_c{index[ck]}")
        aggs += [F.count_if(c.isNull()).alias(f"_n{j}"), F.count_if(c.isNotNull() & F.col(f"_h{j}").isNull()).alias(f"_o{j}")]
    counts = joined.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f"{child_name}.{ck}").alias("child"),
            F.lit(f"{pname}.{pk}").alias("parent"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{j}").alias("null_keys"),
            F.col(f"_o{j}").alias("orphans"),
        )
        for j, (ck, _, pname, pk) in enumerate(links)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def late_rows(df: DataFrame, event_time: str = "charttime", store_time: str = "storetime", max_delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Rows stored more than ``max_delay`` after the event, or never stored, with a ``reason``.

    A row stored exactly ``max_delay`` after its event is on time.
    """
    reason = (
        F.when(F.col(store_time).isNull(), F.lit("no_storetime"))
        .when(F.col(store_time) > F.col(event_time) + F.lit(max_delay), F.lit("late"))
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def on_time_rows(df: DataFrame, event_time: str = "charttime", store_time: str = "storetime", max_delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The complement of ``late_rows``: stored, and within ``max_delay`` of the event."""
    return df.filter(F.col(store_time).isNotNull() & (F.col(store_time) <= F.col(event_time) + F.lit(max_delay)))


def outside_interval_counts(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Per interval key: event rows and those before ``start`` or after ``end``.

    Events are counted per (key, event time) before joining, so repeated
    times of a busy key reach the join as one row; a null ``end`` counts only
    events before ``start``. Keys with no events, and events whose key has no
    interval, give no row.
    """
    bounds = intervals.select(key, F.col(start).alias("_s"), F.col(end).alias("_e"))
    ev = events.select(key, time_col).filter(F.col(key).isNotNull())
    per_time = ev.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_time.join(bounds, key, "inner")
    outside = (F.col(time_col) < F.col("_s")) | (F.col("_e").isNotNull() & (F.col(time_col) > F.col("_e")))
    return joined.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).cast("bigint").alias("outside"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
