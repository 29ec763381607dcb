"""Time-window joins and labels: "what happens in (t, t + horizon] after this row?".

Spark plans a range condition on top of an equi join on the entity, which
compares every anchor of an entity with every event of it. A patient holding
a large share of the rows would then turn into one huge task. These operators
add the time bucket to the join key instead:

* ``label_event_within`` never builds pairs. Events are pre-aggregated to the
  first and last time per (entity, horizon-wide bucket); an anchor in bucket
  ``b`` has a qualifying event exactly when the last event of ``b`` is after
  it or the first event of ``b + 1`` is within the horizon. One scan, one
  small aggregate and one equi join on (entity, bucket).
* ``window_join`` builds the pairs (when the pairs are the result). Each
  anchor visits the at most two buckets its window overlaps and the exact
  predicate is applied after the (entity, bucket) equi join, so a hot entity
  is spread over its time buckets and AQE can split a hot bucket further.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import time_bucket


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def label_event_within(
    anchors: DataFrame,
    events: DataFrame,
    entity: str,
    anchor_time: str,
    event_time: str,
    horizon: dt.timedelta,
    label: str = "label",
) -> DataFrame:
    """Add ``label`` = 1 when an event of the same entity falls in ``(t, t + horizon]``.

    One output row per anchor row, columns unchanged. Events with a null
    entity or time never count; anchors with a null entity or time get 0.
    Repeated events change nothing.
    """
    width = _micros(horizon)
    if width <= 0:
        raise ValueError("horizon must be positive")
    # Each event offers itself as a "last event" of its own bucket and as a
    # "first event" of the bucket before it; one scan, one map-side-combined aggregate.
    none = F.lit(None).cast("timestamp_ntz")
    offers = F.array(
        F.struct(F.col("_b").alias("_b"), F.col("_t").alias("_last"), none.alias("_next")),
        F.struct((F.col("_b") - 1).alias("_b"), none.alias("_last"), F.col("_t").alias("_next")),
    )
    probe = (
        events.select(F.col(entity).alias("_e"), F.col(event_time).alias("_t"))
        .dropna()
        .withColumn("_b", time_bucket("_t", width))
        .select("_e", F.explode(offers).alias("_o"))
        .select("_e", "_o.*")
        .groupBy("_e", "_b")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    t = F.col(anchor_time)
    hit = (F.col("_last") > t) | (F.col("_next") <= t + F.lit(horizon))
    a = anchors.withColumn("_ab", time_bucket(anchor_time, width))
    joined = a.join(probe, (a[entity] == probe["_e"]) & (a["_ab"] == probe["_b"]), "left")
    return joined.withColumn(label, F.coalesce(hit, F.lit(False)).cast("int")).select(*anchors.columns, label)


def label_recurrence_within(
    df: DataFrame,
    entity: str,
    time_col: str,
    flag: str,
    horizon: dt.timedelta,
    label: str = "label",
) -> DataFrame:
    """1 when a strictly later row of the same entity within ``horizon`` has ``flag == 1``.

    The row's own flag never counts, nor does a positive row at the same time.
    """
    events = df.filter(F.col(flag) == 1).select(entity, time_col)
    return label_event_within(df, events, entity, time_col, time_col, horizon, label)


def window_join(
    anchors: DataFrame,
    events: DataFrame,
    entity: str,
    anchor_time: str,
    event_time: str,
    start: dt.timedelta,
    end: dt.timedelta,
    event_entity: str | None = None,
) -> DataFrame:
    """All pairs of an anchor and an event of the same entity with
    ``anchor_time + start < event_time <= anchor_time + end``.

    Both sides keep their columns (the event side's entity column is dropped
    when it has the same name). A repeated event gives a repeated pair; nulls
    never match. Column names other than the entity must not collide.
    """
    width = _micros(end - start)
    if width <= 0:
        raise ValueError("end must be after start")
    ev_entity = event_entity or entity
    ev = events.filter(F.col(ev_entity).isNotNull() & F.col(event_time).isNotNull()).withColumn("_wb", time_bucket(event_time, width))
    t = F.col(anchor_time)
    a = anchors.filter(F.col(entity).isNotNull() & t.isNotNull()).withColumn(
        "_wb",
        F.explode(F.sequence(time_bucket(t + F.lit(start), width), time_bucket(t + F.lit(end), width))),
    )
    if ev_entity == entity:
        ev = ev.withColumnRenamed(entity, "_we")
        ev_entity = "_we"
    cond = (a[entity] == ev[ev_entity]) & (a["_wb"] == ev["_wb"])
    pairs = a.join(ev, cond, "inner").filter(
        (F.col(event_time) > F.col(anchor_time) + F.lit(start)) & (F.col(event_time) <= F.col(anchor_time) + F.lit(end))
    )
    keep = list(anchors.columns) + [c for c in events.columns if c not in (entity,) and c not in anchors.columns]
    return pairs.select(*keep)


def forward_window_join(
    anchors: DataFrame,
    events: DataFrame,
    entity: str,
    anchor_time: str,
    event_time: str,
    horizon: dt.timedelta,
) -> DataFrame:
    """Pairs with ``anchor_time < event_time <= anchor_time + horizon``."""
    return window_join(anchors, events, entity, anchor_time, event_time, dt.timedelta(0), horizon)


def collect_targets(pairs: DataFrame, keys: Sequence[str], target: str, distinct: bool = False) -> DataFrame:
    """One sorted list of ``target`` per key; repeats kept unless ``distinct``.

    Pairs are first counted per (key, target) with a map-side-combined
    aggregate, so what reaches the final grouping is bounded by the number of
    distinct targets of a key, not by its number of pairs; the list is then
    rebuilt from (target, count) entries. Keys with no pairs have no row.
    """
    counted = pairs.filter(F.col(target).isNotNull()).groupBy(*keys, target).agg(F.count(F.lit(1)).alias("_n"))
    entries = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(target).alias("t"), F.col("_n").alias("n")))).alias("_l"))
    if distinct:
        values = F.transform("_l", lambda e: e["t"])
    else:
        values = F.flatten(F.transform("_l", lambda e: F.array_repeat(e["t"], e["n"].cast("int"))))
    return entries.select(*keys, values.alias(target))


def map_to_index(df: DataFrame, index: DataFrame, key: str, idx: str = "idx") -> DataFrame:
    """Replace ``key`` by its dense index; rows with an unknown key are dropped."""
    mapped = df.join(index.select(F.col(key).alias("_k"), F.col(idx).alias("_idx")), F.col(key) == F.col("_k"), "inner")
    return mapped.select(*[F.col("_idx").alias(key) if c == key else F.col(c) for c in df.columns])
