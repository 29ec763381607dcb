"""Global order without a single partition.

Positions in a global sort order (cut-off times, dense indices, cumulative
counts for ROC and precision-recall curves) are computed the same way:

1. split the order key into contiguous ranges at approximate quantiles
   (``approxQuantile`` merges per-partition sketches) and find each row's
   range by binary search;
2. total each range with a grouped aggregate and collect those totals, one
   row per range, a bounded number;
3. turn the totals into offsets on the driver and run a cumulative window
   inside each range, adding its offset.

No step sorts the whole input in one task, and a value repeated many times
is one row after step 0 (callers group by value first).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import epoch_micros

ROWS_PER_RANGE = 1_000_000


def _with_range(df: DataFrame, key: Column, bounds: Sequence[float]) -> DataFrame:
    """Add ``_r``, the index of the contiguous key range holding each row.

    A binary search over the bounds (Spark ML's ``Bucketizer``, JVM-side), so
    the cost per row grows with the logarithm of the number of ranges.
    """
    if not bounds:
        return df.withColumn("_r", F.lit(0))
    keyed = df.withColumn("_rk", key.cast("double"))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_rk", outputCol="_rb", handleInvalid="keep").transform(keyed)
    return bucketed.withColumn("_r", F.col("_rb").cast("int")).drop("_rk", "_rb")


def prefix_sums(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    groups: Sequence[str] = (),
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the inclusive running total of each ``sums`` column.

    Rows are ordered by the numeric column ``order`` (ascending unless
    ``descending``) within each combination of ``groups``. ``order`` values
    must be unique within a group. Runs as a handful of small jobs; the only
    data collected are per-range totals. ``n_rows`` (the row count, when the
    caller knows it) saves one counting job.
    """
    key = F.col(order) * (-1 if descending else 1)
    if n_rows is None:
        n_rows = df.count()
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    bounds: list[float] = []
    if n_ranges > 1:
        keyed = df.select(key.cast("double").alias("_k"))
        qs = keyed.approxQuantile("_k", [i / n_ranges for i in range(1, n_ranges)], 1.0 / (10 * n_ranges))
        bounds = sorted(set(qs))
    ranged = _with_range(df, key, bounds)
    totals = ranged.groupBy(*groups, "_r").agg(*[F.sum(c).alias(c) for c in sums]).collect()

    # Offsets: totals of all earlier ranges of the same group, applied as a
    # literal map lookup (one entry per group and range) rather than a join.
    by_group: dict[tuple, list] = {}
    for row in totals:
        by_group.setdefault(tuple(row[g] for g in groups), []).append(row)
    offsets: dict[str, list] = {c: [] for c in sums}
    for gkey, rows in by_group.items():
        running = {c: 0 for c in sums}
        for row in sorted(rows, key=lambda r: r["_r"]):
            map_key = F.struct(*[F.lit(v).cast(df.schema[g].dataType).alias(f"k{i}") for i, (g, v) in enumerate(zip(groups, gkey))], F.lit(row["_r"]).cast("int").alias("r"))
            for c in sums:
                offsets[c] += [map_key, F.lit(running[c])]
                running[c] += row[c] or 0
    lookup_key = F.struct(*[F.col(g).alias(f"k{i}") for i, g in enumerate(groups)], F.col("_r").cast("int").alias("r"))

    w = Window.partitionBy(*groups, "_r").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged
    for c in sums:
        offset = F.element_at(F.create_map(*offsets[c]), lookup_key) if offsets[c] else F.lit(0)
        out = out.withColumn(f"cum_{c}", F.sum(c).over(w) + F.coalesce(offset, F.lit(0)))
    return out.drop("_r")


def dense_index(dictionary: DataFrame, key: str, idx: str = "idx") -> DataFrame:
    """Number the distinct non-null ``key`` values from 0 in ascending order."""
    keys = dictionary.select(key).dropna().distinct().withColumn("_one", F.lit(1).cast("bigint"))
    ranked = prefix_sums(keys, key, ["_one"])
    return ranked.select(key, (F.col("cum__one") - 1).alias(idx))


def order_statistics(df: DataFrame, col: str, positions_of: Callable[[int], Sequence[int]]) -> list:
    """Values at 0-based positions of the ascending order of ``col`` (nulls dropped, repeats kept).

    ``positions_of(n)`` maps the number of values to the positions wanted.
    Returns the values in the same order as the positions. Raises
    ``ValueError`` when there are no values. Only the selected values and
    per-range totals reach the driver.
    """
    counted = df.select(F.col(col).alias("_v")).dropna().groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    is_time = dict(counted.dtypes)["_v"].startswith("timestamp")
    keyed = counted.withColumn("_o", epoch_micros("_v") if is_time else F.col("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total, distinct_values = keyed.agg(F.sum("_n"), F.count(F.lit(1))).collect()[0]
        if not total:
            raise ValueError(f"no values in column {col!r}")
        positions = [int(p) for p in positions_of(int(total))]
        cum = prefix_sums(keyed, "_o", ["_n"], n_rows=distinct_values)
        cond = F.lit(False)
        for p in positions:
            cond = cond | ((F.col("cum__n") - F.col("_n") <= p) & (F.lit(p) < F.col("cum__n")))
        hits = cum.filter(cond).select("_v", "cum__n", "_n").collect()
    finally:
        keyed.unpersist()
    return [next(r["_v"] for r in hits if r["cum__n"] - r["_n"] <= p < r["cum__n"]) for p in positions]


def number_rows(df: DataFrame, path: str, idx: str = "idx") -> DataFrame:
    """Write ``df`` to ``path`` and return it with its rows numbered from 0 without gaps, in the order written.

    For rows without a key: the stored table fixes their order, so every later
    read gives a row the same number. The only thing gathered is one row for
    each task that wrote.
    """
    spark = df.sparkSession
    df.withColumn("_n", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path).withColumn("_part", F.shiftright("_n", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_n").alias("_first"))
    shifts = parts.select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return written.join(shifts, "_part").withColumn(idx, F.col("_n") + F.col("_shift")).drop("_part", "_n", "_shift")
