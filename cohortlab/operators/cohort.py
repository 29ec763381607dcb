"""Cohort selection and scoping joins.

Membership tests are ``left_semi`` joins against distinct key frames, never
id lists pulled to the driver. The key side is de-duplicated first, which
pre-aggregates hot keys map-side; AQE then broadcasts it when its measured
runtime size is under the broadcast threshold and keeps a shuffle join when
it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import duration_seconds
from cohortlab.operators.cleaning import find_column

DEFAULT_COHORT_SIZE = 20_000


def filter_eligible_stays(
    detail: DataFrame,
    min_age: float = 15,
    min_dur: float = 36,
    max_dur: float = 240,
) -> DataFrame:
    """First ICU stay of a first admission, adult, with a plausible stay length.

    Keeps rows with non-null admission and stay ids, ``hospstay_seq = 1`` and
    ``icustay_seq = 1``, a non-null ``los_icu`` of at least ``min_dur / 24``
    days, ``admission_age >= min_age`` (unrounded) and a whole-second stay
    duration strictly between ``min_dur`` and ``max_dur`` hours. A null time
    fails the duration test.
    """
    dur = duration_seconds("icu_intime", "icu_outtime")
    return detail.filter(
        F.col("hadm_id").isNotNull()
        & F.col("stay_id").isNotNull()
        & (F.col("hospstay_seq") == 1)
        & (F.col("icustay_seq") == 1)
        & F.col("los_icu").isNotNull()
        & (F.col("los_icu") >= F.lit(float(min_dur) / 24))
        & (F.col("admission_age") >= F.lit(min_age))
        & (dur > F.lit(int(min_dur * 3600)))
        & (dur < F.lit(int(max_dur * 3600)))
    )


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` as a one-column frame."""
    return df.select(F.col(key).alias(alias or key)).dropna().distinct()


def require_related(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Keep rows of ``df`` whose ``on`` value appears in ``other`` (semi join).

    Many matches never multiply a row, and repeated rows of ``df`` stay repeated.
    """
    keys = distinct_keys(other, other_on or on, on)
    return df.join(keys, on, "left_semi").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    ``row_number() == 1`` is planned as a ``WindowGroupLimit`` that keeps one
    row per key inside each map task before the shuffle, so a hot key costs
    one row per partition, not its whole group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, key: str, order: str, tiebreak: str) -> DataFrame:
    """One row per ``key`` with the highest ``order``, ties to the smallest ``tiebreak``."""
    return first_per_key(df, [key], [F.col(order).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()])


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str], tiebreak: str) -> DataFrame:
    """One row per ``key``, the first by ``order`` ascending with nulls first, then ``tiebreak``."""
    return first_per_key(df, [key], [F.col(c).asc_nulls_first() for c in order] + [F.col(tiebreak).asc_nulls_last()])


def limit_cohort(df: DataFrame, key: str = "subject_id", n: int = -1) -> DataFrame:
    """Rows of the ``n`` smallest ``key`` values: a prefix by id, not a sample.

    ``-1`` means the default size of 20,000; any other ``n <= 0`` means no
    limit. Planned as ``TakeOrderedAndProject``: each task keeps its own ``n``
    smallest rows, so at most ``n`` rows per task travel to the final merge.
    """
    if n == -1:
        n = DEFAULT_COHORT_SIZE
    if n <= 0:
        return df
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def scope_to_cohort(df: DataFrame, ids: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows whose every present key column is in the cohort's id list.

    ``ids`` maps a key name (``subject_id``, ``stay_id``, ``hadm_id``) to a
    one-column frame of its distinct ids. Each key present in ``df`` (found
    whatever its case) is an independent membership test, not a tuple match;
    a null key never matches, and a table with none of the keys passes whole.
    """
    out = df
    for key, id_frame in ids.items():
        col = find_column(df, key)
        if col is None:
            continue
        keys = id_frame.select(F.col(id_frame.columns[0]).alias(col))
        out = out.join(keys, col, "left_semi")
    return out.select(*df.columns)


def enrich_stays(stays: DataFrame, detail: DataFrame) -> DataFrame:
    """Add ``los_icu`` from the stay detail; stays without a non-null value drop out.

    Every detail row of a stay pairs with it, so a repeated detail row repeats
    the stay.
    """
    los = detail.select("stay_id", "los_icu").filter(F.col("los_icu").isNotNull())
    return stays.join(los, "stay_id", "inner")


def enforce_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Drop child rows whose key is null or absent from the parent."""
    return require_related(child, parent, child_key, parent_key or child_key)


def attach_labels(anchors: DataFrame, labels: DataFrame, key: str = "study_id") -> DataFrame:
    """Inner equi join of anchors to their label rows: unlabelled anchors vanish, repeated labels fan out."""
    return anchors.join(labels, key, "inner")


def orphan_counts(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows before, kept and dropped by ``enforce_foreign_key``, as one row."""
    keys = distinct_keys(parent, parent_key or child_key, "_pk").withColumn("_hit", F.lit(True))
    joined = child.select(F.col(child_key).alias("_ck")).join(keys, F.col("_ck") == F.col("_pk"), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("_hit").isNotNull()).alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_kept"))
