"""Rows that are delivered again and corrected: which of them are current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_versions(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """The rows with the highest ``version`` of each key, each distinct row once.

    A null version is lower than any other. Nulls in keys are equal, and so
    are nulls and NaN in rows. Different rows with the same version all stay.
    """
    order = F.col(version) if isinstance(version, str) else version
    ranked = df.withColumn("_version", F.rank().over(Window.partitionBy(*keys).orderBy(order.desc_nulls_last())))
    return ranked.filter("_version = 1").drop("_version").distinct()
