"""Scanning named source tables.

A *source* is either a folder holding one Parquet dataset per table
(``{source}/{name}.parquet``) or a catalog database name, in which case
``{source}.{name}`` is read with ``spark.table``. Reads are lazy, so filters
and column selections written later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables of an intensive-care and chest X-ray warehouse export.
SOURCE_TABLES = (
    "icu_stay_detail",
    "icustays",
    "admissions",
    "procedureevents",
    "d_items",
    "chartevents",
    "cxr_metadata",
    "cxr_chexpert",
    "cxr_images",
)


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def scan_table(spark: SparkSession, source: str, name: str, where: str | None = None, args: dict | None = None) -> DataFrame:
    """Read one named table, optionally filtered with a bound-parameter predicate.

    ``where`` is a SQL predicate that may use named parameters, e.g.
    ``scan_table(spark, src, "chartevents", "itemid = :item", {"item": 220045})``.
    """
    if "/" in source or os.path.isdir(source):
        df = spark.read.parquet(table_path(source, name))
    else:
        df = spark.table(f"{source}.{name}")
    if where:
        view = f"_scan_{name}"
        df.createOrReplaceTempView(view)
        df = spark.sql(f"SELECT * FROM {view} WHERE {where}", args=args or {})
    return df


class Sources:
    """Lazy access to the source tables of one export, by name."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.source, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
