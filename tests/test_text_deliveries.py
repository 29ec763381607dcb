"""Deliveries whose columns are all text give the same database as typed tables."""

import os

from pyspark.sql import functions as F

from cohortlab.plans.database import DatabaseBuilder
from cohortlab.plans.database_jobs import build_database_from_text
from cohortlab.sources.text import TextSources, typed_table
from tests.oracle import normalized

TABLES = ("icu_stay_detail", "icustays", "admissions", "procedureevents", "d_items", "chartevents", "cxr_metadata", "cxr_chexpert")


def as_text(df):
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def test_a_text_delivery_builds_the_typed_database(spark, sf001, scratch_dir):
    for name in TABLES:
        as_text(spark.read.parquet(f"{sf001}/{name}.parquet")).write.parquet(f"{scratch_dir}/text/{name}.parquet")
    source = f"{scratch_dir}/text"
    typed = DatabaseBuilder(spark, sf001).build(embed=False)
    loaded = DatabaseBuilder(spark, source, sources=TextSources(spark, source)).build(embed=False)
    for name, table in typed.tables.items():
        assert loaded.df(name).dtypes == table.df.dtypes
        assert normalized(tuple(r) for r in loaded.df(name).collect()) == normalized(tuple(r) for r in table.df.collect()), name
    report = {r.table_name: r for r in build_database_from_text(spark, source).collect()}
    assert report["patients"][2:] == (None, None, None, None)
    assert report["metadata"].last_time == typed.df("metadata").agg(F.max("study_time")).first()[0]


def test_values_that_cannot_be_read_are_null(spark):
    """Made-up rows with impossible and empty values."""
    rows = [("7", "2150-02-30 00:00:00", " 83 ", "1.5", "x"), ("7.5x", "", "", "", ""), ("8", "2150-02-28 01:02:03.25", "NaN", "abc", " y ")]
    text = spark.createDataFrame(rows, "itemid string, charttime string, value string, valuenum string, extra string")
    got = [tuple(r) for r in typed_table(text, "chartevents").select(F.col("itemid"), F.col("charttime").cast("string"), "value", "valuenum", "extra").collect()]
    assert got == [(7, None, " 83 ", 1.5, "x"), (None, None, None, None, None), (8, "2150-02-28 01:02:03.25", "NaN", None, " y ")]


def test_csv_files_keep_white_space_and_line_breaks(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "chartevents.csv"), "w") as f:
        f.write('itemid,charttime,value,valuenum\n5,2150-01-01 00:00:00," two\nlines, ""quoted"" ",\n6,,83,83\n')
    got = [tuple(r) for r in TextSources(spark, scratch_dir, "csv")["chartevents"].select("itemid", "value", "valuenum").collect()]
    assert got == [(5, ' two\nlines, "quoted" ', None), (6, "83", 83.0)]
