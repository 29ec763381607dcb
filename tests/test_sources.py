import os

import numpy as np

from cohortlab.operators.cleaning import coerce_numeric
from cohortlab.plans.image_jobs import scan_images, study_images
from cohortlab.sources.storage import materialize_table, stored_version
from cohortlab.sources.tables import scan_table
from tests.test_images import png


def test_scan_table_with_bound_parameters(spark, sf001):
    df = scan_table(spark, sf001, "d_items", "itemid < :hi AND label IN (:a, :b)", {"hi": 10_000_000, "a": "Invasive Ventilation", "b": "Mechanical Ventilation"})
    assert {r.label for r in df.collect()} <= {"Invasive Ventilation", "Mechanical Ventilation"}
    assert df.count() >= 1


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1.5", "x"), ("abc", "y"), (None, "z")], "los string, tag string")
    assert [r.los for r in coerce_numeric(df, ["los"]).collect()] == [1.5, None, None]


def test_scan_images_matches_built_paths(spark, scratch_dir):
    rel = "files/p10/p10000001/s50000001/img-1.jpg"
    os.makedirs(os.path.join(scratch_dir, os.path.dirname(rel)))
    with open(os.path.join(scratch_dir, rel), "wb") as fh:
        fh.write(png(np.full((4, 4), 9), 0))
    files = scan_images(spark, scratch_dir)
    assert [r.path for r in files.collect()] == [rel]
    studies = spark.createDataFrame([(50000001, 10000001, "img-1"), (50000002, 10000001, "missing")], "study_id bigint, subject_id bigint, dicom_id string")
    got = {r.study_id: r.content is not None for r in study_images(studies, files).collect()}
    assert got == {50000001: True, 50000002: False}


def test_image_bytes_are_not_sorted_to_find_a_studys_image(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        studies = spark.createDataFrame([(50000001, 10000001, "img-1")], "study_id bigint, subject_id bigint, dicom_id string")
        plan = study_images(studies, spark.createDataFrame([], "path string, content binary"))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan


def test_materialize_table_reuses_committed_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5)

    assert materialize_table(spark, path, compute).count() == 5
    assert stored_version(spark, path) is not None
    assert materialize_table(spark, path, compute).count() == 5
    assert len(calls) == 1


def test_a_refreshed_catalog_table_changes_the_tag(spark, scratch_dir):
    from cohortlab.sources.storage import source_tag

    spark.sql(f"CREATE DATABASE refreshed LOCATION '{scratch_dir}/refreshed'")
    spark.range(3).write.saveAsTable("refreshed.icustays")
    first = source_tag(spark, "refreshed")
    assert source_tag(spark, "refreshed") == first
    spark.range(4).write.mode("overwrite").saveAsTable("refreshed.icustays")
    assert source_tag(spark, "refreshed") != first
    assert source_tag(spark, "refreshed", contents=False) == source_tag(spark, "refreshed", contents=False)
