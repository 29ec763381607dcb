"""Stored tables, streams and labels follow their sources on any file system, also across restarts."""

import datetime as dt

from cohortlab.operators.graph import connected_components, id_edges
from cohortlab.plans import task_jobs
from cohortlab.sources.storage import source_tag
from cohortlab.streaming import task_labels
from cohortlab.streaming.sources import table_stream


def T(*a):
    return dt.datetime(2150, 1, *a)


def test_a_refreshed_source_has_another_tag_by_uri(spark, scratch_dir):
    uri = f"file://{scratch_dir}"
    spark.range(5).write.parquet(f"{uri}/t.parquet")
    first = source_tag(spark, uri)
    assert first == source_tag(spark, uri) == source_tag(spark, scratch_dir)
    spark.range(9).write.mode("overwrite").parquet(f"{uri}/t.parquet")
    assert source_tag(spark, uri) != first
    assert source_tag(spark, uri, contents=False) == source_tag(spark, scratch_dir, contents=False)


def test_a_table_folder_streams_by_uri(spark, scratch_dir):
    uri = f"file://{scratch_dir}"
    spark.range(7).write.parquet(f"{uri}/t.parquet")
    q = table_stream(spark, uri, "t").writeStream.format("memory").queryName("by_uri").option("checkpointLocation", f"{uri}/c").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("by_uri").count() == 7


def _source(spark, path, images, procedures):
    spark.createDataFrame(images, "study_id bigint, subject_id bigint, dicom_id string, StudyDate bigint, StudyTime double").write.mode("append").parquet(f"{path}/cxr_metadata.parquet")
    spark.createDataFrame(procedures, "subject_id bigint, itemid bigint, starttime timestamp_ntz").write.mode("append").parquet(f"{path}/procedureevents.parquet")


def test_labels_by_hand_and_no_study_twice_after_the_end(spark, scratch_dir):
    spark.createDataFrame([(1, "Invasive Ventilation"), (2, "Non-invasive Ventilation")], "itemid bigint, label string").write.parquet(f"{scratch_dir}/d_items.parquet")
    # Studies on the 2nd at 10:00. Patient 7 is ventilated exactly a day later, 8 a second after that, 9 by another item.
    _source(spark, scratch_dir, [(70, 7, "a", 21500102, 100000.0), (80, 8, "b", 21500102, 100000.0), (90, 9, "c", 21500102, 100000.0)], [(7, 1, T(3, 10)), (8, 1, T(3, 10, 0, 1)), (9, 2, T(2, 12))])
    got = {r.study_id: r.ventilation_24h for r in task_jobs.ventilation_labels_all_studies(spark, scratch_dir).collect()}
    assert got == {70: 1, 80: 0, 90: 0}
    root = f"{scratch_dir}/stream"
    assert task_labels.stream_ventilation_labels(spark, scratch_dir, root=root).count() == 3
    _source(spark, scratch_dir, [(75, 7, "d", 21500105, 100000.0)], [(7, 1, T(5, 11))])
    later = task_labels.stream_ventilation_labels(spark, scratch_dir, root=root).collect()
    assert sorted((r.study_id, r.ventilation_24h) for r in later) == [(70, 1), (75, 1), (80, 0), (90, 0)]


def test_an_id_without_partner_is_a_component(spark):
    edges = id_edges(spark.createDataFrame([(1, 2), (None, 5), (3, None)], "a bigint, b bigint"), {"a": "x", "b": "y"})
    assert {(r.node_type, r.node_id, r.component) for r in connected_components(edges).collect()} == {("x", 1, 1), ("y", 2, 1), ("y", 5, 5), ("x", 3, 3)}
