import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlab.operators.aggregates import hourly_summary, numeric_rows
from cohortlab.operators.cleaning import filter_numeric_events
from cohortlab.operators.quality import on_time_rows
from cohortlab.plans import task_jobs
from cohortlab.sources.embedding_store import EmbeddingStore
from cohortlab.streaming import corrections, jobs, task_labels
from tests.oracle import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def write_part(df, folder, k):
    """Write one Parquet file of ``df`` into ``folder``, keeping Spark's column types."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([(name, ARROW_TYPES[t]) for name, t in df.dtypes])
    table = pa.Table.from_pylist([r.asDict() for r in df.collect()], schema=schema)
    pq.write_table(table, os.path.join(folder, f"part-{k}.parquet"))


def test_chart_streams_over_arriving_files(spark, sf001, scratch_dir):
    charts = spark.read.parquet(os.path.join(sf001, "chartevents.parquet"))
    parts = charts.randomSplit([1.0, 1.0, 1.0], seed=11)
    source = os.path.join(scratch_dir, "src")
    folder = os.path.join(source, "chartevents.parquet")
    write_part(parts[0], folder, 0)
    write_part(parts[1], folder, 1)
    out = os.path.join(scratch_dir, "out")
    jobs.stream_numeric_chart_events(spark, source, os.path.join(out, "numeric"))
    jobs.stream_chart_dedup(spark, source, os.path.join(out, "dedup"))
    jobs.stream_hourly_vitals(spark, source, os.path.join(out, "hourly"))
    # Later arrivals: the last part, plus copies of rows delivered earlier.
    write_part(parts[2], folder, 2)
    write_part(parts[0].limit(50), folder, 3)
    everything = spark.read.parquet(folder)
    numeric = jobs.stream_numeric_chart_events(spark, source, os.path.join(out, "numeric"))
    assert rows(numeric) == rows(filter_numeric_events(everything))
    again = jobs.stream_numeric_chart_events(spark, source, os.path.join(out, "numeric"))
    assert again.count() == numeric.count()
    dedup = jobs.stream_chart_dedup(spark, source, os.path.join(out, "dedup"))
    assert rows(dedup) == rows(everything.distinct())
    hourly = jobs.stream_hourly_vitals(spark, source, os.path.join(out, "hourly"))
    want = hourly_summary(numeric_rows(on_time_rows(everything)).filter("stay_id is not null"), ["stay_id", "itemid"])
    assert rows(hourly) == rows(want)


def test_procedure_upsert_keeps_latest_store_time(spark, sf001, scratch_dir):
    procs = spark.read.parquet(os.path.join(sf001, "procedureevents.parquet"))
    source = os.path.join(scratch_dir, "src")
    folder = os.path.join(source, "procedureevents.parquet")
    write_part(procs, folder, 0)
    root = os.path.join(scratch_dir, "upsert")
    jobs.stream_procedure_upsert(spark, source, root)
    newer = procs.limit(10).selectExpr("*").withColumn("storetime", procs["storetime"] + dt.timedelta(days=1)).withColumn("value", procs["value"] * 0 - 1)
    write_part(newer.select(*procs.columns), folder, 1)
    merged = jobs.stream_procedure_upsert(spark, source, root)
    assert merged.count() == procs.select("orderid").distinct().count()
    changed = {r.orderid for r in newer.select("orderid").collect()}
    assert {r.orderid for r in merged.filter("value = -1").collect()} == changed


def raw_study(study_id, subject_id, day, hour):
    return {"dicom_id": f"image-{study_id}", "subject_id": subject_id, "study_id": study_id, "StudyDate": 21500100 + day, "StudyTime": hour * 10_000.0}


METADATA = "dicom_id string, subject_id bigint, study_id bigint, StudyDate bigint, StudyTime double"


def test_a_late_procedure_decides_an_open_label(spark, scratch_dir):
    """Made-up rows: the procedure that decides study 2 arrives after the first run."""
    source = os.path.join(scratch_dir, "src")
    deliver = lambda name, rows, schema, k: write_part(spark.createDataFrame(rows, schema), os.path.join(source, f"{name}.parquet"), k)
    deliver("d_items", [(7, "Invasive Ventilation"), (8, "Other")], "itemid bigint, label string", 0)
    deliver("cxr_metadata", [raw_study(1, 100, 1, 8), raw_study(2, 100, 3, 8)], METADATA, 0)
    procedures = "subject_id bigint, itemid bigint, starttime timestamp_ntz"
    deliver("procedureevents", [(100, 7, dt.datetime(2150, 1, 1, 9)), (100, 8, dt.datetime(2150, 1, 9))], procedures, 0)
    root = os.path.join(scratch_dir, "labels")
    early = task_labels.stream_ventilation_labels(spark, source, root, complete_until=dt.datetime(2150, 1, 4, 7))
    assert [(r.study_id, r.ventilation_24h) for r in early.collect()] == [(1, 1)]
    deliver("procedureevents", [(100, 7, dt.datetime(2150, 1, 4, 8))], procedures, 1)
    for _ in range(2):  # a further run adds nothing
        final = task_labels.stream_ventilation_labels(spark, source, root)
        assert sorted((r.study_id, r.ventilation_24h) for r in final.collect()) == [(1, 1), (2, 1)]


def test_label_streams_end_with_the_batch_labels(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    tables = {name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("cxr_metadata", "procedureevents", "cxr_chexpert", "d_items")}
    write_part(tables.pop("d_items"), os.path.join(source, "d_items.parquet"), 0)
    parts = {name: table.randomSplit([1.0, 1.0, 1.0], seed=5) for name, table in tables.items()}
    roots = [os.path.join(scratch_dir, n) for n in ("ventilation", "pneumonia")]
    for k in range(3):
        for name in parts:
            write_part(parts[name][k], os.path.join(source, f"{name}.parquet"), k)
        until = dt.datetime(2100, 1, 1) if k < 2 else None  # nothing is known to be complete before the last delivery
        ventilation = task_labels.stream_ventilation_labels(spark, source, roots[0], until, max_files_per_trigger=1)
        pneumonia = task_labels.stream_pneumonia_labels(spark, source, roots[1], until, max_files_per_trigger=1)
        assert k == 2 or ventilation.count() == pneumonia.count() == 0
    assert rows(ventilation) == rows(task_jobs.ventilation_labels_all_studies(spark, sf001))
    assert rows(pneumonia) == rows(task_jobs.pneumonia_labels_all_studies(spark, sf001))


def test_corrections_merge_in_any_order(spark, scratch_dir):
    """Made-up readings: 1 is corrected twice, 2 has two latest rows, 3 is delivered again."""
    form = "subject_id bigint, stay_id bigint, itemid bigint, charttime timestamp_ntz, storetime timestamp_ntz, value string, valuenum double"
    at = lambda hour: dt.datetime(2150, 1, 1, hour)
    versions = [(1, None, 5, at(1), None, "a", 1.0), (1, None, 5, at(1), at(2), "b", 2.0), (1, None, 5, at(1), at(3), " c", None)]
    twins = [(2, 9, 5, at(1), at(2), "x", float("nan")), (2, 9, 5, at(1), at(2), "y", 0.5)]
    same = [(3, 9, 5, at(1), at(2), "z", float("nan"))] * 2
    want = rows(spark.createDataFrame([versions[2], *twins, same[0]], form))
    for name, order in {"ahead": [versions[:2], twins[:1], same, [versions[2], twins[1]]], "back": [[versions[2], twins[1]], same[:1], [twins[0], same[1]], versions[:2]]}.items():
        source, root = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-table")
        for k, part in enumerate(order):
            write_part(spark.createDataFrame(part, form), os.path.join(source, "charts.parquet"), k)
            got = corrections.stream_chart_corrections(spark, source, root, ("charts",), compact_every=2)
        assert rows(got) == want == rows(corrections.stream_chart_corrections(spark, source, root, ("charts",)))
        assert os.path.exists(os.path.join(root, "readings", "upto=3"))


def test_each_model_embeds_all_files_and_late_metadata_is_met(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    metadata = spark.read.parquet(os.path.join(sf001, "cxr_metadata.parquet"))
    os.makedirs(source)
    os.symlink(os.path.join(sf001, "cxr_images.parquet"), os.path.join(source, "cxr_images.parquet"))
    early = metadata.filter("study_id % 2 = 0")
    write_part(early, os.path.join(source, "cxr_metadata.parquet"), 0)
    first, second = (EmbeddingStore(spark, os.path.join(scratch_dir, n)) for n in ("one", "two"))
    before = jobs.stream_image_embedding(spark, source, store=first).count()
    write_part(metadata.filter("study_id % 2 = 1"), os.path.join(source, "cxr_metadata.parquet"), 1)
    after = jobs.stream_image_embedding(spark, source, store=first)
    assert 0 < before < after.count() == after.select("study_id").distinct().count()
    assert jobs.stream_image_embedding(spark, source, store=second).count() == after.count()
