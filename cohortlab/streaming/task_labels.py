"""Task labels while studies, procedures and findings still arrive.

Rows may arrive in any order, so no time seen in them tells that everything
before it is there. The caller says it with ``complete_until``: all rows dated
up to then have been delivered. Without it the streams have ended and every
remaining study is labelled.

Streams are appended to tables, exactly once. Each run then labels from these
tables, with the batch job's own code, the studies whose horizon is closed and
which earlier runs left. A label is written once and stays; a run that was
stopped is repeated as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import ntz_literal
from cohortlab.plans.cohort_db import first_image_per_study, with_study_time
from cohortlab.plans.tasks import PNEUMONIA_HORIZON, VENTILATION_HORIZON, pneumonia_task, ventilation_task
from cohortlab.sources.tables import Sources
from cohortlab.streaming.jobs import append_to_table, stream_root
from cohortlab.streaming.sources import BatchSink, table_stream


def _arrived(spark: SparkSession, source: str, name: str, columns: list[str], root: str, max_files: int | None) -> DataFrame:
    """The columns of all rows of a table that have arrived by now."""
    append_to_table(table_stream(spark, source, name, max_files).select(*columns), f"{root}/{name}")
    return spark.read.parquet(f"{root}/{name}/table")


def _studies(spark: SparkSession, source: str, root: str, max_files: int | None) -> DataFrame:
    return with_study_time(first_image_per_study(_arrived(spark, source, "cxr_metadata", ["study_id", "subject_id", "dicom_id", "StudyDate", "StudyTime"], root, max_files)))


def _emit_closed(spark: SparkSession, labelled: DataFrame, label: str, horizon: dt.timedelta, complete_until: dt.datetime | None, root: str) -> DataFrame:
    """Write the labels of closed studies that aren't written yet, and return all written ones."""
    schema = f"study_id bigint, study_time timestamp_ntz, subject_id bigint, {label} int"
    if complete_until is not None:
        labelled = labelled.filter(F.col("study_time") + F.lit(horizon) <= ntz_literal(complete_until))
    emitted = BatchSink(spark, f"{root}/labels")
    new = labelled.join(emitted.rows(schema).select("study_id").distinct(), "study_id", "left_anti")
    emitted.write(new.select("study_id", "study_time", "subject_id", label), len(emitted.committed()))
    return emitted.rows(schema)


def stream_ventilation_labels(
    spark: SparkSession, source: str, root: str | None = None, complete_until: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in new images and procedures, and label the studies whose 24 hours are over for ventilation."""
    root = root or stream_root(spark, source, "ventilation_task_labels")
    studies = _studies(spark, source, root, max_files_per_trigger)
    procedures = _arrived(spark, source, "procedureevents", ["subject_id", "itemid", "starttime"], root, max_files_per_trigger)
    labelled = ventilation_task(studies, procedures, Sources(spark, source).d_items, keep=["study_id"])
    return _emit_closed(spark, labelled, "ventilation_24h", VENTILATION_HORIZON, complete_until, root)


def stream_pneumonia_labels(
    spark: SparkSession, source: str, root: str | None = None, complete_until: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in new images and findings, and label the studies whose seven days are over for pneumonia.

    A study that is read twice has two labels, an unread one none.
    """
    root = root or stream_root(spark, source, "pneumonia_task_labels")
    studies = _studies(spark, source, root, max_files_per_trigger)
    findings = _arrived(spark, source, "cxr_chexpert", ["Study_ID", "Pneumonia"], root, max_files_per_trigger)
    labelled = pneumonia_task(studies, findings.withColumnRenamed("Study_ID", "study_id"), keep=["study_id"])
    return _emit_closed(spark, labelled, "pneumonia_next_7d", PNEUMONIA_HORIZON, complete_until, root)
