"""Database-level jobs: build, resume, snapshot, reload, checkpoint, validate and export.

Each job takes ``(spark, source)`` and stores its tables below the shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import ntz_literal
from cohortlab.operators.quality import union_all
from cohortlab.plans.cohort_jobs import COHORT_CTES
from cohortlab.plans.cohort_db import CohortConfig, cohort_ids, select_cohort
from cohortlab.plans.database import (
    TASKS,
    DatabaseBuilder,
    load_snapshot,
    manifest_frame,
    manifest_records,
    save_snapshot,
    scope_violations,
    snapshot_path,
    write_task_splits,
)
from cohortlab.session import work_path
from cohortlab.sources.storage import FORMAT_VERSION, materialize_table, path_exists, source_tag, write_json_records
from cohortlab.sources.tables import Sources
from cohortlab.sources.text import TextSources


BUILD_COHORT_DATABASE_SQL = COHORT_CTES + """,
c_chart AS (
  SELECT * FROM chartevents
  WHERE subject_id IN (SELECT subject_id FROM c_icustays) AND stay_id IN (SELECT stay_id FROM c_icustays)
    AND hadm_id IN (SELECT hadm_id FROM c_icustays)
    AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND value = CAST(valuenum AS VARCHAR)
)
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS row_count, 'subject_id' AS primary_key, CAST(NULL AS VARCHAR) AS time_column
UNION ALL SELECT 'admissions', (SELECT count(*) FROM admissions WHERE subject_id IN (SELECT subject_id FROM c_icustays)
                                AND hadm_id IN (SELECT hadm_id FROM c_icustays)), 'hadm_id', NULL
UNION ALL SELECT 'icustays', (SELECT count(*) FROM c_icustays), 'stay_id', 'intime'
UNION ALL SELECT 'chartevents', (SELECT count(*) FROM c_chart), NULL, 'charttime'
UNION ALL SELECT 'procedureevents', (SELECT count(*) FROM c_procedureevents), 'orderid', 'starttime'
UNION ALL SELECT 'd_items', (SELECT count(*) FROM d_items), 'itemid', NULL
UNION ALL SELECT 'metadata', (SELECT count(*) FROM c_metadata), 'study_id', 'study_time'
UNION ALL SELECT 'chexpert', (SELECT count(*) FROM c_chexpert), NULL, NULL
"""


RELOAD_DATABASE_SNAPSHOT_SQL = (
    "WITH m AS (" + BUILD_COHORT_DATABASE_SQL + "), " + COHORT_CTES.replace("WITH ", "", 1)
    + """,
t AS (SELECT study_time, row_number() OVER (ORDER BY study_time) - 1 AS pos, count(*) OVER () AS n
      FROM c_metadata WHERE study_time IS NOT NULL),
cut AS (SELECT max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT)) AS val_timestamp,
               max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT)) AS test_timestamp FROM t)
SELECT m.*, cut.val_timestamp, cut.test_timestamp FROM m CROSS JOIN cut
"""
)


def build_cohort_database(spark: SparkSession, source: str) -> DataFrame:
    """Build the eight-table cohort database; one row per table with its size, key and time column."""
    builder = DatabaseBuilder(spark, source)
    db = builder.build()
    records = manifest_records(db)
    cutoffs = {"kind": "cutoffs", "val_timestamp": db.val_timestamp.isoformat(), "test_timestamp": db.test_timestamp.isoformat()}
    write_json_records(spark, [{"kind": "table", **r} for r in records] + [cutoffs], f"{builder.root}/manifest")
    return manifest_frame(spark, records)


def build_database_from_text(spark: SparkSession, source: str, file_format: str = "parquet") -> DataFrame:
    """Build the cohort database from a delivery whose columns are all text, without image vectors.

    One row per table: its size, time column, how many times are null, and the
    first and last of them.
    """
    db = DatabaseBuilder(spark, source, sources=TextSources(spark, source, file_format)).build(embed=False)
    reports = []
    for name, table in db.tables.items():
        time = F.col(table.time_col) if table.time_col else F.lit(None).cast("timestamp_ntz")
        nulls = F.count_if(time.isNull()) if table.time_col else F.lit(None).cast("bigint")
        counted = table.df.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_times"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
        reports.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.lit(table.time_col).cast("string").alias("time_column"), "null_times", "first_time", "last_time"))
    return union_all(reports)


def resume_database_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the database, reusing every table checkpoint made with the same parameters.

    Tables are checkpointed one by one as they finish; a run stopped after
    any table and started again recomputes only the missing ones, and ends
    with the same tables as an uninterrupted run.
    """
    return build_cohort_database(spark, source)


def save_database_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Build the database and store it as a snapshot; return the manifest read back from it."""
    db = DatabaseBuilder(spark, source).build()
    path = snapshot_path(spark, source)
    save_snapshot(db, path)
    loaded = load_snapshot(spark, path)
    return manifest_frame(spark, manifest_records(loaded))


def reload_database_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Restart from the saved snapshot of this source: tables, keys and stored cut-offs.

    Saves the snapshot first when none exists; the reload itself reads only
    the snapshot.
    """
    path = snapshot_path(spark, source)
    if not path_exists(spark, f"{path}/manifest"):
        save_database_snapshot(spark, source)
    db = load_snapshot(spark, path)
    return manifest_frame(spark, manifest_records(db)).select(
        "*",
        ntz_literal(db.val_timestamp).alias("val_timestamp"),
        ntz_literal(db.test_timestamp).alias("test_timestamp"),
    )


def cohort_checkpoint_path(spark: SparkSession, source: str, config: CohortConfig) -> str:
    """Folder named by every parameter of the cohort selection."""
    params = f"min_age={config.min_age}/min_dur={config.min_dur}/max_dur={config.max_dur}/patients_limit={config.patients_limit}"
    return work_path(spark, "checkpoints", source_tag(spark, source), FORMAT_VERSION, "patients", params)


def materialize_cohort_checkpoint(spark: SparkSession, source: str, config: CohortConfig = CohortConfig()) -> DataFrame:
    """The cohort, computed once per parameter set and reused from its stored table afterwards."""
    src = Sources(spark, source)
    path = cohort_checkpoint_path(spark, source, config)
    return materialize_table(spark, path, lambda: select_cohort(src.icu_stay_detail, src.cxr_metadata, config))


def cohort_scope_check(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the built tables whose subject, stay or admission is outside the cohort.

    Raises ``ValueError`` when any count is not zero.
    """
    builder = DatabaseBuilder(spark, source)
    db = builder.build(embed=False)
    ids = cohort_ids(builder.table("icustays"))
    rows = scope_violations(db, ids).collect()
    bad = [r for r in rows if r["outside_rows"]]
    if bad:
        raise ValueError(f"rows outside the cohort: {[tuple(r) for r in bad]}")
    return spark.createDataFrame(rows, "table_name string, column_name string, outside_rows bigint")


def task_tables(builder: DatabaseBuilder) -> dict[str, DataFrame]:
    return {name: builder.task(name) for name in TASKS}


def task_split_summary(spark: SparkSession, source: str) -> DataFrame:
    """Write each task's train, validation and test tables; rows and positives per task and split."""
    builder = DatabaseBuilder(spark, source)
    db = builder.build(embed=False)
    parts = write_task_splits(task_tables(builder), db.val_timestamp, db.test_timestamp, f"{builder.root}/task_splits")
    rows = []
    for (task, split), df in parts.items():
        positive = F.size("itemid") if task == "procedure_link" else F.col(task)
        n, pos = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(positive), F.lit(0))).first()
        rows.append((task, split, int(n), int(pos)))
    return spark.createDataFrame(rows, "task string, split string, rows bigint, positives bigint")


def relational_task_training_export(spark: SparkSession, source: str) -> DataFrame:
    """Export the database and the three task tables, split by time, in a trainer-ready layout.

    Layout: ``db/<table>/`` Parquet tables plus ``db/manifest`` (keys, foreign
    keys, time columns, cut-offs) and ``tasks/<task>/<split>/``. Returns one
    row per exported table with its path and size.
    """
    builder = DatabaseBuilder(spark, source)
    db = builder.build()
    root = work_path(spark, "exports", source_tag(spark, source), builder.root.rsplit("/", 1)[-1])
    save_snapshot(db, f"{root}/db")
    parts = write_task_splits(task_tables(builder), db.val_timestamp, db.test_timestamp, f"{root}/tasks")
    rows = [("table", name, None, t.df.count(), f"{root}/db/tables/{name}") for name, t in load_snapshot(spark, f"{root}/db").tables.items()]
    rows += [("task", task, split, df.count(), f"{root}/tasks/{task}/{split}") for (task, split), df in parts.items()]
    return spark.createDataFrame(rows, "kind string, name string, split string, row_count bigint, path string")

