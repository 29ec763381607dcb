"""Cohort and cohort-table jobs over one source export.

Every job takes ``(spark, source)`` where ``source`` is the folder (or catalog
database) holding the raw tables, and returns a lazy DataFrame. The SQL
constants state, in plain DuckDB SQL over the raw tables, what some of these
jobs return; the test suite runs them as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.paths import image_path
from cohortlab.functions.timefuncs import duration_seconds, parse_study_time
from cohortlab.operators.cohort import (
    filter_eligible_stays,
    limit_cohort as limit_rows,
    orphan_counts,
    require_related,
)
from cohortlab.plans.splits import assign_split, cutoffs_frame, split_names, temporal_cutoffs
from cohortlab.plans.cohort_db import CohortConfig, first_image_per_study, with_study_time
from cohortlab.plans.database import DatabaseBuilder
from cohortlab.sources.tables import Sources

# ---------------------------------------------------------------------------
# SQL building blocks of the equivalent DuckDB statements (over the raw tables).
# ---------------------------------------------------------------------------

STUDY_TIME_SQL = """
CASE WHEN StudyDate > 0 AND StudyTime >= 0 AND StudyTime < 1000000 AND NOT isnan(StudyTime)
      AND (CAST(floor(StudyTime + 0.5) AS BIGINT) // 10000) < 24
      AND ((CAST(floor(StudyTime + 0.5) AS BIGINT) // 100) % 100) < 60
      AND (CAST(floor(StudyTime + 0.5) AS BIGINT) % 100) <= 60
THEN try_strptime(CAST(StudyDate AS VARCHAR), '%Y%m%d')
     + to_seconds((CAST(floor(StudyTime + 0.5) AS BIGINT) // 10000) * 3600
                  + ((CAST(floor(StudyTime + 0.5) AS BIGINT) // 100) % 100) * 60
                  + CAST(floor(StudyTime + 0.5) AS BIGINT) % 100)
END
"""

COHORT_CTES = f"""
WITH eligible AS (
  SELECT * FROM icu_stay_detail
  WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
    AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15
    AND epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) > 129600
    AND epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) < 864000
    AND subject_id IN (SELECT subject_id FROM cxr_metadata WHERE subject_id IS NOT NULL)
),
patients AS (
  SELECT subject_id, hadm_id, stay_id, coalesce(gender, 'None') AS gender,
         round(admission_age) AS age, coalesce(race, 'None') AS race
  FROM (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY icustay_seq DESC, stay_id) AS rn FROM eligible)
  WHERE rn = 1
),
c_icustays AS (
  SELECT i.subject_id, i.hadm_id, i.stay_id, i.intime, coalesce(i.first_careunit, 'None') AS first_careunit, d.los_icu
  FROM icustays i JOIN icu_stay_detail d ON i.stay_id = d.stay_id
  WHERE i.subject_id IN (SELECT subject_id FROM patients)
    AND i.stay_id IN (SELECT stay_id FROM patients)
    AND i.hadm_id IN (SELECT hadm_id FROM patients)
    AND d.los_icu IS NOT NULL
),
c_procedureevents AS (
  SELECT * FROM procedureevents
  WHERE subject_id IN (SELECT subject_id FROM c_icustays)
    AND stay_id IN (SELECT stay_id FROM c_icustays)
    AND hadm_id IN (SELECT hadm_id FROM c_icustays)
),
c_metadata AS (
  SELECT dicom_id, subject_id, study_id,
         coalesce(PerformedProcedureStepDescription, 'None') AS PerformedProcedureStepDescription,
         coalesce(ProcedureCodeSequence_CodeMeaning, 'None') AS ProcedureCodeSequence_CodeMeaning,
         coalesce(ViewCodeSequence_CodeMeaning, 'None') AS ViewCodeSequence_CodeMeaning,
         coalesce(PatientOrientationCodeSequence_CodeMeaning, 'None') AS PatientOrientationCodeSequence_CodeMeaning,
         study_time
  FROM (SELECT *, {STUDY_TIME_SQL} AS study_time,
               row_number() OVER (PARTITION BY study_id ORDER BY StudyDate NULLS FIRST, StudyTime NULLS FIRST, dicom_id) AS rn
        FROM cxr_metadata WHERE subject_id IN (SELECT subject_id FROM c_icustays))
  WHERE rn = 1
),
c_chexpert AS (
  SELECT * EXCLUDE (Study_ID), Study_ID AS study_id FROM cxr_chexpert
  WHERE subject_id IN (SELECT subject_id FROM c_icustays)
    AND Study_ID IN (SELECT study_id FROM c_metadata)
)
"""

ALL_STUDIES_CTE = f"""
all_studies AS (
  SELECT study_id, subject_id, dicom_id, study_time FROM (
    SELECT *, {STUDY_TIME_SQL} AS study_time,
           row_number() OVER (PARTITION BY study_id ORDER BY StudyDate NULLS FIRST, StudyTime NULLS FIRST, dicom_id) AS rn
    FROM cxr_metadata) WHERE rn = 1
)
"""

ELIGIBLE_STAYS_SQL = """
SELECT subject_id, hadm_id, stay_id, admission_age, los_icu,
       CAST(epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) AS BIGINT) AS duration_seconds
FROM icu_stay_detail
WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
  AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15
  AND epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) > 129600
  AND epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) < 864000
"""

SUBJECTS_WITH_XRAY_SQL = """
SELECT subject_id, hadm_id, stay_id FROM icu_stay_detail
WHERE subject_id IN (SELECT subject_id FROM cxr_metadata WHERE subject_id IS NOT NULL)
"""

SELECT_COHORT_SQL = COHORT_CTES + "SELECT * FROM patients"

LIMIT_COHORT_SQL = COHORT_CTES + "SELECT * FROM patients ORDER BY subject_id LIMIT 20000"

COHORT_ICUSTAYS_SQL = COHORT_CTES + "SELECT * FROM c_icustays"

COHORT_ADMISSIONS_SQL = COHORT_CTES + """
SELECT hadm_id, subject_id, admission_type, coalesce(admit_provider_id, 'None') AS admit_provider_id,
       admission_location, insurance, language, coalesce(marital_status, 'None') AS marital_status
FROM admissions
WHERE subject_id IN (SELECT subject_id FROM c_icustays) AND hadm_id IN (SELECT hadm_id FROM c_icustays)
"""

COHORT_PROCEDUREEVENTS_SQL = COHORT_CTES + """
SELECT orderid, subject_id, hadm_id, stay_id, coalesce(caregiver_id, 0) AS caregiver_id, starttime,
       coalesce(itemid, 0) AS itemid, value, coalesce(valueuom, 'None') AS valueuom,
       coalesce(ordercategoryname, 'None') AS ordercategoryname, patientweight,
       coalesce(isopenbag, 0) AS isopenbag, coalesce(continueinnextdept, 0) AS continueinnextdept,
       coalesce(statusdescription, 'None') AS statusdescription
FROM c_procedureevents
"""

COHORT_XRAY_STUDIES_SQL = COHORT_CTES + "SELECT * FROM c_metadata"

COHORT_CHARTEVENTS_SQL = COHORT_CTES + """
SELECT subject_id, hadm_id, stay_id, coalesce(caregiver_id, 0) AS caregiver_id, charttime, coalesce(itemid, 0) AS itemid,
       valuenum, coalesce(valueuom, 'None') AS valueuom, coalesce(warning, 0) AS warning
FROM chartevents
WHERE subject_id IN (SELECT subject_id FROM c_icustays) AND stay_id IN (SELECT stay_id FROM c_icustays)
  AND hadm_id IN (SELECT hadm_id FROM c_icustays)
  AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND value = CAST(valuenum AS VARCHAR)
"""

COHORT_ATTRITION_SQL = """
WITH d AS (
  SELECT *, epoch(date_trunc('second', icu_outtime)) - epoch(date_trunc('second', icu_intime)) AS dur,
         subject_id IN (SELECT subject_id FROM cxr_metadata WHERE subject_id IS NOT NULL) AS xray
  FROM icu_stay_detail
),
c AS (
  SELECT count(*) AS s1,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL) AS s2,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1) AS s3,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
                          AND los_icu IS NOT NULL AND los_icu >= 1.5) AS s4,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
                          AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15) AS s5,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
                          AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15 AND dur > 129600 AND dur < 864000) AS s6,
         count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
                          AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15 AND dur > 129600 AND dur < 864000 AND xray) AS s7,
         count(DISTINCT subject_id) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
                          AND los_icu IS NOT NULL AND los_icu >= 1.5 AND admission_age >= 15 AND dur > 129600 AND dur < 864000 AND xray) AS s8
  FROM d
)
SELECT CAST(step AS INTEGER) AS step, name, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS step, 'all rows' AS name, s1 AS rows FROM c UNION ALL SELECT 2, 'ids present', s2 FROM c
  UNION ALL SELECT 3, 'first stay', s3 FROM c UNION ALL SELECT 4, 'stay length', s4 FROM c
  UNION ALL SELECT 5, 'adult', s5 FROM c UNION ALL SELECT 6, 'duration', s6 FROM c
  UNION ALL SELECT 7, 'has xray', s7 FROM c UNION ALL SELECT 8, 'one per subject', s8 FROM c)
"""


COHORT_CHEXPERT_SQL = COHORT_CTES + "SELECT * FROM c_chexpert"

COHORT_ITEM_DICTIONARY_SQL = """
SELECT itemid, coalesce(label, 'None') AS label, coalesce(linksto, 'None') AS linksto,
       coalesce(category, 'None') AS category, coalesce(unitname, 'None') AS unitname,
       coalesce(param_type, 'None') AS param_type, lownormalvalue, highnormalvalue
FROM d_items
"""

STUDY_FIRST_IMAGE_SQL = f"""
SELECT study_id, subject_id, dicom_id, study_time, image_count FROM (
  SELECT *, {STUDY_TIME_SQL} AS study_time,
         row_number() OVER (PARTITION BY study_id ORDER BY StudyDate NULLS FIRST, StudyTime NULLS FIRST, dicom_id) AS rn,
         count(*) OVER (PARTITION BY study_id) AS image_count
  FROM cxr_metadata) WHERE rn = 1
"""

STUDY_TIME_QUARANTINE_SQL = f"""
SELECT dicom_id, study_id, StudyDate, StudyTime,
       CASE WHEN StudyDate IS NULL THEN 'null_date' WHEN StudyTime IS NULL THEN 'null_time' ELSE 'invalid' END AS reason
FROM cxr_metadata WHERE ({STUDY_TIME_SQL}) IS NULL
"""

IMAGE_MANIFEST_SQL = """
SELECT m.dicom_id, m.subject_id, m.study_id, m.path, i.path IS NOT NULL AS found, i.length
FROM (SELECT dicom_id, subject_id, study_id,
             'files/p' || substr(CAST(subject_id AS VARCHAR), 1, 2) || '/p' || CAST(subject_id AS VARCHAR)
             || '/s' || CAST(study_id AS VARCHAR) || '/' || dicom_id || '.jpg' AS path
      FROM cxr_metadata) m
LEFT JOIN cxr_images i ON i.path = m.path
"""

CHEXPERT_ORPHAN_REPORT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE Study_ID IN (SELECT study_id FROM cxr_metadata WHERE study_id IS NOT NULL)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE Study_ID IN (SELECT study_id FROM cxr_metadata WHERE study_id IS NOT NULL)) AS rows_dropped
FROM cxr_chexpert
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def eligible_stays(spark: SparkSession, source: str) -> DataFrame:
    """Every first ICU stay of a first admission passing the age and length criteria."""
    detail = Sources(spark, source).icu_stay_detail
    return filter_eligible_stays(detail).select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "admission_age",
        "los_icu",
        duration_seconds("icu_intime", "icu_outtime").alias("duration_seconds"),
    )


def subjects_with_xray(spark: SparkSession, source: str) -> DataFrame:
    """Stay-detail rows of subjects with at least one chest X-ray at any time."""
    src = Sources(spark, source)
    return require_related(src.icu_stay_detail.select("subject_id", "hadm_id", "stay_id"), src.cxr_metadata, "subject_id")


def select_cohort(spark: SparkSession, source: str) -> DataFrame:
    """The cohort: one first ICU stay per adult subject with a plausible stay and an X-ray (stored as ``patients``)."""
    return DatabaseBuilder(spark, source).table("patients")


def limit_cohort(spark: SparkSession, source: str, n: int = 20_000) -> DataFrame:
    """The cohort capped at the ``n`` smallest subject ids (default 20,000)."""
    return limit_rows(DatabaseBuilder(spark, source).table("patients"), "subject_id", n)


def cohort_icustays(spark: SparkSession, source: str) -> DataFrame:
    """Cohort ICU stays with their ICU length of stay (stored)."""
    return DatabaseBuilder(spark, source).table("icustays")


def cohort_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Admissions of the cohort, default deny-listed columns dropped (stored)."""
    return DatabaseBuilder(spark, source).table("admissions")


def cohort_procedureevents(spark: SparkSession, source: str) -> DataFrame:
    """Procedure events of the cohort stays, default deny-listed columns dropped (stored)."""
    return DatabaseBuilder(spark, source).table("procedureevents")


def cohort_chartevents(spark: SparkSession, source: str) -> DataFrame:
    """Chart events of the cohort stays whose text value is exactly their number (stored)."""
    return DatabaseBuilder(spark, source).table("chartevents")


def cohort_xray_studies(spark: SparkSession, source: str) -> DataFrame:
    """One row per cohort X-ray study with its parsed study time (stored as ``metadata``)."""
    return DatabaseBuilder(spark, source).table("metadata")


def cohort_chexpert(spark: SparkSession, source: str) -> DataFrame:
    """Finding labels of the cohort's imaged studies, keyed by ``study_id`` (stored, with a report of the rows dropped)."""
    builder = DatabaseBuilder(spark, source)
    builder.label_orphans()
    return builder.table("chexpert")


def cohort_item_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """The item dictionary without its abbreviation column (stored as ``d_items``)."""
    return DatabaseBuilder(spark, source).table("d_items")


def cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Stay-detail rows left after each cohort criterion, applied cumulatively.

    Steps 1 to 7 come from one aggregate over the stay detail, counting rows
    that pass every criterion up to each step; step 8 is the size of the
    stored cohort (one row per subject).
    """
    config = CohortConfig()
    src = Sources(spark, source)
    d = src.icu_stay_detail
    dur = duration_seconds("icu_intime", "icu_outtime")
    xray = src.cxr_metadata.select("subject_id").dropna().distinct().withColumn("_xray", F.lit(True))
    checks = [
        F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull(),
        (F.col("hospstay_seq") == 1) & (F.col("icustay_seq") == 1),
        F.col("los_icu").isNotNull() & (F.col("los_icu") >= F.lit(config.min_dur / 24)),
        F.col("admission_age") >= F.lit(config.min_age),
        F.coalesce((dur > F.lit(int(config.min_dur * 3600))) & (dur < F.lit(int(config.max_dur * 3600))), F.lit(False)),
        F.col("_xray").isNotNull(),
    ]
    tagged = d.join(xray, "subject_id", "left")
    passed = F.lit(True)
    cols = []
    for i, check in enumerate(checks, start=2):
        passed = passed & F.coalesce(check, F.lit(False))
        cols.append(F.count_if(passed).alias(f"s{i}"))
    counts = tagged.agg(F.count(F.lit(1)).alias("s1"), *cols)
    final = DatabaseBuilder(spark, source, config).table("patients").agg(F.count(F.lit(1)).alias("s8"))
    names = ["all rows", "ids present", "first stay", "stay length", "adult", "duration", "has xray", "one per subject"]
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("name"), F.col(f"s{i + 1}").alias("rows")) for i, n in enumerate(names[:7])])
        ).alias("r")
    ).select("r.*")
    last = final.select(F.lit(8).alias("step"), F.lit(names[7]).alias("name"), F.col("s8").alias("rows"))
    return stacked.unionByName(last).select(F.col("step").cast("int"), "name", F.col("rows").cast("bigint"))


def study_first_image(spark: SparkSession, source: str) -> DataFrame:
    """Every study's first image with its parsed study time and image count."""
    md = Sources(spark, source).cxr_metadata
    first = with_study_time(first_image_per_study(md)).select("study_id", "subject_id", "dicom_id", "study_time")
    counts = md.groupBy("study_id").agg(F.count(F.lit(1)).alias("image_count"))
    return first.join(counts, "study_id", "inner")


def all_studies(spark: SparkSession, source: str) -> DataFrame:
    """Every study of the source with its first image and parsed time (no counts)."""
    md = Sources(spark, source).cxr_metadata
    return with_study_time(first_image_per_study(md.select("study_id", "subject_id", "dicom_id", "StudyDate", "StudyTime")))


def study_time_quarantine_rows(spark: SparkSession, source: str) -> DataFrame:
    """Images whose date and time cannot form a valid study time, with the reason."""
    md = Sources(spark, source).cxr_metadata
    st = parse_study_time("StudyDate", "StudyTime")
    reason = (
        F.when(F.col("StudyDate").isNull(), F.lit("null_date"))
        .when(F.col("StudyTime").isNull(), F.lit("null_time"))
        .otherwise(F.lit("invalid"))
    )
    return md.filter(st.isNull()).select("dicom_id", "study_id", "StudyDate", "StudyTime", reason.alias("reason"))


def image_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Storage path of every image, matched to the stored files (``found``, ``length``)."""
    src = Sources(spark, source)
    md = src.cxr_metadata.select("dicom_id", "subject_id", "study_id").withColumn(
        "path", image_path("subject_id", "study_id", "dicom_id")
    )
    files = src.cxr_images.select(F.col("path").alias("_p"), F.col("length"))
    joined = md.join(files, md["path"] == files["_p"], "left")
    return joined.select("dicom_id", "subject_id", "study_id", "path", F.col("_p").isNotNull().alias("found"), "length")


def chexpert_orphan_report(spark: SparkSession, source: str) -> DataFrame:
    """Label rows before and after dropping those whose study has no image row."""
    src = Sources(spark, source)
    return orphan_counts(src.cxr_chexpert, src.cxr_metadata, "Study_ID", "study_id")


# ---------------------------------------------------------------------------
# Chronological split
# ---------------------------------------------------------------------------

def temporal_split_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Validation and test cut-offs at the 70% and 85% positions of the cohort study times, stored with the cohort database."""
    return cutoffs_frame(spark, *DatabaseBuilder(spark, source).cutoffs())


def study_split_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Each cohort study with a time, assigned to train, validation or test."""
    studies = DatabaseBuilder(spark, source).table("metadata")
    val, test = temporal_cutoffs(studies)
    return assign_split(studies.filter(F.col("study_time").isNotNull()), val, test).select("study_id", "study_time", "split")


def split_counts(spark: SparkSession, source: str) -> DataFrame:
    """Cohort studies per chronological split, zero counts included."""
    studies = DatabaseBuilder(spark, source).table("metadata")
    val, test = temporal_cutoffs(studies)
    counts = assign_split(studies.filter(F.col("study_time").isNotNull()), val, test).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return split_names(spark).join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


TEMPORAL_SPLIT_CUTOFFS_SQL = COHORT_CTES + """,
t AS (SELECT study_time, row_number() OVER (ORDER BY study_time) - 1 AS pos, count(*) OVER () AS n
      FROM c_metadata WHERE study_time IS NOT NULL)
SELECT max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT)) AS val_timestamp,
       max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT)) AS test_timestamp
FROM t
"""

STUDY_SPLIT_ASSIGNMENT_SQL = COHORT_CTES + """,
t AS (SELECT study_time, row_number() OVER (ORDER BY study_time) - 1 AS pos, count(*) OVER () AS n
      FROM c_metadata WHERE study_time IS NOT NULL),
c AS (SELECT max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT)) AS val_ts,
             max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT)) AS test_ts FROM t)
SELECT m.study_id, m.study_time,
       CASE WHEN m.study_time < c.val_ts THEN 'train' WHEN m.study_time < c.test_ts THEN 'validation' ELSE 'test' END AS split
FROM c_metadata m CROSS JOIN c WHERE m.study_time IS NOT NULL
"""

SPLIT_COUNTS_SQL = COHORT_CTES + """,
t AS (SELECT study_time, row_number() OVER (ORDER BY study_time) - 1 AS pos, count(*) OVER () AS n
      FROM c_metadata WHERE study_time IS NOT NULL),
c AS (SELECT max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT)) AS val_ts,
             max(study_time) FILTER (WHERE pos = CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT)) AS test_ts FROM t),
s AS (SELECT CASE WHEN m.study_time < c.val_ts THEN 'train' WHEN m.study_time < c.test_ts THEN 'validation' ELSE 'test' END AS split
      FROM c_metadata m CROSS JOIN c WHERE m.study_time IS NOT NULL)
SELECT names.split, count(s.split) AS n
FROM (VALUES ('train'), ('validation'), ('test')) names(split) LEFT JOIN s ON s.split = names.split
GROUP BY names.split
"""
