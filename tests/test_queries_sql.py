"""Each query with an equivalent SQL statement returns the same rows as DuckDB on the test tables."""

import pytest

from cohortlab.plans import analysis_jobs, cohort_jobs, database_jobs, task_jobs, training_jobs
from cohortlab.streaming import corrections
from cohortlab.streaming import jobs as stream_jobs
from tests.oracle import assert_same, duck_connection

CURRENT_READINGS_SQL = """
SELECT DISTINCT * EXCLUDE (version) FROM (
  SELECT *, rank() OVER (PARTITION BY subject_id, stay_id, itemid, charttime ORDER BY storetime DESC NULLS LAST) AS version
  FROM (SELECT * FROM chartevents UNION ALL SELECT * FROM chartevents_later)
) WHERE version = 1
"""

FINDING_TRANSITIONS_SQL = f"""
WITH reads AS (
  UNPIVOT (SELECT Study_ID AS study_id, * EXCLUDE (subject_id, Study_ID) REPLACE (coalesce(No_Finding, 0) AS No_Finding)
           FROM (SELECT Study_ID, subject_id, COLUMNS(* EXCLUDE (subject_id, Study_ID)).coalesce(0) FROM cxr_chexpert))
  ON * EXCLUDE (study_id) INTO NAME finding VALUE state
),
states AS (SELECT study_id, finding, max(abs(state)) AS state FROM reads GROUP BY ALL),
pairs AS (
  SELECT finding, state AS from_state, lead(state) OVER next_study AS to_state, study_time, lead(study_time) OVER next_study AS next_time
  FROM states JOIN ({cohort_jobs.STUDY_FIRST_IMAGE_SQL}) USING (study_id) WHERE study_time IS NOT NULL
  WINDOW next_study AS (PARTITION BY subject_id, finding ORDER BY study_time, study_id)
)
SELECT finding, from_state, to_state, count(*) AS n, avg(epoch_us(next_time) - epoch_us(study_time)) / 86400e6 AS mean_days
FROM pairs WHERE next_time IS NOT NULL GROUP BY ALL
"""

CASES = {
    "eligible_stays": (cohort_jobs.eligible_stays, cohort_jobs.ELIGIBLE_STAYS_SQL),
    "subjects_with_xray": (cohort_jobs.subjects_with_xray, cohort_jobs.SUBJECTS_WITH_XRAY_SQL),
    "select_cohort": (cohort_jobs.select_cohort, cohort_jobs.SELECT_COHORT_SQL),
    "limit_cohort": (cohort_jobs.limit_cohort, cohort_jobs.LIMIT_COHORT_SQL),
    "cohort_icustays": (cohort_jobs.cohort_icustays, cohort_jobs.COHORT_ICUSTAYS_SQL),
    "cohort_admissions": (cohort_jobs.cohort_admissions, cohort_jobs.COHORT_ADMISSIONS_SQL),
    "cohort_procedureevents": (cohort_jobs.cohort_procedureevents, cohort_jobs.COHORT_PROCEDUREEVENTS_SQL),
    "cohort_xray_studies": (cohort_jobs.cohort_xray_studies, cohort_jobs.COHORT_XRAY_STUDIES_SQL),
    "cohort_chexpert": (cohort_jobs.cohort_chexpert, cohort_jobs.COHORT_CHEXPERT_SQL),
    "cohort_item_dictionary": (cohort_jobs.cohort_item_dictionary, cohort_jobs.COHORT_ITEM_DICTIONARY_SQL),
    "study_first_image": (cohort_jobs.study_first_image, cohort_jobs.STUDY_FIRST_IMAGE_SQL),
    "image_manifest": (cohort_jobs.image_manifest, cohort_jobs.IMAGE_MANIFEST_SQL),
    "chexpert_orphan_report": (cohort_jobs.chexpert_orphan_report, cohort_jobs.CHEXPERT_ORPHAN_REPORT_SQL),
    "temporal_split_cutoffs": (cohort_jobs.temporal_split_cutoffs, cohort_jobs.TEMPORAL_SPLIT_CUTOFFS_SQL),
    "split_counts": (cohort_jobs.split_counts, cohort_jobs.SPLIT_COUNTS_SQL),
    "ventilation_item_codes": (task_jobs.ventilation_item_codes, task_jobs.VENTILATION_ITEM_CODES_SQL),
    "dense_item_index": (task_jobs.dense_item_index, task_jobs.DENSE_ITEM_INDEX_SQL),
    "recode_pneumonia_labels": (task_jobs.recode_pneumonia_labels, task_jobs.RECODE_PNEUMONIA_LABELS_SQL),
    "chart_item_coverage": (analysis_jobs.chart_item_coverage, analysis_jobs.CHART_ITEM_COVERAGE_SQL),
    "cohort_chartevents": (cohort_jobs.cohort_chartevents, cohort_jobs.COHORT_CHARTEVENTS_SQL),
    "cohort_attrition": (cohort_jobs.cohort_attrition, cohort_jobs.COHORT_ATTRITION_SQL),
    "study_split_assignment": (cohort_jobs.study_split_assignment, cohort_jobs.STUDY_SPLIT_ASSIGNMENT_SQL),
    "build_cohort_database": (database_jobs.build_cohort_database, database_jobs.BUILD_COHORT_DATABASE_SQL),
    "save_database_snapshot": (database_jobs.save_database_snapshot, database_jobs.BUILD_COHORT_DATABASE_SQL),
    "reload_database_snapshot": (database_jobs.reload_database_snapshot, database_jobs.RELOAD_DATABASE_SNAPSHOT_SQL),
    "materialize_cohort_checkpoint": (database_jobs.materialize_cohort_checkpoint, cohort_jobs.SELECT_COHORT_SQL),
    "finding_transitions": (training_jobs.finding_transitions, FINDING_TRANSITIONS_SQL),
    "stream_chart_corrections": (corrections.stream_chart_corrections, CURRENT_READINGS_SQL),
    "stream_chart_dedup": (stream_jobs.stream_chart_dedup, stream_jobs.CHART_DEDUP_SQL),
    "stream_hourly_vitals": (stream_jobs.stream_hourly_vitals, stream_jobs.ON_TIME_HOURLY_VITALS_SQL),
    "stream_procedure_upsert": (stream_jobs.stream_procedure_upsert, stream_jobs.LATEST_PROCEDURE_PER_ORDER_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(source):
    return duck_connection(source)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, source, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, source), duck, sql)


@pytest.mark.parametrize("name", ["split_counts"])
def test_query_matches_sql_at_larger_scale(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), duck_connection(sf01), sql)
