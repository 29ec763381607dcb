"""Physical-plan properties that matter at scale."""

import pytest

from cohortlab.operators.ordering import dense_index
from cohortlab.plans import cohort_jobs, task_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_image_is_limited_before_the_shuffle(spark, sf001):
    p = plan(cohort_jobs.study_first_image(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(task_jobs.ventilation_labels_all_studies(spark, sf001))
    procedure_scan = next(line for line in p.splitlines() if "FileScan parquet" in line and "starttime" in line)
    assert "storetime" not in procedure_scan and "PushedFilters: [IsNotNull(itemid), IsNotNull(subject_id)]" in procedure_scan


def test_dense_index_has_no_nested_loop(spark, sf001):
    from cohortlab.sources.tables import Sources

    p = plan(dense_index(Sources(spark, sf001).d_items, "itemid"))
    assert "NestedLoop" not in p and "Cartesian" not in p
