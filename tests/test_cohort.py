import datetime as dt

from cohortlab.operators.cohort import filter_eligible_stays, latest_per_key, limit_cohort, scope_to_cohort
from cohortlab.plans.tasks import pneumonia_task, ventilation_task

T = dt.datetime(2180, 1, 1, 12, 0, 0)
DETAIL = "subject_id bigint, hadm_id bigint, stay_id bigint, hospstay_seq bigint, icustay_seq bigint, los_icu double, admission_age double, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"


def stay(i, hours, age=40.0, seconds=0, **kw):
    row = dict(subject_id=i, hadm_id=100 + i, stay_id=1000 + i, hospstay_seq=1, icustay_seq=1, los_icu=2.0, admission_age=age, icu_intime=T, icu_outtime=T + dt.timedelta(hours=hours, seconds=seconds))
    row.update(kw)
    return tuple(row.values())


def test_stay_length_and_age_bounds(spark):
    rows = [stay(1, 36), stay(2, 36, seconds=1), stay(3, 240, seconds=-1), stay(4, 240), stay(5, 48, age=14.9), stay(6, 48, age=15.0), stay(7, 48, los_icu=1.49), stay(8, 48, icu_outtime=None), stay(9, 48, hadm_id=None)]
    df = spark.createDataFrame(rows, DETAIL)
    assert sorted(r.subject_id for r in filter_eligible_stays(df).collect()) == [2, 3, 6]


def test_latest_stay_per_subject_with_tiebreak(spark):
    df = spark.createDataFrame([(1, 10, 2), (1, 5, 2), (1, 3, 1), (2, 7, 1)], "subject_id bigint, stay_id bigint, icustay_seq bigint")
    assert sorted((r.subject_id, r.stay_id) for r in latest_per_key(df, "subject_id", "icustay_seq", "stay_id").collect()) == [(1, 5), (2, 7)]


def test_limit_cohort_is_a_prefix_by_id(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7]], "subject_id bigint")
    assert sorted(r.subject_id for r in limit_cohort(df, "subject_id", 3).collect()) == [1, 3, 5]
    assert limit_cohort(df, "subject_id", 0).count() == 5


def test_scope_is_independent_membership_tests(spark):
    cohort = spark.createDataFrame([(1, 10), (2, 20)], "subject_id bigint, stay_id bigint")
    ids = {k: cohort.select(k).distinct() for k in ("subject_id", "stay_id")}
    rows = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, None, "c"), (3, 10, "d")], "subject_id bigint, stay_id bigint, tag string")
    assert sorted(r.tag for r in scope_to_cohort(rows, ids).collect()) == ["a", "b"]
    assert scope_to_cohort(spark.createDataFrame([(1,)], "itemid bigint"), ids).count() == 1


def test_pneumonia_progression_example(spark):
    studies = spark.createDataFrame(
        [(1, 7, T), (2, 7, T + dt.timedelta(days=7)), (3, 7, T + dt.timedelta(days=14, seconds=1)), (4, 7, T + dt.timedelta(days=15)), (5, 7, T + dt.timedelta(days=1))],
        "study_id bigint, subject_id bigint, study_time timestamp_ntz",
    )
    chexpert = spark.createDataFrame([(1, 1.0), (2, -1.0), (3, 1.0), (4, None)], "study_id bigint, Pneumonia double")
    got = {r.study_id: r.pneumonia_next_7d for r in pneumonia_task(studies, chexpert, keep=["study_id"]).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_ventilation_dictionary_without_match_gives_zeros(spark):
    studies = spark.createDataFrame([(1, 7, T), (2, None, T), (3, 7, None)], "study_id bigint, subject_id bigint, study_time timestamp_ntz")
    procs = spark.createDataFrame([(7, T + dt.timedelta(hours=1), 5)], "subject_id bigint, starttime timestamp_ntz, itemid bigint")
    d_match = spark.createDataFrame([(5, "Invasive Ventilation")], "itemid bigint, label string")
    d_none = spark.createDataFrame([(5, "invasive ventilation")], "itemid bigint, label string")
    assert [(r.study_id, r.ventilation_24h) for r in ventilation_task(studies, procs, d_match, keep=["study_id"]).collect()] == [(1, 1)]
    assert [(r.study_id, r.ventilation_24h) for r in ventilation_task(studies, procs, d_none, keep=["study_id"]).collect()] == [(1, 0)]
