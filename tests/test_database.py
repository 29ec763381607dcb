import os

import pytest

from cohortlab.plans.cohort_db import CohortConfig
from cohortlab.plans.database import DatabaseBuilder, load_snapshot, save_snapshot
from cohortlab.plans.database_jobs import cohort_checkpoint_path, cohort_scope_check, materialize_cohort_checkpoint
from cohortlab.operators.images import attach_embeddings
from cohortlab.sources.embedding_store import STORE_SCHEMA, EmbeddingStore
from cohortlab.sources.storage import stored_version
from tests.oracle import normalized


class Stop(Exception):
    pass


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_interrupted_build_resumes_to_the_same_tables(spark, sf001, scratch_dir):
    done = []

    def stop_after_three(name):
        done.append(name)
        if len(done) == 3:
            raise Stop(name)

    root = os.path.join(scratch_dir, "resumed")
    with pytest.raises(Stop):
        DatabaseBuilder(spark, sf001, root=root, on_table_done=stop_after_three).build(embed=False)
    rebuilt = []
    resumed = DatabaseBuilder(spark, sf001, root=root, on_table_done=rebuilt.append).build(embed=False)
    assert not set(rebuilt) & set(done)
    fresh = DatabaseBuilder(spark, sf001, root=os.path.join(scratch_dir, "fresh")).build(embed=False)
    assert list(resumed.tables) == list(fresh.tables)
    for name in fresh.tables:
        assert rows(resumed.df(name)) == rows(fresh.df(name)), name
    assert (resumed.val_timestamp, resumed.test_timestamp) == (fresh.val_timestamp, fresh.test_timestamp)


def test_snapshot_round_trip(spark, sf001, scratch_dir):
    db = DatabaseBuilder(spark, sf001, root=os.path.join(scratch_dir, "db")).build(embed=True)
    assert len(db.df("metadata").first().image_embedding) == 1024
    save_snapshot(db, os.path.join(scratch_dir, "snap"))
    loaded = load_snapshot(spark, os.path.join(scratch_dir, "snap"))
    assert (loaded.val_timestamp, loaded.test_timestamp) == (db.val_timestamp, db.test_timestamp)
    for name, table in db.tables.items():
        assert loaded[name].pkey_col == table.pkey_col and loaded[name].time_col == table.time_col
        assert loaded[name].fkey_col_to_pkey_table == table.fkey_col_to_pkey_table
        if name != "metadata":
            assert rows(loaded.df(name)) == rows(table.df), name
    assert loaded.df("metadata").count() == db.df("metadata").count()


def test_vectors_are_attached_without_sorting_them(spark, scratch_dir):
    store = EmbeddingStore(spark, os.path.join(scratch_dir, "store"))
    for run, ids in (("run-a", [1, 2, 2, None, None]), ("run-b", [2, 3])):
        vectors = spark.createDataFrame([(i, [float(i or 0)] * 2) for i in ids], STORE_SCHEMA)
        vectors.write.parquet(f"{store.path}/{run}")
    assert sorted(r.study_id or 0 for r in store.read().collect()) == [0, 1, 2, 3]
    studies = spark.createDataFrame([(1,), (2,), (4,), (None,)], "study_id bigint")
    attached = attach_embeddings(studies, store.read(), dim=2, one_per_key=True)
    assert rows(attached) == normalized([(1, [1.0, 1.0]), (2, [2.0, 2.0]), (4, [0.0, 0.0]), (None, [0.0, 0.0])])
    plan = attached._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 3  # the vectors once, their places and the studies


def test_cohort_checkpoint_is_keyed_by_parameters(spark, sf001):
    first = materialize_cohort_checkpoint(spark, sf001)
    assert stored_version(spark, cohort_checkpoint_path(spark, sf001, CohortConfig())) is not None
    again = materialize_cohort_checkpoint(spark, sf001)
    assert rows(first) == rows(again)
    older = CohortConfig(min_age=60)
    assert cohort_checkpoint_path(spark, sf001, older) != cohort_checkpoint_path(spark, sf001, CohortConfig())
    assert materialize_cohort_checkpoint(spark, sf001, older).filter("age < 59").count() == 0


def test_scope_check_passes(spark, sf001):
    assert cohort_scope_check(spark, sf001).filter("outside_rows > 0").count() == 0


def test_scope_violations_count_outside_and_null_ids(spark):
    from cohortlab.plans.database import scope_violations
    from cohortlab.plans.model import Database, Table

    ids = {"subject_id": spark.createDataFrame([(1,), (2,)], "subject_id bigint"), "stay_id": spark.createDataFrame([(10,)], "stay_id bigint")}
    charts = spark.createDataFrame([(1, 10), (3, 10), (2, None), (1, 11)], "subject_id bigint, stay_id bigint")
    db = Database({"chartevents": Table(charts)})
    got = {(r.table_name, r.column_name): r.outside_rows for r in scope_violations(db, ids).collect()}
    assert got == {("chartevents", "subject_id"): 1, ("chartevents", "stay_id"): 2}


def test_build_stores_cutoffs_and_reports(spark, sf001, scratch_dir):
    builder = DatabaseBuilder(spark, sf001, root=scratch_dir)
    db = builder.build(embed=False)
    stored = spark.read.parquet(stored_version(spark, f"{scratch_dir}/cutoffs")).first()
    assert tuple(stored) == (db.val_timestamp, db.test_timestamp)
    before, kept, dropped = spark.read.parquet(stored_version(spark, f"{scratch_dir}/reports/label_orphans")).first()
    assert before == kept + dropped and kept == db.df("chexpert").count()
    splits = {r["split"]: r["n"] for r in spark.read.parquet(stored_version(spark, f"{scratch_dir}/reports/split_counts")).collect()}
    assert sum(splits.values()) == db.df("metadata").filter("study_time IS NOT NULL").count()
