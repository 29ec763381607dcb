"""Labels and training inputs against plain loops over the cohort's rows."""

import datetime as dt
import os
import uuid

import pytest

from cohortlab.plans import task_jobs
from cohortlab.plans.database import DatabaseBuilder
from cohortlab.plans.graph_jobs import graph_edges
from cohortlab.plans.model import Database, Table
from cohortlab.plans.recommendation import ProcedureRanker, procedure_recommendation_model
from cohortlab.plans.splits import assign_split
from cohortlab.plans.training_jobs import cut_before, study_training_table
from tests.conftest import data_root

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def cohort(spark, source):
    builder = DatabaseBuilder(spark, source)
    return {name: builder.table(name).collect() for name in ("patients", "icustays", "metadata", "procedureevents", "chexpert", "d_items")}


def positive(row):
    return float(abs(row.Pneumonia)) if row.Pneumonia is not None and row.Pneumonia == row.Pneumonia else 0.0


def ventilated(cohort, study):
    codes = {i.itemid for i in cohort["d_items"] if i.label in ("Invasive Ventilation", "Mechanical Ventilation")}
    return int(any(p.itemid in codes and study.study_time < p.starttime <= study.study_time + DAY for p in cohort["procedureevents"] if p.subject_id == study.subject_id and p.starttime))


def labelled_studies(cohort):
    times = {m.study_id: m for m in cohort["metadata"] if m.study_time}
    return [(times[c.study_id], positive(c)) for c in cohort["chexpert"] if c.study_id in times]


def progresses(labelled, study):
    return int(any(p == 1 and m.subject_id == study.subject_id and study.study_time < m.study_time <= study.study_time + 7 * DAY for m, p in labelled))


def test_task_labels(spark, source, cohort):
    studies = [m for m in cohort["metadata"] if m.study_time]
    got = task_jobs.ventilation_labels(spark, source).collect()
    assert sorted(tuple(r) for r in got) == sorted((m.study_time, m.subject_id, ventilated(cohort, m)) for m in studies)

    labelled = labelled_studies(cohort)
    got = task_jobs.pneumonia_progression_labels(spark, source).collect()
    assert sorted(tuple(r) for r in got) == sorted((m.study_time, m.subject_id, progresses(labelled, m)) for m, _ in labelled)

    index = {item: i for i, item in enumerate(sorted({d.itemid for d in cohort["d_items"]}))}
    links = {}
    for m in studies:
        for p in cohort["procedureevents"]:
            if p.subject_id == m.subject_id and p.starttime and p.itemid in index and m.study_time < p.starttime <= m.study_time + DAY:
                links.setdefault((m.study_time, m.subject_id), []).append(index[p.itemid])
    got = {(r.study_time, r.subject_id): r.itemid for r in task_jobs.procedure_link_labels(spark, source).collect()}
    assert got == {k: sorted(v) for k, v in links.items()}
    distinct = {(r.study_time, r.subject_id): r.itemid for r in task_jobs.procedure_link_labels_distinct(spark, source).collect()}
    assert distinct == {k: sorted(set(v)) for k, v in links.items()}


def test_training_rows_know_only_the_past(spark, source, cohort):
    patients = {p.subject_id: p for p in cohort["patients"]}
    labelled = labelled_studies(cohort)
    studies = [m for m in cohort["metadata"] if m.study_time]
    splits = {r.study_id: r.split for r in assign_split(DatabaseBuilder(spark, source).table("metadata"), *DatabaseBuilder(spark, source).cutoffs()).collect()}
    want = {}
    for m in studies:
        t, same = m.study_time, lambda rows: [r for r in rows if r.subject_id == m.subject_id]
        start = min(s.intime for s in same(cohort["icustays"]))
        earlier = [(s.study_time, p) for s, p in labelled if s.subject_id == m.subject_id and s.study_time < t]
        orders = {p.orderid for p in same(cohort["procedureevents"]) if p.starttime and t - DAY < p.starttime <= t}
        want[m.study_id] = (
            m.subject_id, t, patients[m.subject_id].age, patients[m.subject_id].gender,
            round((t - start).total_seconds() / 3600, 6) if t >= start else None,
            sum(s.study_time < t for s in same(studies)), max(earlier)[1] if earlier else None, len(orders), ventilated(cohort, m),
            progresses(labelled, m) if any(s.study_id == m.study_id for s, _ in labelled) else None, splits[m.study_id],
        )
    got = {r.study_id: tuple(round(v, 6) if isinstance(v, float) else v for v in r[1:]) for r in study_training_table(spark, source).collect()}
    assert got == want


def small_database(spark, scratch_dir):
    """Made-up rows: stay 2 and visit 22 lie after the cut, stay 3 has no time, event rows refer to all of them."""
    at = lambda day: dt.datetime(2150, 1, day)
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    return Database(
        {
            "events": Table(make([(1, at(1)), (1, at(1)), (2, at(1)), (3, at(1)), (None, at(1)), (9, at(2)), (1, at(5)), (1, None)], "stay_id bigint, charttime timestamp_ntz"), None, {"stay_id": "stays"}, "charttime"),
            "notes": Table(make([(21,), (22,), (22,), (None,)], "visit_id bigint"), None, {"visit_id": "visits"}),
            "visits": Table(make([(21, 1), (22, 2), (23, None)], "visit_id bigint, stay_id bigint"), "visit_id", {"stay_id": "stays"}),
            "stays": Table(make([(1, at(1)), (2, at(6)), (3, None)], "stay_id bigint, intime timestamp_ntz"), "stay_id", {}, "intime"),
        }
    )


def test_a_cut_follows_the_foreign_keys(spark, scratch_dir):
    cut = cut_before(small_database(spark, scratch_dir), dt.datetime(2150, 1, 5), f"{scratch_dir}/cut")
    left = {name: sorted((r[0] or 0) for r in table.df.collect()) for name, table in cut.tables.items()}
    assert left == {"events": [0, 1, 1, 9], "notes": [0, 21], "visits": [21, 23], "stays": [1]}


def test_edges_of_a_row_carry_one_number(spark, scratch_dir):
    events = [(1, 10), (1, 10), (2, None), (None, 11), (7, 11)]
    db = Database(
        {
            "events": Table(spark.createDataFrame(events, "stay_id bigint, itemid bigint"), None, {"stay_id": "stays", "itemid": "items"}),
            "stays": Table(spark.createDataFrame([(2, 11), (1, 10), (1, 10)], "stay_id bigint, itemid bigint"), "stay_id", {"itemid": "items"}),
            "items": Table(spark.createDataFrame([(11,), (10,), (5,)], "itemid bigint"), "itemid"),
        }
    )
    edges = [tuple(r) for r in graph_edges(db, f"{scratch_dir}/{uuid.uuid4().hex}").collect()]
    assert sorted(e[1:] for e in edges if e[0] == "stays") == [(0, "items", 1), (1, "items", 2)]
    rows = {}
    for table, child, parent, idx in edges:
        if table == "events":
            rows.setdefault(child, []).append((parent, idx))
    assert set(rows) == set(range(5))
    assert sorted(sorted(r) for r in rows.values()) == [[("items", 1), ("stays", 0)], [("items", 1), ("stays", 0)], [("items", 2)], [("items", 2)], [("stays", 1)]]


def test_ranker_adds_what_recent_items_change(spark):
    frequency = spark.createDataFrame([(0, 0.5), (1, 0.4), (2, 0.1), (3, 0.0)], "idx bigint, p double")
    differences = spark.createDataFrame([(7, 2, 0.5), (7, 0, -0.2), (8, 2, 0.1)], "given bigint, idx bigint, difference double")
    key = "study_time int, subject_id int"
    ranked = ProcedureRanker(frequency, differences).rank(spark.createDataFrame([(1, 1), (1, 2)], key), spark.createDataFrame([(1, 1, 7), (1, 1, 8)], f"{key}, given bigint"), k=2)
    got = {(r.subject_id, r["rank"]): (r.idx, round(r.score, 9)) for r in ranked.collect()}
    assert got == {(1, 1): (0, 0.4), (1, 2): (1, 0.4), (2, 1): (0, 0.5), (2, 2): (1, 0.4)}


def test_recommendations_are_as_good_as_the_most_frequent_items(spark, sf01):
    ranked = procedure_recommendation_model(spark, sf01).collect()
    lists = {}
    for r in sorted(ranked, key=lambda r: r["rank"]):
        lists.setdefault((r.split, r.study_time, r.subject_id), []).append(r.idx)
    assert all(len(v) == len(set(v)) == 12 for v in lists.values())
    truth = {(r.study_time, r.subject_id): r.itemid for r in task_jobs.procedure_links_all_studies(spark, sf01).collect()}
    later = {k[1:] for k in lists}
    counts = {}
    for key, items in truth.items():
        if key not in later:
            for i in items:
                counts[i] = counts.get(i, 0) + 1
    popular = sorted(counts, key=lambda i: (-counts[i], i))[:12]

    def precision(ranking, items):
        hits = [i in items for i in ranking]
        return sum(sum(hits[: k + 1]) / (k + 1) for k, h in enumerate(hits) if h) / min(12, len(set(items)))

    test = [(v, truth[k[1:]]) for k, v in lists.items() if k[0] == "test"]
    assert sum(precision(v, t) for v, t in test) >= 0.95 * sum(precision(popular, t) for _, t in test)
