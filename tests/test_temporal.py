import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.operators.temporal import label_event_within, window_join

T = dt.datetime(2180, 1, 1, 12, 0, 0)
H24 = dt.timedelta(hours=24)
US = dt.timedelta(microseconds=1)


def labels(spark, anchors, events, horizon=H24):
    a = spark.createDataFrame(anchors, "aid int, e bigint, t timestamp_ntz")
    ev = spark.createDataFrame(events, "e bigint, t2 timestamp_ntz")
    out = label_event_within(a, ev, "e", "t", "t2", horizon, "y")
    return {r.aid: r.y for r in out.collect()}


def test_horizon_boundaries(spark):
    cases = {1: T, 2: T + US, 3: T + H24, 4: T + H24 + US}
    got = {}
    for aid, ev_time in cases.items():
        got[aid] = labels(spark, [(aid, 1, T)], [(1, ev_time)])[aid]
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}


def test_one_row_per_anchor_and_nulls(spark):
    anchors = [(1, 1, T), (2, 2, T), (3, 3, T), (4, None, T), (5, 1, None)]
    events = [(2, T + dt.timedelta(hours=1)), (2, T + dt.timedelta(hours=2)), (3, T), (3, T + dt.timedelta(hours=1)), (None, T + US)]
    got = labels(spark, anchors, events)
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def brute_labels(anchors, events, horizon):
    out = {}
    for aid, e, t in anchors:
        out[aid] = int(any(e is not None and t is not None and ee == e and tt is not None and t < tt <= t + horizon for ee, tt in events))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), max_size=40),
    st.integers(1, 100),
)
def test_label_matches_brute_force(spark, anchor_spec, event_spec, horizon_hours):
    horizon = dt.timedelta(hours=horizon_hours)
    anchors = [(i, e, T + dt.timedelta(hours=h)) for i, (e, h) in enumerate(anchor_spec)]
    events = [(e, T + dt.timedelta(hours=h)) for e, h in event_spec]
    assert labels(spark, anchors, events, horizon) == brute_labels(anchors, events, horizon)


def test_window_join_matches_brute_force(spark):
    random.seed(5)
    anchors = [(i, random.randint(0, 3), T + dt.timedelta(minutes=random.randint(0, 6000))) for i in range(60)]
    events = [(j, random.randint(0, 3), T + dt.timedelta(minutes=random.randint(0, 6000))) for j in range(200)]
    events += events[:20]  # repeated rows pair twice
    a = spark.createDataFrame(anchors, "aid int, e bigint, t timestamp_ntz")
    ev = spark.createDataFrame(events, "eid int, e bigint, t2 timestamp_ntz")
    for start, end in [(dt.timedelta(0), H24), (-H24, dt.timedelta(0)), (dt.timedelta(hours=-3), dt.timedelta(hours=5))]:
        got = sorted((r.aid, r.eid) for r in window_join(a, ev, "e", "t", "t2", start, end).collect())
        want = sorted((aid, eid) for aid, e, t in anchors for eid, e2, t2 in events if e == e2 and t + start < t2 <= t + end)
        assert got == want


def test_link_list_example(spark):
    from cohortlab.plans.tasks import procedure_link_task

    d = spark.createDataFrame([(10,), (20,), (30,)], "itemid bigint")
    studies = spark.createDataFrame([(1, 1, T)], "study_id bigint, subject_id bigint, study_time timestamp_ntz")
    events = [(1, 20, T), (2, 30, T + dt.timedelta(hours=1)), (3, 10, T + dt.timedelta(hours=2)), (4, 30, T + dt.timedelta(hours=3)), (5, 99, T + dt.timedelta(hours=4))]
    procs = spark.createDataFrame([(1, o, i, t) for o, i, t in events], "subject_id bigint, orderid bigint, itemid bigint, starttime timestamp_ntz")
    assert procedure_link_task(studies, procs, d).first().itemid == [0, 2, 2]
    assert procedure_link_task(studies, procs, d, distinct=True).first().itemid == [0, 2]
    lonely = spark.createDataFrame([(2, 2, T)], "study_id bigint, subject_id bigint, study_time timestamp_ntz")
    assert procedure_link_task(lonely, procs, d).count() == 0


def test_hot_patient_holds_a_third_of_the_rows(spark):
    random.seed(13)
    events = [(1 if i % 3 == 0 else random.randint(2, 40), T + dt.timedelta(minutes=random.randint(0, 60 * 24 * 30))) for i in range(3000)]
    anchors = [(i, 1 if i % 3 == 0 else random.randint(2, 40), T + dt.timedelta(minutes=random.randint(0, 60 * 24 * 30))) for i in range(300)]
    assert labels(spark, anchors, events) == brute_labels(anchors, events, H24)
    a = spark.createDataFrame(anchors, "aid int, e bigint, t timestamp_ntz")
    ev = spark.createDataFrame([(j, e, t) for j, (e, t) in enumerate(events)], "eid int, e bigint, t2 timestamp_ntz")
    pairs = window_join(a, ev, "e", "t", "t2", dt.timedelta(0), H24)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("_wb" in line for line in joins)
    want = sorted((aid, eid) for aid, e, t in anchors for eid, (e2, t2) in enumerate(events) if e == e2 and t < t2 <= t + H24)
    assert sorted((r.aid, r.eid) for r in pairs.collect()) == want


def test_results_do_not_depend_on_partitioning(spark):
    random.seed(21)
    anchors = [(i, random.randint(0, 5), T + dt.timedelta(minutes=random.randint(0, 9000))) for i in range(120)]
    events = [(j, random.randint(0, 5), T + dt.timedelta(minutes=random.randint(0, 9000))) for j in range(400)]
    a = spark.createDataFrame(anchors, "aid int, e bigint, t timestamp_ntz")
    ev = spark.createDataFrame(events, "eid int, e bigint, t2 timestamp_ntz")
    outs = []
    for n in (1, 7):
        lab = label_event_within(a.repartition(n), ev.select("e", "t2").repartition(n), "e", "t", "t2", H24, "y")
        pairs = window_join(a.repartition(n), ev.repartition(n), "e", "t", "t2", dt.timedelta(0), H24)
        outs.append((sorted((r.aid, r.y) for r in lab.collect()), sorted((r.aid, r.eid) for r in pairs.collect())))
    assert outs[0] == outs[1]
