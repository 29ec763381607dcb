import duckdb

from cohortlab.operators.metrics import binary_metrics
from cohortlab.plans import model_jobs
from cohortlab.plans.task_jobs import ventilation_labels_all_studies


def test_ventilation_risk_model_laws(spark, sf01):
    scores = model_jobs.ventilation_risk_model(spark, sf01)
    rows = scores.collect()
    assert {r.split for r in rows} <= {"validation", "test"}
    assert len({r.study_id for r in rows}) == len(rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    again = {r.study_id: r.score for r in model_jobs.ventilation_risk_model(spark, sf01).collect()}
    assert all(abs(again[r.study_id] - r.score) < 1e-9 for r in rows)
    labelled = scores.join(ventilation_labels_all_studies(spark, sf01), "study_id")
    test = binary_metrics(labelled.filter("split = 'test'"), "ventilation_24h", "score").first()
    assert test.roc_auc > 0.5


def test_every_item_is_a_feature(spark):
    from cohortlab.operators.learning import item_vectors

    rows = spark.createDataFrame([(1, i, 2, 0.5 + i) for i in range(40)] + [(2, 39, 1, 7.0)], "study_id int, itemid int, n int, mean double")
    got = {r.study_id: r._raw.toArray().tolist() for r in item_vectors(rows, "study_id", "itemid", ["n", "mean"]).collect()}
    assert got == {1: [80, 40] + [v for i in range(40) for v in (2, 0.5 + i)], 2: [1, 1] + [0] * 78 + [1, 7]}


def test_key_graph_components_match_union_find(spark, sf001):
    con = duckdb.connect()
    edges = []
    for t, cols in [
        ("icu_stay_detail", [("subject_id", "subject"), ("hadm_id", "admission"), ("stay_id", "stay")]),
        ("icustays", [("subject_id", "subject"), ("hadm_id", "admission"), ("stay_id", "stay")]),
        ("admissions", [("subject_id", "subject"), ("hadm_id", "admission")]),
        ("procedureevents", [("subject_id", "subject"), ("hadm_id", "admission"), ("stay_id", "stay")]),
        ("chartevents", [("subject_id", "subject"), ("hadm_id", "admission"), ("stay_id", "stay")]),
        ("cxr_metadata", [("subject_id", "subject"), ("study_id", "study")]),
        ("cxr_chexpert", [("subject_id", "subject"), ("Study_ID", "study")]),
    ]:
        names = ", ".join(c for c, _ in cols)
        for row in con.sql(f"SELECT DISTINCT {names} FROM read_parquet('{sf001}/{t}.parquet')").fetchall():
            nodes = [(kind, v) for (c, kind), v in zip(cols, row) if v is not None]
            edges += [(nodes[i], nodes[j]) for i in range(len(nodes)) for j in range(i + 1, len(nodes))]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        smallest = min(v for _, v in members)
        subjects = sum(1 for kind, _ in members if kind == "subject")
        for kind, v in members:
            want[(kind, v)] = (smallest, subjects)
    got = {(r.node_type, r.node_id): (r.component, r.subjects) for r in model_jobs.key_graph_components(spark, sf001).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    from cohortlab.operators.graph import connected_components

    # A path of 200 nodes plus a separate pair; jumping keeps the number of rounds small.
    chain = [("n", i, "n", i + 1) for i in range(200)] + [("m", 1000, "m", 1001)]
    edges = spark.createDataFrame(chain, "src_type string, src_id bigint, dst_type string, dst_id bigint")
    got = {(r.node_type, r.node_id): r.component for r in connected_components(edges).collect()}
    assert all(got[("n", i)] == 0 for i in range(201))
    assert got[("m", 1000)] == got[("m", 1001)] == 1000
