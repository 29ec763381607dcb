import pytest

from cohortlab.operators.metrics import binary_metrics, ranking_metrics


def test_binary_metrics_example(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.2, 1)], "score double, label int")
    r = binary_metrics(df, "label", "score").first()
    assert r.roc_auc == pytest.approx(0.583333, abs=1e-6)
    assert r.auprc == pytest.approx(0.794444, abs=1e-6)
    assert r.accuracy == pytest.approx(0.6)
    assert r.f1 == pytest.approx(0.666667, abs=1e-6)


def test_binary_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0.9, 0, "a"), (0.1, 0, "a"), (0.7, 1, "b")], "score double, label int, g string")
    rows = {r.g: r for r in binary_metrics(df, "label", "score", groups=["g"]).collect()}
    assert rows["a"].roc_auc is None and rows["a"].auprc is None and rows["a"].f1 == 0.0
    assert rows["b"].roc_auc is None and rows["b"].auprc == pytest.approx(1.0)


def test_ranking_metrics_example(spark):
    df = spark.createDataFrame([([1, 3, 3, 9, 8],)], "truth array<bigint>")
    from pyspark.sql import functions as F

    r = ranking_metrics(df, "truth", F.array(*[F.lit(i).cast("bigint") for i in (1, 2, 3)]), k=3).first()
    assert r.precision_at_k == pytest.approx(0.666667, abs=1e-6)
    assert r.recall_at_k == pytest.approx(0.5)
    assert r.map_at_k == pytest.approx(0.555556, abs=1e-6)
