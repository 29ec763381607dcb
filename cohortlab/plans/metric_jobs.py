"""Scoring jobs for the link task: a popularity baseline and its ranking metrics.

Binary task metrics are computed by ``cohortlab.operators.metrics.binary_metrics``
over any table of labels and scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.metrics import ranking_metrics
from cohortlab.plans.task_jobs import procedure_links_all_studies

EVAL_K = 12


def popular_procedure_ranking(spark: SparkSession, source: str, k: int = EVAL_K) -> DataFrame:
    """The ``k`` most frequent target indices of the link task, ties to the smaller index."""
    targets = procedure_links_all_studies(spark, source).select(F.explode("itemid").alias("idx"))
    counts = targets.groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("idx").asc()).limit(k)
    # The window runs over the k rows left after the top-k limit.
    w = Window.orderBy(F.col("n").desc(), F.col("idx").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("idx").cast("bigint"), F.col("n").cast("bigint"))


def link_task_metrics(spark: SparkSession, source: str, k: int = EVAL_K) -> DataFrame:
    """Precision, recall and MAP at ``k`` of the popularity ranking against the link targets."""
    ranked = [r["idx"] for r in popular_procedure_ranking(spark, source, k).orderBy("rank").collect()]
    truth = procedure_links_all_studies(spark, source)
    ranked_col = F.array(*[F.lit(i).cast("bigint") for i in ranked]) if ranked else F.array().cast("array<bigint>")
    return ranking_metrics(truth, "itemid", ranked_col, k)

