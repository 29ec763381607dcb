"""Evaluation metrics over tables of predictions.

Binary metrics (ROC AUC, area under precision-recall, accuracy, F1) group
rows by score and accumulate positives and negatives in descending score
order with ``prefix_sums``, so no task sorts all predictions. Ranking metrics
(precision, recall and MAP at k) are per-row array expressions averaged by a
plain aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ordering import prefix_sums


def binary_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5, groups: Sequence[str] = ()) -> DataFrame:
    """``roc_auc, auprc, accuracy, f1`` (per group if ``groups``).

    * roc_auc: chance a random positive scores above a random negative, ties half;
    * auprc: trapezoids through (recall, precision) at each distinct score,
      high to low, starting from recall 0 and precision 1;
    * accuracy and f1 predict positive when ``score > threshold``.
    A metric with a zero denominator is null.
    """
    is_pos = F.col(label) == 1
    counts = df.groupBy(*groups, score).agg(
        F.count_if(is_pos).cast("bigint").alias("_pos"),
        F.count_if(~is_pos).cast("bigint").alias("_neg"),
    )
    cum = prefix_sums(counts, score, ["_pos", "_neg"], groups, descending=True)
    tp, fp = F.col("cum__pos"), F.col("cum__neg")
    tp0, fp0 = tp - F.col("_pos"), fp - F.col("_neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    curve = cum.groupBy(*groups).agg(
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
        F.sum(F.col("_neg") * (tp0 + F.lit(0.5) * F.col("_pos"))).alias("_auc"),
        F.sum(F.col("_pos") * (prec + prec0) / 2).alias("_pr"),
    ).select(
        *groups,
        F.try_divide(F.col("_auc"), (F.col("_p") * F.col("_n")).cast("double")).alias("roc_auc"),
        F.try_divide(F.col("_pr"), F.col("_p").cast("double")).alias("auprc"),
    )
    pred = F.col(score) > F.lit(threshold)
    thr = df.groupBy(*groups).agg(
        F.avg((pred == is_pos).cast("double")).alias("accuracy"),
        F.count_if(pred & is_pos).alias("_tp"),
        F.count_if(pred & ~is_pos).alias("_fp"),
        F.count_if(~pred & is_pos).alias("_fn"),
    ).select(
        *groups,
        "accuracy",
        F.try_divide(2.0 * F.col("_tp"), (2 * F.col("_tp") + F.col("_fp") + F.col("_fn")).cast("double")).alias("f1"),
    )
    if groups:
        return curve.join(thr, list(groups), "outer").select(*groups, "roc_auc", "auprc", "accuracy", "f1")
    return curve.unionByName(thr, allowMissingColumns=True).agg(
        F.max("roc_auc").alias("roc_auc"), F.max("auprc").alias("auprc"), F.max("accuracy").alias("accuracy"), F.max("f1").alias("f1")
    )


def _hits_expr(truth: Column, ranked: Column, k: int) -> Column:
    return F.size(F.filter(F.slice(ranked, 1, k), lambda x: F.array_contains(truth, x)))


def ranking_metrics(df: DataFrame, truth: str, ranked: str | Column, k: int = 12) -> DataFrame:
    """Mean precision, recall and average precision at ``k`` of ranked lists against truth lists.

    Truth lists are de-duplicated first. Null when there are no rows.
    """
    t = F.array_distinct(F.col(truth))
    r = F.col(ranked) if isinstance(ranked, str) else ranked
    top = F.slice(r, 1, k)
    hits = _hits_expr(t, r, k)
    # Sum over ranks i <= k whose item is relevant of (hits among the first i) / i.
    ap_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(top), F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            (i <= F.size(top)) & F.array_contains(t, F.element_at(top, i)),
            F.size(F.filter(F.slice(top, 1, i), lambda x: F.array_contains(t, x))) / i,
        ).otherwise(F.lit(0.0)),
    )
    per_row = df.select(
        (hits / F.lit(k)).alias("_p"),
        F.try_divide(hits.cast("double"), F.size(t).cast("double")).alias("_r"),
        F.try_divide(ap_sum, F.least(F.lit(k), F.size(t)).cast("double")).alias("_ap"),
    )
    return per_row.agg(F.avg("_p").alias("precision_at_k"), F.avg("_r").alias("recall_at_k"), F.avg("_ap").alias("map_at_k"))
