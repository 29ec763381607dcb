"""Ranking the procedures that a patient will get after an X-ray.

The model knows how often each dictionary item follows an X-ray within the
horizon, and how much more or less often it does when the patient had another
given item in the day before. An example's score for an item is its general
frequency plus the mean of these differences over the patient's own recent
items. Rare combinations are drawn towards no difference.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.ordering import dense_index
from cohortlab.operators.temporal import map_to_index, window_join
from cohortlab.plans.cohort_jobs import all_studies
from cohortlab.plans.metric_jobs import EVAL_K
from cohortlab.plans.splits import assign_split, temporal_cutoffs
from cohortlab.plans.task_jobs import procedure_links_all_studies
from cohortlab.session import work_path
from cohortlab.sources.storage import FORMAT_VERSION, source_tag, write_table
from cohortlab.sources.tables import Sources

RECENT = dt.timedelta(hours=24)
# So many further examples without a difference are assumed for each recent item.
SMOOTHING = 100
KEYS = ["study_time", "subject_id"]


@dataclass
class ProcedureRanker:
    """``frequency``: ``idx, p`` for every dictionary item. ``differences``: ``given, idx, difference``."""

    frequency: DataFrame
    differences: DataFrame

    def rank(self, examples: DataFrame, recent: DataFrame, k: int = EVAL_K) -> DataFrame:
        """The ``k`` likeliest items of each example, with ``rank`` and ``score``; ties go to the smaller index.

        ``recent`` holds the items (``given``) that each example's patient had
        before it. An item that's neither among the ``k`` most frequent nor
        made likelier by a recent one can't be in the result, so only the
        others are scored.
        """
        top = [r["idx"] for r in self.frequency.orderBy(F.col("p").desc(), "idx").limit(k).collect()]
        counts = recent.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_given"))
        changed = recent.join(self.differences, "given").groupBy(*KEYS, "idx").agg(F.sum("difference").alias("_sum"))
        general = examples.select(*KEYS, F.explode(F.array(*[F.lit(i).cast("bigint") for i in top])).alias("idx")).withColumn("_sum", F.lit(0.0))
        summed = changed.unionByName(general).groupBy(*KEYS, "idx").agg(F.sum("_sum").alias("_sum"))
        scored = summed.join(self.frequency, "idx").join(counts, KEYS, "left").withColumn("score", F.col("p") + F.col("_sum") / F.coalesce("_given", F.lit(1)))
        best = Window.partitionBy(*KEYS).orderBy(F.col("score").desc(), "idx")
        return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(*KEYS, "rank", "idx", "score")


def train_ranker(train: DataFrame, recent: DataFrame, items: DataFrame, path: str) -> ProcedureRanker:
    """Count the targets of the ``train`` examples, alone and by their patients' recent items; store the model at ``path``."""
    examples = train.count()
    targets = train.select(*KEYS, F.explode(F.array_distinct("itemid")).alias("idx"))
    counted = targets.groupBy("idx").agg((F.count(F.lit(1)) / F.lit(max(examples, 1))).alias("p"))
    frequency = write_table(items.select("idx").join(counted, "idx", "left").fillna(0.0, ["p"]), f"{path}/frequency")
    had = recent.join(train.select(*KEYS), KEYS, "left_semi")
    given = had.groupBy("given").agg(F.count(F.lit(1)).alias("_n"))
    both = had.join(targets, KEYS).groupBy("given", "idx").agg(F.count(F.lit(1)).alias("_both"))
    share = (F.col("_both") + SMOOTHING * F.col("p")) / (F.col("_n") + SMOOTHING)
    differences = both.join(given, "given").join(frequency, "idx").select("given", "idx", (share - F.col("p")).alias("difference"))
    return ProcedureRanker(frequency, write_table(differences, f"{path}/differences"))


def procedure_recommendation_model(spark: SparkSession, source: str) -> DataFrame:
    """Train on the training split's studies, store the model, and rank twelve items for each later study."""
    src = Sources(spark, source)
    studies = all_studies(spark, source)
    links = procedure_links_all_studies(spark, source)
    split = assign_split(links, *temporal_cutoffs(studies))
    items = dense_index(src.d_items, "itemid")
    before = window_join(links.select(*KEYS), src.procedureevents.select("subject_id", "itemid", "starttime"), "subject_id", "study_time", "starttime", -RECENT, dt.timedelta(0))
    recent = map_to_index(before.select(*KEYS, "itemid"), items, "itemid").distinct().withColumnRenamed("itemid", "given")
    path = work_path(spark, "models", source_tag(spark, source), FORMAT_VERSION, "procedure_ranker")
    recent, split = write_table(recent, f"{path}/recent"), write_table(split, f"{path}/examples")
    model = train_ranker(split.filter("split = 'train'"), recent, items, path)
    later = split.filter("split IN ('validation', 'test')").select(*KEYS, "split")
    ranked = model.rank(later, recent.join(later, KEYS, "left_semi"))
    return ranked.join(later, KEYS).select(*KEYS, "split", "rank", "idx", "score")
