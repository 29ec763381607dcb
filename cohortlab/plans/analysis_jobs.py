"""Cohort analyses built on the stored cohort tables.

* ``chart_item_coverage``: how many cohort stays chart each numeric item, to
  choose feature items that most stays actually have;
* ``ventilation_prevalence_by_careunit``: the ventilation label rate per
  first care unit of the cohort stay, to see how the task differs by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.cohort_jobs import COHORT_CTES
from cohortlab.plans.database import DatabaseBuilder

CHART_ITEM_COVERAGE_SQL = COHORT_CTES + """,
c_chart AS (
  SELECT * FROM chartevents
  WHERE subject_id IN (SELECT subject_id FROM c_icustays) AND stay_id IN (SELECT stay_id FROM c_icustays)
    AND hadm_id IN (SELECT hadm_id FROM c_icustays)
    AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND value = CAST(valuenum AS VARCHAR)
)
SELECT itemid, count(*) AS rows, count(DISTINCT stay_id) AS stays,
       count(DISTINCT stay_id) / (SELECT CAST(count(DISTINCT stay_id) AS DOUBLE) FROM c_icustays) AS stay_share
FROM c_chart GROUP BY itemid
"""


def chart_item_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per numeric chart item of the cohort: rows, cohort stays charting it and their share."""
    b = DatabaseBuilder(spark, source)
    stays = b.table("icustays").select("stay_id").distinct().count()
    per_item = b.table("chartevents").groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("stay_id").alias("stays"))
    return per_item.withColumn("stay_share", F.try_divide(F.col("stays").cast("double"), F.lit(float(stays))))


def ventilation_prevalence_by_careunit(spark: SparkSession, source: str) -> DataFrame:
    """Ventilation-within-24-hours label rate per first care unit of the cohort stay."""
    b = DatabaseBuilder(spark, source)
    unit = (
        b.table("patients").select("subject_id", "stay_id")
        .join(b.table("icustays").select("stay_id", "first_careunit"), "stay_id")
        .groupBy("subject_id")
        .agg(F.min("first_careunit").alias("first_careunit"))
    )
    labels = b.task("ventilation_24h").join(unit, "subject_id", "left")
    return labels.groupBy(F.coalesce("first_careunit", F.lit("None")).alias("first_careunit")).agg(
        F.count(F.lit(1)).alias("studies"),
        F.sum("ventilation_24h").cast("bigint").alias("positives"),
        (F.lit(100.0) * F.sum("ventilation_24h") / F.count(F.lit(1))).alias("percent"),
    )
