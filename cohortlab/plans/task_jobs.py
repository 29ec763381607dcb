"""Task-label jobs: ventilation, pneumonia progression and procedure links.

Each job takes ``(spark, source)`` and returns a lazy DataFrame. The cohort
variants run on the cohort database; the ``*_all_studies`` variants label
every X-ray study of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import aggregates
from cohortlab.operators.cleaning import lookup_codes, recode_labels
from cohortlab.operators.ordering import dense_index
from cohortlab.plans.cohort_jobs import ALL_STUDIES_CTE, COHORT_CTES, all_studies
from cohortlab.plans.database import DatabaseBuilder
from cohortlab.plans.tasks import (
    VENTILATION_LABELS,
    procedure_link_task,
    procedure_pairs,
    pneumonia_task,
    ventilation_task,
)
from cohortlab.sources.tables import Sources

_INDEX_SQL = "(SELECT itemid, row_number() OVER (ORDER BY itemid) - 1 AS idx FROM (SELECT DISTINCT itemid FROM d_items WHERE itemid IS NOT NULL))"

VENTILATION_ITEM_CODES_SQL = "SELECT itemid, label FROM d_items WHERE label IN ('Invasive Ventilation', 'Mechanical Ventilation')"

DENSE_ITEM_INDEX_SQL = "SELECT * FROM " + _INDEX_SQL

RECODE_PNEUMONIA_LABELS_SQL = """
SELECT subject_id, Study_ID AS study_id,
       CASE WHEN Pneumonia = -1 THEN 1.0 WHEN Pneumonia IS NULL OR isnan(Pneumonia) THEN 0.0 ELSE Pneumonia END AS pneumonia
FROM cxr_chexpert
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def ventilation_labels(spark: SparkSession, source: str) -> DataFrame:
    """Each cohort study: does invasive or mechanical ventilation start within 24 hours? (stored)"""
    return DatabaseBuilder(spark, source).task("ventilation_24h")


def pneumonia_progression_labels(spark: SparkSession, source: str) -> DataFrame:
    """Each labelled cohort study: is a later study within seven days positive for pneumonia? (stored)"""
    return DatabaseBuilder(spark, source).task("pneumonia_next_7d")


def procedure_link_labels(spark: SparkSession, source: str) -> DataFrame:
    """Each cohort study time and subject: dictionary indices of procedures in the next 24 hours (stored)."""
    return DatabaseBuilder(spark, source).task("procedure_link")


def procedure_link_labels_distinct(spark: SparkSession, source: str) -> DataFrame:
    """The procedure link task with each index listed once per study time and subject."""
    b = DatabaseBuilder(spark, source)
    return procedure_link_task(b.table("metadata"), b.table("procedureevents"), b.table("d_items"), distinct=True)


def ventilation_labels_all_studies(spark: SparkSession, source: str) -> DataFrame:
    """Ventilation-within-24-hours label for every X-ray study of the source."""
    src = Sources(spark, source)
    return ventilation_task(all_studies(spark, source), src.procedureevents, src.d_items, keep=["study_id"])


def pneumonia_labels_all_studies(spark: SparkSession, source: str) -> DataFrame:
    """Pneumonia-within-seven-days label for every labelled X-ray study of the source."""
    src = Sources(spark, source)
    chexpert = src.cxr_chexpert.withColumnRenamed("Study_ID", "study_id")
    return pneumonia_task(all_studies(spark, source), chexpert, keep=["study_id"])


def procedure_links_all_studies(spark: SparkSession, source: str) -> DataFrame:
    """Procedure-within-24-hours target lists for every X-ray study of the source."""
    src = Sources(spark, source)
    return procedure_link_task(all_studies(spark, source), src.procedureevents, src.d_items)


def forward_procedure_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Every pair of a study and a same-patient procedure starting within the next 24 hours."""
    src = Sources(spark, source)
    pairs = procedure_pairs(all_studies(spark, source), src.procedureevents)
    return pairs.select("study_id", "subject_id", "study_time", "orderid", "itemid", "starttime")


def ventilation_item_codes(spark: SparkSession, source: str) -> DataFrame:
    """Dictionary items whose label is exactly a ventilation label."""
    return lookup_codes(Sources(spark, source).d_items, VENTILATION_LABELS)


def dense_item_index(spark: SparkSession, source: str) -> DataFrame:
    """Dictionary item ids numbered from 0 in ascending order: the link task's target space."""
    return dense_index(Sources(spark, source).d_items, "itemid", "idx")


def recode_pneumonia_labels(spark: SparkSession, source: str) -> DataFrame:
    """Each label row's pneumonia finding with uncertain as positive and unmentioned as negative."""
    chexpert = Sources(spark, source).cxr_chexpert
    out = recode_labels(chexpert.select("subject_id", F.col("Study_ID").alias("study_id"), "Pneumonia"), "Pneumonia", out="pneumonia")
    return out.select("subject_id", "study_id", "pneumonia")


def label_prevalence(spark: SparkSession, source: str) -> DataFrame:
    """Rows, positives and positive percentage of each binary task table."""
    builder = DatabaseBuilder(spark, source)
    return aggregates.label_prevalence(builder.task("ventilation_24h"), "ventilation_24h").unionByName(
        aggregates.label_prevalence(builder.task("pneumonia_next_7d"), "pneumonia_next_7d")
    )
