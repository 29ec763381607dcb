"""A cohort build over one source export, with every intermediate shared.

``CohortPlan`` wires the cohort operators to the source tables once. Each
property is a lazy DataFrame; jobs pick the pieces they need, and Catalyst
sees the whole plan of each job. ``DatabaseBuilder`` replaces the pieces by
their stored tables when a whole database is built.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans import cohort_db as cdb
from cohortlab.plans.cohort_db import CohortConfig
from cohortlab.plans.tasks import procedure_link_task, pneumonia_task, ventilation_task
from cohortlab.sources.tables import Sources


class CohortPlan:
    def __init__(self, spark: SparkSession, source: str, config: CohortConfig = CohortConfig(), sources: Sources | None = None):
        self.spark = spark
        self.source = source
        self.config = config
        self.src = sources or Sources(spark, source)

    # -- cohort and scoping ids -------------------------------------------------
    @cached_property
    def patients(self) -> DataFrame:
        return cdb.select_cohort(self.src.icu_stay_detail, self.src.cxr_metadata, self.config)

    @cached_property
    def icustays(self) -> DataFrame:
        return cdb.cohort_icustays(self.src.icustays, self.src.icu_stay_detail, self.patients)

    @cached_property
    def ids(self) -> dict[str, DataFrame]:
        return cdb.cohort_ids(self.icustays)

    # -- the other built tables ---------------------------------------------------
    @cached_property
    def admissions(self) -> DataFrame:
        return cdb.cohort_admissions(self.src.admissions, self.ids, self.config)

    @cached_property
    def procedureevents(self) -> DataFrame:
        return cdb.cohort_procedureevents(self.src.procedureevents, self.ids, self.config)

    @cached_property
    def chartevents(self) -> DataFrame:
        return cdb.cohort_chartevents(self.src.chartevents, self.ids, self.config)

    @cached_property
    def d_items(self) -> DataFrame:
        return cdb.cohort_item_dictionary(self.src.d_items, self.config)

    @cached_property
    def metadata(self) -> DataFrame:
        return cdb.cohort_xray_studies(self.src.cxr_metadata, self.ids, self.config)

    @cached_property
    def chexpert(self) -> DataFrame:
        return cdb.cohort_chexpert(self.src.cxr_chexpert, self.ids, self.metadata, self.config)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- tasks ------------------------------------------------------------------
    def ventilation_labels(self) -> DataFrame:
        return ventilation_task(self.metadata, self.procedureevents, self.d_items)

    def pneumonia_labels(self) -> DataFrame:
        return pneumonia_task(self.metadata, self.chexpert)

    def procedure_link_labels(self, distinct: bool = False) -> DataFrame:
        return procedure_link_task(self.metadata, self.procedureevents, self.d_items, distinct=distinct)
