"""Chart features of X-ray studies that are kept up to date as deliveries arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.aggregates import lookback_features, numeric_rows
from cohortlab.operators.temporal import window_join
from cohortlab.operators.versions import current_versions
from cohortlab.plans.cohort_jobs import all_studies
from cohortlab.session import work_path
from cohortlab.sources.storage import FORMAT_VERSION, source_tag
from cohortlab.sources.tables import Sources
from cohortlab.streaming.corrections import current_readings
from cohortlab.streaming.sources import BatchSink

LOOKBACK = dt.timedelta(hours=24)
ROWS = "study_id bigint, itemid bigint, n bigint, mean double, min double, max double, last_value double, delivery int"


class ChartFeatureStore:
    """Features of charted values in the 24 hours up to each study, one table of changes for each delivery.

    A delivery adds the features of the studies that it touches and leaves all
    others alone. A touched study without any reading left has one row without
    an item, which hides its earlier features.
    """

    def __init__(self, spark: SparkSession, path: str, studies: DataFrame):
        self.changes = BatchSink(spark, path)
        self.studies = studies.filter("study_time IS NOT NULL").select("study_id", "subject_id", "study_time")

    def _features(self, studies: DataFrame, readings: DataFrame) -> DataFrame:
        return lookback_features(studies, numeric_rows(current_readings(readings)), "subject_id", "study_id", "study_time", "charttime", "itemid", "valuenum", LOOKBACK)

    def touched(self, readings: DataFrame) -> DataFrame:
        """The studies with one of ``readings`` in the hours before them."""
        times = readings.select("subject_id", "charttime").distinct()
        return window_join(self.studies, times, "subject_id", "study_time", "charttime", -LOOKBACK, dt.timedelta(0)).select(*self.studies.columns).distinct()

    def take_in(self, deliveries: list[DataFrame]) -> None:
        """Bring the store up to the last of ``deliveries``, given all in their order; those that it has are skipped."""
        for number in range(len(self.changes.committed()), len(deliveries)):
            readings = deliveries[0]
            for later in deliveries[1 : number + 1]:
                readings = readings.unionByName(later)
            if number == 0:
                rows = self._features(self.studies, readings)
            else:
                studies = self.touched(deliveries[number])
                readings = readings.join(studies.select("subject_id").distinct(), "subject_id", "left_semi")
                rows = studies.select("study_id").join(self._features(studies, readings), "study_id", "left")
            self.changes.write(rows.withColumn("delivery", F.lit(number)), number)

    def read(self) -> DataFrame:
        """The current features, one row per study and item."""
        latest = current_versions(self.changes.rows(ROWS), ["study_id"], "delivery")
        return latest.filter("itemid IS NOT NULL").drop("delivery")


def refresh_chart_features(spark: SparkSession, source: str) -> DataFrame:
    """Store the features of the first delivery of chart events, then bring them up to date with the second."""
    src = Sources(spark, source)
    path = work_path(spark, "chart_features", source_tag(spark, source), FORMAT_VERSION)
    store = ChartFeatureStore(spark, path, all_studies(spark, source))
    store.take_in([src.chartevents])
    store.take_in([src.chartevents, src.chartevents_later])
    return store.read()
