"""Charted readings kept current while corrections stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.versions import current_versions
from cohortlab.streaming.jobs import run_to_end, stream_root
from cohortlab.streaming.sources import BatchSink, table_stream

# What tells readings apart, and what orders the versions of one.
READING_KEYS = ("subject_id", "stay_id", "itemid", "charttime")
READING_VERSION = "storetime"

DELIVERIES = ("chartevents", "chartevents_later")
COMPACT_EVERY = 20


def current_readings(charts: DataFrame) -> DataFrame:
    """Each reading's rows with the latest storage time; a null one is earlier than any other."""
    return current_versions(charts, READING_KEYS, READING_VERSION)


def stream_chart_corrections(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    deliveries: tuple[str, ...] = DELIVERIES,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Merge all deliveries of charted readings, in any order of arrival, and return the current ones.

    Each micro-batch adds its own current rows to the table, and a replayed
    batch replaces them. Reading merges the versions; after ``compact_every``
    batches the table is summed up, so a reader never meets more than that. A
    correction counts however late it comes, since nothing is closed by time.
    """
    root = root or stream_root(spark, source, "chart_corrections")
    streams = [table_stream(spark, source, name, max_files_per_trigger) for name in deliveries]
    charts = streams[0]
    for other in streams[1:]:
        charts = charts.unionByName(other)
    table = BatchSink(spark, f"{root}/readings")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(current_readings(batch), batch_id)
        if batch_id % compact_every == compact_every - 1:
            table.compact(charts.schema, current_readings)

    run_to_end(charts.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint"))
    return current_readings(table.rows(charts.schema))
