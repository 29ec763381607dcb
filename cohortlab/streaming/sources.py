"""Streaming reads of source tables and exactly-once batch sinks.

A table arrives as Parquet files, either in its own folder
(``{source}/{name}.parquet/``) or as files named ``{name}.parquet`` in the
source folder; both are read with the file stream source, whose checkpoint
records which files were processed.

``BatchSink`` is the sink of ``foreachBatch`` jobs: each micro-batch is written
to its own ``batch=<id>`` folder with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it. Readers take only
committed batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.storage import is_committed, is_folder, list_dirs
from cohortlab.sources.tables import table_path


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` as a stream, with the schema of the files already there."""
    path = table_path(source, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


class BatchSink:
    """An append-only folder of per-batch tables, idempotent under replay.

    ``compact`` sums up all batches so far in one table, which readers take in
    their place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _committed(self, prefix: str) -> list[str]:
        found = [d for d in list_dirs(self.spark, self.path, prefix) if is_committed(self.spark, d)]
        return sorted(found, key=lambda d: int(d.rsplit("=", 1)[1]))

    def committed(self) -> list[str]:
        """The folders to read: the latest summary, if any, and the batches after it."""
        batches, summaries = self._committed("batch="), self._committed("upto=")
        if not summaries:
            return batches
        last = int(summaries[-1].rsplit("=", 1)[1])
        return [summaries[-1], *[b for b in batches if int(b.rsplit("=", 1)[1]) > last]]

    def compact(self, schema, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Write what ``reduce`` leaves of all batches as the summary up to the last of them.

        The sum of a later summary and the batches after it must reduce to the
        same rows. Batches stay where they are for readers that still use them.
        """
        batches = self._committed("batch=")
        if batches:
            last = int(batches[-1].rsplit("=", 1)[1])
            if not is_committed(self.spark, f"{self.path}/upto={last}"):
                reduce(self.rows(schema)).write.mode("overwrite").parquet(f"{self.path}/upto={last}")

    def rows(self, schema) -> DataFrame:
        """The rows of the latest summary and all later batches, without batch numbers."""
        folders = self.committed()
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, schema) -> DataFrame:
        """All committed batches in one scan, with their ``batch`` number as a column."""
        dirs = self.committed()
        if not dirs:
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(*dirs)
        return df.withColumn("batch", F.col("batch").cast("bigint")) if "batch" in df.columns else df
