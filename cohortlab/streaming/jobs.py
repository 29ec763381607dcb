"""Streaming jobs: numeric filter, de-duplication, hourly vitals, procedure upsert
and image embedding as files arrive.

Every job runs its streaming query with ``trigger(availableNow=True)`` (all
files present now, then stop) and a checkpoint location under the shared work
folder, so running it again resumes after the last processed file: nothing
is lost and nothing is written twice. Each returns the resulting table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlab.operators.aggregates import numeric_rows, summary_aggs
from cohortlab.operators.cleaning import filter_numeric_events
from cohortlab.operators.cohort import earliest_per_key
from cohortlab.operators.images import BlockMeanModel, embed_images
from cohortlab.operators.quality import late_rows, on_time_rows
from cohortlab.plans.image_jobs import default_store, study_images
from cohortlab.session import work_path
from cohortlab.sources.embedding_store import EmbeddingStore
from cohortlab.sources.storage import FORMAT_VERSION, source_tag
from cohortlab.sources.tables import Sources
from cohortlab.streaming.sources import BatchSink, table_stream

LATE_AFTER = dt.timedelta(hours=24)

# What the streams hold once every file has arrived, as DuckDB statements over the raw tables.
CHART_DEDUP_SQL = "SELECT DISTINCT * FROM chartevents"

ON_TIME_HOURLY_VITALS_SQL = """
SELECT stay_id, itemid, date_trunc('hour', charttime) AS window_start, count(*) AS n,
       avg(valuenum) AS mean, min(valuenum) AS min, max(valuenum) AS max
FROM chartevents
WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND stay_id IS NOT NULL
  AND storetime IS NOT NULL AND storetime <= charttime + INTERVAL 24 HOUR
GROUP BY ALL
"""

LATEST_PROCEDURE_PER_ORDER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY storetime DESC) AS rn FROM procedureevents
) WHERE rn = 1
"""

# Wide state (de-duplication keys, open windows) is kept in RocksDB, off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_root(spark: SparkSession, source: str, name: str) -> str:
    return work_path(spark, "streams", source_tag(spark, source, contents=False), FORMAT_VERSION, name)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_end(writer: DataStreamWriter) -> None:
    """Run a stream over all files present now, then stop."""
    _run(writer.trigger(availableNow=True).start())


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def append_to_table(df: DataFrame, root: str) -> None:
    """Append a stream to a Parquet table (exactly once through the file sink log)."""
    q = df.writeStream.format("parquet").option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    _run(q)


def stream_numeric_chart_events(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Chart rows whose text value is exactly their number, appended as they arrive."""
    root = root or stream_root(spark, source, "numeric_chartevents")
    append_to_table(filter_numeric_events(table_stream(spark, source, "chartevents")), root)
    return spark.read.parquet(f"{root}/table")


def stream_chart_dedup(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Each distinct chart row once, whenever its copies arrive.

    The set of rows seen is the streaming state (RocksDB, checkpointed); a
    copy arriving in any later batch finds its row there and is dropped.
    """
    _use_rocksdb(spark)
    root = root or stream_root(spark, source, "chartevents_dedup")
    append_to_table(table_stream(spark, source, "chartevents").dropDuplicates(), root)
    return spark.read.parquet(f"{root}/table")


HOURLY_SCHEMA = "stay_id bigint, itemid bigint, window_start timestamp_ntz, n bigint, mean double, min double, max double"


def stream_hourly_vitals(spark: SparkSession, source: str, root: str | None = None, watermark: str | None = None) -> DataFrame:
    """Hourly per-stay summaries of on-time numeric chart rows; late rows go to their own table.

    Window state is checkpointed. Each micro-batch's updated windows are
    written as one batch of the result; the table is the latest version of
    each window. Without ``watermark`` every window stays open, which makes
    the result exact for any arrival order; with a watermark (for example
    ``"25 hours"`` when files arrive in storage-time order) old windows are
    closed and their state dropped.
    """
    _use_rocksdb(spark)
    root = root or stream_root(spark, source, "hourly_vitals")
    charts = table_stream(spark, source, "chartevents")

    append_to_table(late_rows(charts, "charttime", "storetime", LATE_AFTER), f"{root}/late")

    on_time = numeric_rows(on_time_rows(charts, "charttime", "storetime", LATE_AFTER)).filter(F.col("stay_id").isNotNull())
    if watermark:
        on_time = on_time.withWatermark("charttime", watermark)
    windows = on_time.groupBy("stay_id", "itemid", F.window("charttime", "1 hour").alias("w")).agg(*summary_aggs("valuenum"))
    updates = windows.select("stay_id", "itemid", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n", "mean", "min", "max")
    sink = BatchSink(spark, f"{root}/updates")
    q = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: sink.write(df, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return latest_version(sink.read(HOURLY_SCHEMA), ["stay_id", "itemid", "window_start"], [F.col("batch").desc()])


def latest_version(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key, the first in ``order``; the ``batch`` column is dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "batch")


def stream_procedure_upsert(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Procedure rows merged by ``orderid``: the row with the latest ``storetime`` wins.

    Each micro-batch is reduced to its latest row per order and written as
    one batch of changes (a replayed batch overwrites itself); the table is
    the latest change per order across batches.
    """
    root = root or stream_root(spark, source, "procedure_upsert")
    procedures = table_stream(spark, source, "procedureevents")
    schema = procedures.schema
    sink = BatchSink(spark, f"{root}/changes")

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink.write(latest_version(batch.withColumn("batch", F.lit(0)), ["orderid"], [F.col("storetime").desc_nulls_last()]), batch_id)

    q = procedures.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    _run(q)
    changes = sink.read(schema)
    return latest_version(changes, ["orderid"], [F.col("storetime").desc_nulls_last(), F.col("batch").desc()]).select(*schema.fieldNames())


def stream_image_embedding(spark: SparkSession, source: str, model_factory: Callable = BlockMeanModel, store: EmbeddingStore | None = None) -> DataFrame:
    """Embed newly arriving image files of studies not yet in the store; append the successes.

    Arriving files are matched to the chosen (first) image of their study in
    ``cxr_metadata``; each micro-batch embeds the matching studies that the
    store lacks and appends their vectors as one store run. A store keeps its
    own record of the files it has met, so a store of another model starts
    with the first file. Files whose study was unknown when they came are
    looked for again at the end of every run.
    """
    store = store or default_store(spark, source, model_factory)
    md = Sources(spark, source).cxr_metadata
    chosen = earliest_per_key(md.select("study_id", "subject_id", "dicom_id", "StudyDate", "StudyTime"), "study_id", ["StudyDate", "StudyTime"], "dicom_id")

    def embed_batch(files: DataFrame, batch_id: int) -> None:
        matched = study_images(chosen, files).filter(F.col("content").isNotNull())
        run = f"run-stream-{batch_id:012d}"
        stored = store.read(without=run).select("study_id")  # a repeated batch makes its own vectors again
        todo = matched.join(stored, "study_id", "left_anti")
        vectors = embed_images(todo, model_factory).filter(F.col("ok")).select("study_id", "image_embedding")
        vectors.write.mode("overwrite").parquet(f"{store.path}/{run}")

    images = table_stream(spark, source, "cxr_images")
    run_to_end(images.writeStream.foreachBatch(embed_batch).option("checkpointLocation", f"{store.path}/stream-checkpoint"))
    waiting = chosen.join(store.read().select("study_id"), "study_id", "left_anti")
    return store.upsert(study_images(waiting, Sources(spark, source).cxr_images), model_factory)
