"""A study-to-vector store kept across runs.

The store is a folder of append-only runs, ``run-<id>/``, each a Parquet
table written by one upsert. A run counts only once Spark's commit marker is
present, so a run stopped half-way is ignored and its studies are embedded
again by the next upsert. Only successful embeddings are stored; failed
studies are retried on every run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.images import BlockMeanModel, embed_images
from cohortlab.sources.storage import is_committed, list_dirs

STORE_SCHEMA = "study_id bigint, image_embedding array<float>"


class EmbeddingStore:
    def __init__(self, spark: SparkSession, path: str, key: str = "study_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def committed_runs(self) -> list[str]:
        return [r for r in list_dirs(self.spark, self.path, "run-") if is_committed(self.spark, r)]

    def read(self, without: str | None = None) -> DataFrame:
        """One row per stored study (a study stored twice by concurrent runs is kept once), leaving out the run named ``without``."""
        runs = [r for r in self.committed_runs() if r.rsplit("/", 1)[-1] != without]
        if not runs:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        # The rows to keep are chosen by their places in the files, so that vectors are neither sorted nor aggregated.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = self.spark.read.schema(STORE_SCHEMA).parquet(*runs).select("*", place.alias("_place"))
        first = rows.groupBy(F.col(self.key).alias("_key")).agg(F.min("_place").alias("_first")).hint("shuffle_hash")
        others = (F.col(self.key) == F.col("_key")) & (F.col("_place") > F.col("_first"))
        without_id = rows.filter(F.col(self.key).isNull()).agg(F.min("_place")).scalar()
        one = F.col(self.key).isNotNull() | (F.col("_place") == without_id)
        return rows.join(first, others, "left_anti").filter(one).drop("_place")

    def upsert(self, studies: DataFrame, model_factory: Callable = BlockMeanModel, content: str = "content") -> DataFrame:
        """Embed the studies not yet stored, append the successes, return the whole store.

        ``studies`` has ``key`` and the image bytes in ``content`` (null when
        the file is missing). Running twice adds nothing the second time.
        """
        stored = self.read().select(self.key)
        todo = studies.select(self.key, content).join(stored, self.key, "left_anti")
        vectors = embed_images(todo, model_factory, key=self.key, content=content)
        fresh = vectors.filter(F.col("ok")).select(self.key, "image_embedding")
        fresh.write.mode("errorifexists").parquet(f"{self.path}/run-{uuid.uuid4().hex}")
        return self.read()
