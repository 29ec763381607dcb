"""Image jobs: decode, resize, pool, embed cohort studies and keep an embedding store.

Each job takes ``(spark, source)``. Images are read from the source's
``cxr_images`` table, which has the ``binaryFile`` layout (``path``,
``modificationTime``, ``length``, ``content``); ``scan_images`` reads the same
layout straight from an image folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.paths import image_path
from cohortlab.operators.image_files import decoded_files, lay_out, require_reader
from cohortlab.operators.images import (
    BlockFeatureMapModel,
    BlockMeanModel,
    decode_grayscale,
    embed_images,
    model_id,
    resize_center_crop,
)
from cohortlab.plans.cohort_plan import CohortPlan
from cohortlab.session import work_path
from cohortlab.sources.embedding_store import EmbeddingStore
from cohortlab.sources.storage import FORMAT_VERSION, source_tag, write_table
from cohortlab.sources.tables import Sources


def scan_images(spark: SparkSession, root: str, glob: str = "*.jpg") -> DataFrame:
    """Image files below ``root`` as ``path, modificationTime, length, content``.

    Paths are made relative to ``root`` so they match the paths built by
    ``image_path``. Files are read lazily, only for rows that survive joins.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    # Loaded paths are qualified URIs ("file:/...", "s3a://bucket/..."); keep what follows the root.
    bare_root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "", root.rstrip("/"))
    relative = F.regexp_replace(F.col("path"), "^.*?" + re.escape(bare_root) + "/", "")
    return files.withColumn("path", relative)


def study_images(studies: DataFrame, images: DataFrame) -> DataFrame:
    """Each study's chosen image bytes (null when the file is missing), matched by path."""
    with_path = studies.select("study_id", "subject_id", "dicom_id").withColumn("path", image_path("subject_id", "study_id", "dicom_id"))
    files = images.select(F.col("path").alias("_path"), "content")
    # The studies are hashed, so that image bytes aren't sorted.
    return with_path.hint("shuffle_hash").join(files, with_path["path"] == files["_path"], "left").select("study_id", "path", "content")


def decode_normalize_images(spark: SparkSession, source: str) -> DataFrame:
    """Every stored X-ray file as one grey channel scaled to -1024..1024; failures marked."""
    return decode_grayscale(Sources(spark, source).cxr_images)


def resize_center_crop_images(spark: SparkSession, source: str) -> DataFrame:
    """Every decoded image scaled so its shorter side is 224 and cropped to the central square."""
    return resize_center_crop(Sources(spark, source).cxr_images)


def pool_feature_maps(spark: SparkSession, source: str, model_factory: Callable = BlockFeatureMapModel) -> DataFrame:
    """A model's 1,024 x 7 x 7 feature maps per image, averaged over space to 1,024 values.

    Pooling is fused with inference inside each Arrow batch, so only the
    pooled vector leaves Python; ``pool_features`` does the same JVM-side for
    maps already stored as arrays.
    """
    vectors = embed_images(Sources(spark, source).cxr_images, model_factory, key="path")
    return vectors.select("path", "ok", "image_embedding")


def image_embedding_build(spark: SparkSession, source: str, model_factory: Callable = BlockMeanModel) -> DataFrame:
    """Embed the chosen image of every cohort study; a failed fetch or decode gives zeros."""
    plan = CohortPlan(spark, source)
    return embed_images(study_images(plan.metadata, plan.src.cxr_images), model_factory)


def default_store(spark: SparkSession, source: str, model_factory: Callable = BlockMeanModel) -> EmbeddingStore:
    """The store of a source's study vectors by one model."""
    return EmbeddingStore(spark, work_path(spark, "embeddings", source_tag(spark, source, contents=False), f"{model_id(model_factory)}-{FORMAT_VERSION}"))


def embedding_store_upsert(spark: SparkSession, source: str, store: EmbeddingStore | None = None, model_factory: Callable = BlockMeanModel) -> DataFrame:
    """Embed cohort studies missing from the store, store the successes, return those of the cohort."""
    plan = CohortPlan(spark, source)
    store = store or default_store(spark, source, model_factory)
    vectors = store.upsert(study_images(plan.metadata, plan.src.cxr_images), model_factory)
    return vectors.join(plan.metadata.select("study_id").distinct(), "study_id", "left_semi")


def fetch_chosen_images(studies: DataFrame, images: DataFrame, folder: str) -> DataFrame:
    """Each study's chosen image file, and whether it is usable: ``study_id, path, status, height, width, mean_grey``.

    ``status`` is ``missing`` without a file of exactly that path, ``broken``
    when the file doesn't decode, else ``ok``. The chosen files alone are
    copied to ``folder`` and decoded there.
    """
    spark = studies.sparkSession
    chosen = studies.select("study_id", image_path("subject_id", "study_id", "dicom_id").alias("path"))
    present = images.select("path", "content").join(chosen, "path").select("study_id", "content")
    found = images.select("path").distinct().withColumn("_found", F.lit(True))
    decoded = decoded_files(spark, folder) if lay_out(present, "study_id", "content", folder) else None
    if decoded is None:
        decoded = spark.createDataFrame([], "name string, height int, width int, mean_grey double")
    rows = chosen.join(found, "path", "left").join(decoded.withColumn("study_id", F.col("name").cast("bigint")), "study_id", "left")
    status = F.when(F.col("_found").isNull(), "missing").when(F.col("height").isNull(), "broken").otherwise("ok")
    return rows.select("study_id", "path", status.alias("status"), "height", "width", "mean_grey")


def fetch_cohort_jpegs(spark: SparkSession, source: str) -> DataFrame:
    """Fetch and decode the chosen JPEG file of every cohort study (stored)."""
    require_reader(spark, "jpeg")
    plan = CohortPlan(spark, source)
    folder = work_path(spark, "image_files", uuid.uuid4().hex)
    return write_table(fetch_chosen_images(plan.metadata, plan.src.cxr_jpegs, f"{folder}/files"), f"{folder}/report")
