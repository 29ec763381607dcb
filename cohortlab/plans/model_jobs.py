"""Jobs that learn from the tables: the id graph, a ventilation risk model and an image classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.graph import connected_components, id_edges
from cohortlab.operators.images import BlockMeanModel, embed_images
from cohortlab.operators.learning import item_vectors, score, score_vectors, train_logistic, train_logistic_on_vectors
from cohortlab.operators.quality import union_all
from cohortlab.plans.cohort_jobs import all_studies
from cohortlab.plans.image_jobs import study_images
from cohortlab.plans.report_jobs import chart_features_before_study
from cohortlab.plans.splits import assign_split, temporal_cutoffs
from cohortlab.plans.task_jobs import ventilation_labels_all_studies
from cohortlab.session import cut_lineage, work_path
from cohortlab.sources.storage import FORMAT_VERSION, source_tag
from cohortlab.sources.tables import Sources

def deterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Fix which partition holds each row and the row order inside it.

    Model fitting sums over partitions in order; rows arriving in shuffle-fetch
    order would make those sums, and so the scores, vary between runs.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key)


ID_TYPES = {"subject_id": "subject", "hadm_id": "admission", "stay_id": "stay"}


def key_graph_components(spark: SparkSession, source: str) -> DataFrame:
    """Connected components of patient, admission, stay and study ids across the source tables.

    A component holding more than one subject marks ids shared between patients.
    """
    src = Sources(spark, source)
    edge_sets = [id_edges(src[t], ID_TYPES) for t in ("icu_stay_detail", "icustays", "admissions", "procedureevents", "chartevents")]
    edge_sets.append(id_edges(src.cxr_metadata, {"subject_id": "subject", "study_id": "study"}))
    edge_sets.append(id_edges(src.cxr_chexpert, {"subject_id": "subject", "Study_ID": "study"}))
    labels = connected_components(union_all(edge_sets))
    subjects = labels.groupBy("component").agg(F.count_if(F.col("node_type") == "subject").alias("subjects"))
    return labels.join(subjects, "component").select("node_type", "node_id", "component", "subjects")


def ventilation_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict ventilation within 24 hours from the charted values in the 24 hours before each study.

    Trains a logistic regression on training-split studies only (cut-offs over
    all studies), stores it, and scores validation and test studies.
    Features: per study, the chart row count and distinct items, and all
    values of every charted item.
    """
    examples = ventilation_labels_all_studies(spark, source)
    val, test = temporal_cutoffs(all_studies(spark, source))
    split = assign_split(examples, val, test)
    feats = chart_features_before_study(spark, source)
    vectors = item_vectors(feats, "study_id", "itemid", ["n", "mean", "min", "max", "last_value"])
    # Stored once (checkpoint in the shared folder): fitting and scoring read it several times.
    rows = cut_lineage(deterministic_order(split.join(vectors, "study_id", "left"), "study_id"))
    empty = F.udf(lambda v, size: v or Vectors.sparse(size, {}), VectorUDT())
    charted = rows.filter("_raw IS NOT NULL").select("_raw").first()
    rows = rows.withColumn("_raw", empty("_raw", F.lit(charted._raw.size if charted else 2)))
    model = train_logistic(rows.filter(F.col("split") == "train"), "ventilation_24h")
    model.write().overwrite().save(work_path(spark, "models", source_tag(spark, source), FORMAT_VERSION, "ventilation_risk"))
    held_out = rows.filter(F.col("split").isin("validation", "test"))
    return score(model, held_out).select("study_id", "split", "score")


def pneumonia_image_classifier(spark: SparkSession, source: str, model_factory: Callable = BlockMeanModel) -> DataFrame:
    """Predict the recoded pneumonia finding of a study from its image vector.

    Each labelled study's first image is embedded with ``model_factory``; a
    study read several times is positive when any read is positive or
    uncertain. A logistic regression is trained on training-split studies and
    stored; validation and test studies are scored.
    """
    src = Sources(spark, source)
    studies = all_studies(spark, source).filter(F.col("study_time").isNotNull())
    findings = src.cxr_chexpert.select(
        F.col("Study_ID").alias("study_id"),
        F.when(F.col("Pneumonia").isin(1.0, -1.0), F.lit(1.0)).otherwise(F.lit(0.0)).alias("_p"),
    )
    labels = findings.groupBy("study_id").agg(F.max("_p").alias("pneumonia"))
    vectors = embed_images(study_images(studies, src.cxr_images), model_factory).filter(F.col("ok")).select("study_id", "image_embedding")
    val, test = temporal_cutoffs(studies)
    rows = cut_lineage(deterministic_order(assign_split(studies.join(labels, "study_id").join(vectors, "study_id"), val, test), "study_id"))
    model = train_logistic_on_vectors(rows.filter(F.col("split") == "train"), "image_embedding", "pneumonia")
    model.write().overwrite().save(work_path(spark, "models", source_tag(spark, source), FORMAT_VERSION, "pneumonia_image"))
    held_out = rows.filter(F.col("split").isin("validation", "test"))
    return score_vectors(model, held_out, "image_embedding").select("study_id", "split", "pneumonia", "score")
