"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` stores
every stage's result in the shared work folder and reads it again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import common, exact_dedup, mixing, near_dedup, packing, quality, tokens


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the corpus labels, doesn't reject."""
    plain, names = common.anonymous(docs)
    model = quality.fitted(docs, common.labels(spark, sf_dir))
    kept = plain.filter(model.score(F.col(names[docs.columns.index("text")])) >= quality.PASS_SCORE)
    return kept.select(common.original_row(docs, names)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.mark_copies(docs).filter("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_dedup.without_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the target weights of their sources mix them: some repeated, some in part, some not at all."""
    return mixing.mixed_rows(mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_sequences(docs, tokens.tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = common.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
