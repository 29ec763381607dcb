"""Model training and scoring on task tables with Spark ML.

Feature tables become one sparse vector for each row over all items and are
fed to a logistic regression. Training runs only on training-split rows; scoring is a
plain column transform, so it scales with the rows scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = "features"


def item_vectors(features: DataFrame, key: str, item: str, values: Sequence[str]) -> DataFrame:
    """One sparse vector ``_raw`` per key: the sums of rows and items first, then ``values`` of every item."""
    numbered = features.select(item).distinct().withColumn("_at", F.row_number().over(Window.orderBy(item)) - 1)
    size, width = 2 + len(values) * numbered.count(), len(values)

    @F.udf(VectorUDT())
    def vector(rows: list) -> SparseVector:
        found = {2 + width * r[0] + i: float(v) for r in rows for i, v in enumerate(r[1])}
        return Vectors.sparse(size, found | {0: float(sum(r[1][0] for r in rows)), 1: float(len(rows))})

    cells = F.struct("_at", F.array(*[F.col(v).cast("double") for v in values]).alias("_values"))
    return features.join(numbered, item).groupBy(key).agg(F.array_sort(F.collect_list(cells)).alias("_cells")).select(key, vector("_cells").alias("_raw"))


def train_logistic(train: DataFrame, label: str, reg_param: float = 1.0) -> PipelineModel:
    """Scaled logistic regression on the sparse vectors ``_raw``."""
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="_raw", outputCol=FEATURES, withMean=False, withStd=True),
            LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=100, regParam=reg_param, standardization=False),
        ]
    )
    return pipeline.fit(train.withColumn(label, F.col(label).cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``: the predicted probability of the positive class."""
    return model.transform(rows).withColumn("score", vector_to_array("probability").getItem(1)).drop("_raw", FEATURES, "rawPrediction", "probability", "prediction")


def train_logistic_on_vectors(train: DataFrame, col: str, label: str) -> PipelineModel:
    """Logistic regression on an array column used directly as the feature vector."""
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="_raw", outputCol=FEATURES, withMean=True, withStd=True),
            LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=100, regParam=0.1, standardization=False),
        ]
    )
    return pipeline.fit(train.withColumn("_raw", array_to_vector(col)).withColumn(label, F.col(label).cast("double")))


def score_vectors(model: PipelineModel, rows: DataFrame, col: str) -> DataFrame:
    out = model.transform(rows.withColumn("_raw", array_to_vector(col)))
    return out.withColumn("score", vector_to_array("probability").getItem(1)).drop("_raw", FEATURES, "rawPrediction", "probability", "prediction")
