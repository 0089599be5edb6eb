"""Gain-based feature importance for gradient-boosted trees."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketloom.runtime import new_scratch_path


def gain_importances(
    model: GBTClassificationModel | GBTRegressionModel, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's share of the total split gain, or all zeros if the model has no splits.

    Spark's ``featureImportances`` weights all trees equally, although the first tree has weight 1 and the rest
    are scaled by the learning rate. That overstates the noise fitted by later trees, so here each split is
    weighted by its tree's weight. The model is saved first because PySpark does not expose the splits directly.
    """
    spark = SparkSession.active()
    model.save(model_path := new_scratch_path(spark, "trees"))
    splits = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .filter(col("leftChild") >= 0)
    )
    weighted_gain = (
        col("gain") * col("rawCount") * lit(model.treeWeights)[col("treeID")]
    )
    gains = dict(
        splits.groupBy("split.featureIndex").agg(F.sum(weighted_gain)).collect()
    )
    return {
        name: gains.get(index, 0.0) / (sum(gains.values()) or 1.0)
        for index, name in enumerate(features)
    }
