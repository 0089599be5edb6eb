"""A random survival forest built on Spark ML's random forest regressor.

The trees are trained on log-rank scores (churn minus the cumulative hazard at the customer's tenure), which
turns Spark's variance split criterion into the log-rank score criterion. One more pass counts the outcomes
per leaf and tenure. A customer's survival curve is the mean of the Kaplan-Meier curves of their leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from marketloom.operators.common.blocks import RowBlocks, as_lists, as_matrix
from marketloom.operators.common.sampling import DEFAULT_SEED
from marketloom.operators.survival.features import SurvivalFeatures
from marketloom.operators.survival.timeline import Timeline, safe_divide, risk_set_sums


def _with_feature_vector(customers: DataFrame, features: SurvivalFeatures) -> DataFrame:
    return customers.withColumn(
        "features", array_to_vector(array(*features.columns().values()))
    )


@dataclass(frozen=True)
class SurvivalForest:
    """A fitted forest with the hazard (churned / at risk) for each tree, leaf and tenure."""

    features: SurvivalFeatures
    trees: RandomForestRegressionModel
    tenures: np.ndarray
    hazards: np.ndarray

    def predict(self, customers: DataFrame, months: Sequence[float]) -> DataFrame:
        """Add ``risk``, the cumulative hazard summed over all tenures, and ``survival`` at ``months``."""
        curves = np.insert(np.cumprod(1 - self.hazards, axis=2), 0, 1.0, axis=2)
        risks = self.hazards.cumsum(axis=2).sum(axis=2)
        leaf_predictions = np.dstack(
            [risks, curves[..., self.tenures.searchsorted(months, "right")]]
        )

        @arrow_udf("array<double>")
        def average_leaf_predictions(leaves: pa.Array) -> pa.Array:
            leaf_indices = as_matrix(leaves).astype(np.intp).T
            return as_lists(
                sum(tree[leaf] for tree, leaf in zip(leaf_predictions, leaf_indices))
                / len(leaf_predictions)
            )

        return (
            self.trees.transform(_with_feature_vector(customers, self.features))
            .withColumn(
                "means", average_leaf_predictions(vector_to_array(col("leaves")))
            )
            .select(
                *customers.columns,
                col("means")[0].alias("risk"),
                F.slice("means", 2, len(months)).alias("survival")
            )
        )


def fit_forest(
    customers: DataFrame,
    features: SurvivalFeatures,
    timeline: Timeline,
    trees: int = 50,
    depth: int = 5,
    smallest_leaf: int = 15,
    seed: int = DEFAULT_SEED,
) -> SurvivalForest:
    """Train the forest, then estimate hazards from the outcome counts per leaf and tenure."""
    train_df = _with_feature_vector(customers, features)
    model = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=smallest_leaf,
        featureSubsetStrategy="sqrt",
        leafCol="leaves",
        seed=seed,
    ).fit(
        train_df.withColumn(
            "label", col("churn") - timeline.cumulative_hazard().at_own_tenure()
        )
    )

    tenures = timeline.tenures
    shape = (2, trees, 2**depth, len(tenures))

    def count_outcomes(block: np.ndarray) -> np.ndarray:
        outcome, tenure, leaves = np.split(block.astype(np.intp), [1, 2], axis=1)
        flat_indices = np.ravel_multi_index(
            (outcome, np.arange(trees), leaves, tenures.searchsorted(tenure)), shape
        )
        return np.bincount(flat_indices.ravel(), minlength=np.prod(shape)).reshape(
            shape
        )

    outcome_and_leaves = ["churn", "tenure", vector_to_array(col("leaves"))]
    censored, churned = RowBlocks.of(
        model.transform(train_df), outcome_and_leaves
    ).summarise(count_outcomes)
    return SurvivalForest(
        features,
        model,
        tenures,
        safe_divide(churned, risk_set_sums(censored + churned, axis=2)),
    )
