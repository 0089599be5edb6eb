"""Feature preprocessing for survival models. IDs, tenure and churn are never used as features."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit

from marketloom.operators.churn.subscribers import FEATURES, TEXT_FEATURES
from marketloom.operators.common.encoding import ScalingStats, CategoryEncoding
from marketloom.runtime import run_concurrently

NUMERIC_FEATURES = tuple(
    name for name in FEATURES if name not in (*TEXT_FEATURES, "tenure")
)


def _find_non_binary_features(customers: DataFrame) -> list[str]:
    """Return the numeric features that have a value strictly between their minimum and maximum."""
    ranges = customers.agg(
        *(array(F.min(name), F.max(name)) for name in NUMERIC_FEATURES)
    ).first()
    non_binary_checks = (
        bool_or((col(name) > lit(low)) & (col(name) < lit(high)))
        for name, (low, high) in zip(NUMERIC_FEATURES, ranges)
    )
    return [
        name
        for name, is_non_binary in zip(
            NUMERIC_FEATURES, customers.agg(*non_binary_checks).first()
        )
        if is_non_binary
    ]


@dataclass(frozen=True)
class SurvivalFeatures:
    """Standardised numeric features and one-hot encoded categorical features, with the first level dropped."""

    scaling: ScalingStats
    scaled: list[str]
    codes: CategoryEncoding

    @classmethod
    def fit(cls, customers: DataFrame) -> Self:
        """Fit the scaling statistics and category levels. Binary numeric features are left unscaled."""
        return cls(
            *run_concurrently(
                customers.sparkSession,
                [
                    lambda: ScalingStats.fit(customers, NUMERIC_FEATURES),
                    lambda: _find_non_binary_features(customers),
                    lambda: CategoryEncoding.fit(customers, TEXT_FEATURES),
                ],
            )
        )

    @classmethod
    def from_document(cls, document: dict) -> Self:
        return cls(
            ScalingStats(**document["scaling"]),
            document["scaled"],
            CategoryEncoding(**document["codes"]),
        )

    def columns(self) -> dict[str, Column]:
        """Return the feature columns by name, in the order of the model coefficients."""
        columns = {
            name: self.scaling.standardised(name) if name in self.scaled else col(name)
            for name in NUMERIC_FEATURES
        }
        for name, levels in self.codes.levels.items():
            columns.update(
                {f"{name}_{level}": col(name) == level for level in levels[1:]}
            )
        return {name: column.cast("double") for name, column in columns.items()}
