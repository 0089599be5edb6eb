"""Linear survival models: Cox proportional hazards and a pairwise ranking model.

Both need only the per-tenure sums of 1, x and x @ x.T, which each task computes locally for its own rows.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, exp, get, inline, lit

from marketloom.errors import SizeLimitError
from marketloom.functions.numeric import bucket_index, weighted_sum
from marketloom.operators.common.blocks import RowBlocks
from marketloom.operators.survival.features import SurvivalFeatures
from marketloom.operators.survival.timeline import StepCurve, Timeline, risk_set_sums

MAX_MOMENT_ELEMENTS = 20_000_000
MAX_NEWTON_STEPS = 100
CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ranker:
    """A linear risk model in which a higher score means earlier churn."""

    features: SurvivalFeatures
    coefficients: np.ndarray

    def risk(self) -> Column:
        return weighted_sum(list(self.features.columns().values()), self.coefficients)

    def predict(self, customers: DataFrame, months: Sequence[float]) -> DataFrame:
        """Add ``risk``. A ranking model does not estimate probabilities, so ``survival`` is null."""
        return customers.withColumns(
            {"risk": self.risk(), "survival": lit(None).cast("array<double>")}
        )


@dataclass(frozen=True)
class CoxModel(Ranker):
    """A linear risk model with a baseline cumulative hazard, which corresponds to a risk score of 0."""

    baseline: StepCurve

    def predict(self, customers: DataFrame, months: Sequence[float]) -> DataFrame:
        """Add ``risk`` and the ``survival`` probabilities at ``months``."""
        survival_probs = array(
            *(exp(-exp("risk") * self.baseline.at(month)) for month in months)
        )
        return customers.withColumn("risk", self.risk()).withColumn(
            "survival", survival_probs.cast("array<double>")
        )

    def median_tenure(self) -> Column:
        """Return the first tenure with predicted survival of 0.5 or less. Requires a ``risk`` column."""
        median_index = bucket_index(
            exp("risk"),
            self.baseline.values,
            lambda hazard_ratio, baseline: hazard_ratio * baseline < math.log(2),
        )
        return get(lit(self.baseline.tenures), median_index).cast("int")

    def curves(self, customers: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each customer's full survival curve, one row per tenure."""
        steps = arrays_zip(
            lit(self.baseline.tenures).alias("tenure"),
            lit(self.baseline.values).alias("baseline"),
        )
        return (
            customers.select(*keys, exp(self.risk()).alias("hazard"))
            .select("*", inline(steps))
            .select(
                *keys,
                col("tenure").cast("int"),
                exp(-col("hazard") * col("baseline")).alias("survival"),
            )
        )

    def to_document(self) -> dict:
        return {
            "features": asdict(self.features),
            "coefficients": self.coefficients.tolist(),
            "tenures": self.baseline.tenures.tolist(),
            "baseline": self.baseline.values.tolist(),
        }

    @classmethod
    def from_document(cls, document: dict) -> Self:
        baseline = StepCurve(
            np.array(document["tenures"]), np.array(document["baseline"]), 0.0
        )
        return cls(
            SurvivalFeatures.from_document(document["features"]),
            np.array(document["coefficients"]),
            baseline,
        )


def _build_row_blocks(
    customers: DataFrame, features: SurvivalFeatures, timeline: Timeline
) -> RowBlocks:
    columns = features.columns()
    if 2 * len(timeline.tenures) * (len(columns) + 1) ** 2 > MAX_MOMENT_ELEMENTS:
        raise SizeLimitError(
            f"{len(columns)} features at {len(timeline.tenures)} tenures; use a coarser time unit"
        )
    return RowBlocks.of(customers, ["tenure", "churn", lit(1.0), *columns.values()])


def _compute_moments(
    tenures: np.ndarray, coefficients: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Sum hazard ratio * z @ z.T per outcome and tenure, where z is the feature vector with a leading 1."""
    groups = block[:, 1].astype(int) * len(tenures) + tenures.searchsorted(block[:, 0])
    order = groups.argsort(kind="stable")
    unique_groups, offsets = np.unique(groups[order], return_index=True)
    sums = np.zeros((2 * len(tenures), len(coefficients) + 1, len(coefficients) + 1))
    for group, rows in zip(unique_groups, np.split(block[order, 2:], offsets[1:])):
        sums[group] = (rows.T * np.exp(rows[:, 1:] @ coefficients)) @ rows
    return sums.reshape(2, len(tenures), *sums.shape[1:])


def fit_cox(
    customers: DataFrame,
    features: SurvivalFeatures,
    timeline: Timeline,
    ridge: float = 0.1,
) -> CoxModel:
    """Fit a Cox model by maximising the L2-penalised log partial likelihood, using Breslow's method for ties.

    The penalty is ``ridge``/2 times the sum of squared coefficients. Each Newton step takes one pass over
    the cached rows, and a step that lowers the objective is halved.
    """
    num_features = len(features.columns())
    churned = timeline.churned
    coefficients = np.zeros(num_features)
    if not churned.any():
        return CoxModel(features, coefficients, timeline.cumulative_hazard())

    with _build_row_blocks(customers, features, timeline) as blocks:
        moments = blocks.summarise(
            partial(_compute_moments, timeline.tenures, coefficients)
        )
        churner_feature_sums = moments[1, :, 0, 1:].sum(axis=0)
        best_objective, step = -np.inf, np.zeros(num_features)
        for _ in range(MAX_NEWTON_STEPS):
            candidate, at_risk = coefficients + step, risk_set_sums(moments.sum(axis=0))
            objective = (
                churner_feature_sums @ candidate
                - churned @ np.log(at_risk[:, 0, 0])
                - ridge / 2 * candidate @ candidate
            )
            if objective >= best_objective - 1e-12 * abs(objective):
                coefficients, best_objective, hazard_sums = (
                    candidate,
                    objective,
                    at_risk[:, 0, 0],
                )
                normalised_moments = at_risk / hazard_sums[:, None, None]
                means = normalised_moments[:, 0, 1:]
                neg_hessian = (
                    np.tensordot(churned, normalised_moments[:, 1:, 1:], 1)
                    - (means.T * churned) @ means
                )
                gradient = churner_feature_sums - churned @ means - ridge * coefficients
                step = np.linalg.solve(
                    neg_hessian + ridge * np.eye(num_features), gradient
                )
            else:
                step = step / 2
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                return CoxModel(
                    features,
                    coefficients,
                    StepCurve(timeline.tenures, np.cumsum(churned / hazard_sums), 0.0),
                )
            moments = blocks.summarise(
                partial(_compute_moments, timeline.tenures, coefficients + step)
            )
    raise ArithmeticError(
        f"the hazards model did not settle in {MAX_NEWTON_STEPS} steps"
    )


def fit_ranker(
    customers: DataFrame,
    features: SurvivalFeatures,
    timeline: Timeline,
    ridge: float = 1e-6,
) -> Ranker:
    """Fit a least-squares ranker targeting a risk margin of 1 between each churner and every longer survivor.

    The pairwise sums are derived from the moments of the two groups, so the fit is exact, takes one
    pass and never materialises the pairs.
    """
    num_features = len(features.columns())
    if not timeline.churned.any():
        return Ranker(features, np.zeros(num_features))
    censored, churned = _build_row_blocks(customers, features, timeline).summarise(
        partial(_compute_moments, timeline.tenures, np.zeros(num_features))
    )
    survivors = risk_set_sums(censored + churned) - churned
    churner_moments = np.tensordot(survivors[:, 0, 0], churned, 1)
    survivor_moments = np.tensordot(churned[:, 0, 0], survivors, 1)
    cross_moments = churned[:, 0, 1:].T @ survivors[:, 0, 1:]
    gram_matrix = (
        (churner_moments + survivor_moments)[1:, 1:] - cross_moments - cross_moments.T
    )
    penalty = ridge * max(churner_moments[0, 0], 1.0) * np.eye(num_features)
    return Ranker(
        features,
        np.linalg.solve(
            gram_matrix + penalty, (churner_moments - survivor_moments)[0, 1:]
        ),
    )
