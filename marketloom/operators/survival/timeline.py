"""A small driver-side life table of outcomes per tenure, used to derive censoring weights and baseline curves."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from marketloom.functions.numeric import bucket_index
from marketloom.operators.survival.curves import build_life_table
from marketloom.runtime import collect_bounded

MAX_DISTINCT_TENURES = 50_000


def risk_set_sums(per_tenure: np.ndarray, axis: int = 0) -> np.ndarray:
    """Return the reverse cumulative sum: the total over each tenure and all longer ones."""
    return np.flip(np.flip(per_tenure, axis).cumsum(axis), axis)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )


@dataclass(frozen=True)
class StepCurve:
    """A step function that equals ``start`` before the first tenure and takes a new value at each tenure."""

    tenures: np.ndarray
    values: np.ndarray
    start: float

    def at(self, month: float) -> float:
        return float(
            np.append(self.start, self.values)[
                self.tenures.searchsorted(month, "right")
            ]
        )

    def at_own_tenure(self) -> Column:
        """Evaluate the curve at each row's ``tenure``."""
        return get(
            lit(np.append(self.start, self.values)),
            bucket_index(col("tenure"), self.tenures),
        )


@dataclass(frozen=True)
class Timeline:
    """Sorted distinct tenures, with the number of churned and censored customers at each."""

    tenures: np.ndarray
    churned: np.ndarray
    censored: np.ndarray

    @classmethod
    def of(cls, customers: DataFrame) -> Self:
        rows = sorted(
            collect_bounded(
                build_life_table(customers), MAX_DISTINCT_TENURES, "different tenures"
            )
        )
        return cls(*np.array(rows, dtype=np.int64).reshape(-1, 3).T.copy())

    @property
    def at_risk(self) -> np.ndarray:
        return risk_set_sums(self.churned + self.censored)

    @property
    def customers(self) -> int:
        return int(self.churned.sum() + self.censored.sum())

    @property
    def longest(self) -> int:
        return int(self.tenures[-1]) if self.customers else 0

    def below(self, horizon: int) -> "Timeline":
        """Return the timeline restricted to tenures shorter than ``horizon``."""
        mask = self.tenures < horizon
        return Timeline(self.tenures[mask], self.churned[mask], self.censored[mask])

    def survival(self) -> StepCurve:
        """Return the Kaplan-Meier survival estimate."""
        return StepCurve(self.tenures, np.cumprod(1 - self.churned / self.at_risk), 1.0)

    def cumulative_hazard(self) -> StepCurve:
        """Return the Nelson-Aalen cumulative hazard estimate."""
        return StepCurve(self.tenures, np.cumsum(self.churned / self.at_risk), 0.0)

    def still_observed(self) -> StepCurve:
        """Estimate the probability of remaining uncensored. At tied tenures, churn precedes censoring."""
        return StepCurve(
            self.tenures,
            np.cumprod(1 - safe_divide(self.censored, self.at_risk - self.churned)),
            1.0,
        )

    def churn_deciles(self) -> list[float]:
        """Return the distinct deciles (10th to 90th percentile) of tenure at churn, linearly interpolated."""
        if not self.churned.any():
            return []
        ranks, tenths = np.divmod((self.churned.sum() - 1) * np.arange(1, 10), 10)
        lower, upper = self.tenures[
            self.churned.cumsum().searchsorted([ranks, ranks + (tenths > 0)], "right")
        ]
        return (np.unique(10 * lower + (upper - lower) * tenths) / 10).tolist()
