"""Evaluation metrics for risk scores and survival curves on right-censored data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lag,
    lit,
    max_by,
    posexplode,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from marketloom.operators.common.ordering import global_window
from marketloom.operators.common.pairs import count_pairwise_outcomes, pairwise_win_rate
from marketloom.operators.survival.timeline import StepCurve, Timeline

BASELINE_BRIER_SCORE = 0.25


def concordance(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the concordance index of ``risk`` from exact counts of concordant, discordant and tied pairs.

    Each customer gets an integer sort key by tenure, with churners one below those censored at the same
    tenure. A pair is comparable when the customer with the lower key churned. Two distinct keys have exactly
    one highest differing bit, so for each bit, customers are grouped by all higher bits and churners with a 0
    are compared against everyone with a 1. This sorts a few copies of the rows instead of generating all pairs.
    """
    min_tenure, max_tenure = (
        tenure or 0
        for tenure in customers.agg(F.min("tenure"), F.max("tenure")).first()
    )
    num_bits = (2 * (max_tenure - min_tenure) + 1).bit_length()
    # The leading 1 bit prevents collisions between prefixes of different lengths.
    sort_key = (
        2**num_bits + 2 * (col("tenure").cast("long") - min_tenure) + 1 - col("churn")
    )
    is_upper = col("prefix") % 2
    prefixes = customers.select(
        *by,
        "risk",
        "churn",
        explode(array(*(shiftright(sort_key, bit) for bit in range(num_bits)))).alias(
            "prefix"
        ),
    ).filter((is_upper == 1) | (col("churn") == 1))
    branch_counts = count_pairwise_outcomes(
        prefixes.withColumn("branch", shiftright("prefix", 1)),
        "risk",
        [(1 - is_upper, is_upper)],
        [*by, "branch"],
    )
    counts = branch_counts.groupBy(*by).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("higher", "lower", "tied"))
    )
    return counts.select(
        *by,
        col("higher").alias("concordant"),
        col("lower").alias("discordant"),
        "tied",
        pairwise_win_rate().alias("c_index"),
    )


def example_pairs(
    customers: DataFrame, keys: Sequence[str], months_apart: int = 6
) -> DataFrame:
    """Find the concordant pair and the discordant pair with the largest risk difference.

    The tenures in a pair must differ by more than ``months_apart``. Only the highest- and lowest-risk
    candidates at each tenure can qualify, so only those are paired.
    """
    customer = struct("risk", "tenure", *keys)
    churner = when(col("churn") == 1, customer)
    later_tenures_window = (
        global_window()
        .orderBy("tenure")
        .rangeBetween(months_apart + 1, Window.unboundedFollowing)
    )

    def build_pair(churner_col: str, survivor_agg: Column) -> Column:
        return struct(
            col(churner_col).alias("leaver"),
            survivor_agg.over(later_tenures_window).alias("stayer"),
        )

    risk_diff = col("pair.leaver.risk") - col("pair.stayer.risk")
    margin = when(col("verdict") == "concordant", risk_diff).otherwise(-risk_diff)
    return (
        customers.groupBy("tenure")
        .agg(
            F.max(churner).alias("riskiest_churner"),
            F.min(churner).alias("safest_churner"),
            F.max(customer).alias("riskiest"),
            F.min(customer).alias("safest"),
        )
        .select(
            build_pair("riskiest_churner", F.min("safest")).alias("concordant"),
            build_pair("safest_churner", F.max("riskiest")).alias("discordant"),
        )
        .unpivot([], ["concordant", "discordant"], "verdict", "pair")
        .filter(margin > 0)
        .groupBy("verdict")
        .agg(max_by("pair", struct(margin, "pair")).alias("pair"))
        .select("verdict", "pair.*")
    )


@dataclass(frozen=True)
class EvaluationPlan:
    """The evaluation months and the inverse probability of censoring weights (IPCW).

    Customers at the maximum tenure are excluded, since there are no observations beyond it.
    """

    horizon: int
    months: list[float]
    still_observed: StepCurve
    survival: StepCurve

    @classmethod
    def of(
        cls, eval_timeline: Timeline, train_timeline: Timeline | None = None
    ) -> Self:
        """Build a plan with months from ``eval_timeline`` and weights from ``train_timeline``, if given."""
        train_timeline = train_timeline or eval_timeline
        horizon = min(eval_timeline.longest, train_timeline.longest)
        truncated = eval_timeline.below(horizon)
        return cls(
            horizon,
            truncated.churn_deciles(),
            train_timeline.still_observed(),
            truncated.survival(),
        )

    def weighted(self, customers: DataFrame) -> DataFrame:
        """Filter to the customers under evaluation and add the IPCW ``weight`` that applies to churners."""
        weight = try_divide("churn", self.still_observed.at_own_tenure())
        return customers.filter(
            (col("tenure") < self.horizon) & lit(bool(self.months))
        ).withColumn("weight", weight)


def _value_at_time_point(values: Sequence[float]) -> Column:
    return try_element_at(lit(list(values)).cast("array<double>"), "point")


def auc_over_time(
    customers: DataFrame, plan: EvaluationPlan, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative/dynamic AUC per month: how well ``risk`` separates churners to date from survivors."""
    tenure = col("tenure")
    case_control_weights = [
        (
            when(tenure <= month, col("weight")).otherwise(0.0),
            (tenure > month).cast("double"),
        )
        for month in plan.months or [plan.horizon]
    ]
    survival_probs = [1.0, *map(plan.survival.at, plan.months)]
    survival_drop = when(
        col("auc").isNotNull(),
        _value_at_time_point(
            [
                before - after
                for before, after in zip(survival_probs, survival_probs[1:])
            ]
        ),
    )
    group_window = Window.partitionBy(*by)
    return (
        count_pairwise_outcomes(
            plan.weighted(customers), "risk", case_control_weights, by
        )
        .withColumn("point", col("contest") + 1)
        .select(
            *by,
            "point",
            _value_at_time_point(plan.months).alias("month"),
            pairwise_win_rate().alias("auc"),
        )
        .dropna(subset="month")
        .withColumn(
            "mean_auc",
            try_divide(
                F.sum(col("auc") * survival_drop).over(group_window),
                F.sum(survival_drop).over(group_window),
            ),
        )
    )


def brier_over_time(
    customers: DataFrame, plan: EvaluationPlan, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-month and integrated Brier scores. ``survival`` must hold one probability per month of the plan."""

    def brier_score(month_index: int, month: float) -> Column:
        survival_prob = col("survival")[month_index]
        survivor_error = (1 - survival_prob) ** 2 / plan.still_observed.at(month)
        return avg(
            when(col("tenure") > month, survivor_error).otherwise(
                survival_prob**2 * col("weight")
            )
        )

    group_window = Window.partitionBy(*by)
    month, brier = col("month"), col("brier")
    prev_month, prev_brier = (
        lag(value).over(group_window.orderBy("point")) for value in (month, brier)
    )
    return (
        plan.weighted(customers)
        .groupBy(*by)
        .agg(
            array(*(brier_score(*pair) for pair in enumerate(plan.months)))
            .cast("array<double>")
            .alias("errors")
        )
        .select(*by, posexplode("errors").alias("point", "brier"))
        .withColumn("point", col("point") + 1)
        .select(*by, "point", _value_at_time_point(plan.months).alias("month"), "brier")
        .withColumn("area", (month - prev_month) * (brier + prev_brier) / 2)
        .withColumn(
            "integrated_brier",
            try_divide(
                F.sum("area").over(group_window),
                F.max(month).over(group_window) - F.min(month).over(group_window),
            ),
        )
        .withColumn("beats_guessing", col("integrated_brier") < BASELINE_BRIER_SCORE)
        .drop("area")
    )
