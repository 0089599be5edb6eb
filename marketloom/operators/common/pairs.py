"""Pairwise comparison counts computed without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, try_divide

from marketloom.operators.common.ordering import with_running_totals


def count_pairwise_outcomes(
    df: DataFrame,
    score_col: str,
    comparisons: Sequence[tuple[Column, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute weighted counts of pairs in which the first side scores ``higher``, ``lower`` or ``tied``.

    Each comparison gives a row's weight on the first and second side, 0 for a side it does not belong to.
    A pair's weight is the product of the two. All comparisons share one sort of the distinct scores. The
    result has one row per group and ``contest``, the index into ``comparisons``.
    """
    first_cols = [f"first_{index}" for index in range(len(comparisons))]
    second_cols = [f"second_{index}" for index in range(len(comparisons))]
    weights = dict(
        zip(
            first_cols + second_cols,
            [weight for side_weights in zip(*comparisons) for weight in side_weights],
        )
    )
    score_weights_df = df.groupBy(*by, score_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )

    def aggregate_outcomes(first_col: str, second_col: str) -> Column:
        cumulative_weight = col(f"{second_col}_so_far")
        return struct(
            F.sum(col(first_col) * (cumulative_weight - col(second_col))).alias(
                "higher"
            ),
            F.sum(
                col(first_col) * (col(f"{second_col}_total") - cumulative_weight)
            ).alias("lower"),
            F.sum(col(first_col) * col(second_col)).alias("tied"),
        )

    return (
        with_running_totals(score_weights_df, [score_col], second_cols, by)
        .groupBy(*by)
        .agg(array(*map(aggregate_outcomes, first_cols, second_cols)).alias("outcomes"))
        .select(*by, posexplode("outcomes").alias("contest", "outcome"))
        .select(*by, "contest", "outcome.*")
    )


def pairwise_win_rate() -> Column:
    """Return the fraction of pairs won by the first side, counting ties as half, or null if there are no pairs."""
    return try_divide(
        col("higher") + col("tied") / 2, col("higher") + col("lower") + col("tied")
    )
