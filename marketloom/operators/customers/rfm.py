"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from marketloom.functions.labels import bucket_label, first_match
from marketloom.functions.numeric import sum_columns, deterministic_uniform
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import (
    exact_quantiles,
    with_row_numbers,
    with_running_totals,
)
from marketloom.operators.customers.transactions import CustomerBase
from marketloom.runtime import materialize

SCORE_LEVELS = 5
RFM_SCORE_COLUMNS = {
    "recency": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}


def select_rfm_measures(customers_df: DataFrame) -> DataFrame:
    """Add ``frequency`` (orders) and ``monetary`` (revenue) columns to customer base rows."""
    return customers_df.withColumns(
        {"frequency": col("orders"), "monetary": col("revenue")}
    )


def _oriented_measure(measure: str) -> Column:
    """Return the measure as a double, negating recency so that higher is always better."""
    return (-col(measure) if measure == "recency" else col(measure)).cast("double")


def _unpivot_measures(customers_df: DataFrame) -> DataFrame:
    wide_df = customers_df.select(
        "customer_id",
        *(_oriented_measure(measure).alias(measure) for measure in RFM_SCORE_COLUMNS),
    )
    return wide_df.unpivot("customer_id", list(RFM_SCORE_COLUMNS), "measure", "merit")


def segment_name(r: Column, f: Column, m: Column) -> Column:
    """Map RFM scores to a segment name using the first matching rule."""
    return first_match(
        [
            ((r >= 4) & (f >= 4) & (m >= 4), "Champions"),
            ((r <= 2) & (f >= 4) & (m >= 4), "Can't Lose Them"),
            ((r >= 3) & (f >= 4), "Loyal Customers"),
            ((r <= 2) & (f >= 3), "At Risk"),
            ((r >= 4) & (f <= 2), "Recent Customers"),
            ((r == 1) & (f <= 2), "Lost"),
        ],
        "Hibernating",
    )


def build_rfm_columns(base: CustomerBase) -> dict[str, Column]:
    """Build expressions for the RFM scores and the high/low ``rfm_cube`` label of any customer base row.

    Each score splits the customers into near-equal quintiles, ordered worst to best with ties broken by ID.
    One distributed sort finds the quintile boundary rows and the two median rows. Comparing against these
    cutoffs gives exactly the same quintiles as a full ranking, without joining the ranks back.
    """
    bucket_size, remainder = divmod(base.customers, SCORE_LEVELS)
    boundary_ranks = [
        level * bucket_size + min(level, remainder) - 1
        for level in range(1, SCORE_LEVELS)
    ]
    median_ranks = [(base.customers - 1) // 2, base.customers // 2]
    ranked_df = with_row_numbers(
        _unpivot_measures(select_rfm_measures(base.table)),
        ["merit", "customer_id"],
        "place",
        by=["measure"],
    )
    cutoffs = {
        (row.measure, row.place): (row.merit, row.customer_id)
        for row in ranked_df.filter(
            col("place").isin(boundary_ranks + median_ranks)
        ).collect()
    }

    scores, cube_labels = [], []
    for measure in RFM_SCORE_COLUMNS:
        value = _oriented_measure(measure)
        *boundaries, median_low, median_high = (
            cutoffs.get((measure, rank), (0.0, 0))
            for rank in boundary_ranks + median_ranks
        )
        above_boundaries = (
            (value > cutoff) | ((value == cutoff) & (col("customer_id") > cutoff_id))
            for cutoff, cutoff_id in boundaries
        )
        scores.append(
            1 + sum_columns(is_above.cast("int") for is_above in above_boundaries)
        )
        cube_labels.append(
            when(value > (median_low[0] + median_high[0]) / 2, "H").otherwise("L")
        )
    return {
        **dict(zip(RFM_SCORE_COLUMNS.values(), scores)),
        "rfm_cube": concat(*cube_labels),
    }


def with_segments(customers_df: DataFrame, rfm_columns: dict[str, Column]) -> DataFrame:
    """Apply the :func:`build_rfm_columns` expressions to customer base rows and add the cell, score sum and segment."""
    scores = [col(name) for name in RFM_SCORE_COLUMNS.values()]
    return (
        select_rfm_measures(customers_df)
        .withColumns(rfm_columns)
        .withColumns(
            {
                "rfm_cell": concat(*(score.cast("string") for score in scores)),
                "rfm_sum": sum_columns(scores),
                "segment": segment_name(*scores),
            }
        )
    )


def segment_customers(base: CustomerBase) -> DataFrame:
    """Return one row per customer with their RFM measures, scores, cube label and segment."""
    return with_segments(base.table, build_rfm_columns(base)).select(
        "customer_id",
        *RFM_SCORE_COLUMNS,
        *RFM_SCORE_COLUMNS.values(),
        "rfm_cell",
        "rfm_sum",
        "rfm_cube",
        "segment",
    )


def approximate_scores(base: CustomerBase, rank_error: float = 0.001) -> DataFrame:
    """Score customers using approximate quintiles, found in one pass without a sort. Equal values get equal scores."""
    customers_df = select_rfm_measures(base.table)
    probabilities = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    boundaries = customers_df.agg(
        *(
            percentile_approx(
                _oriented_measure(measure), probabilities, round(1 / rank_error)
            ).alias(measure)
            for measure in RFM_SCORE_COLUMNS
        )
    ).first()
    levels = range(1, SCORE_LEVELS + 1)
    scores = (
        bucket_label(
            _oriented_measure(measure), boundaries[measure] or [], levels
        ).alias(score_col)
        for measure, score_col in RFM_SCORE_COLUMNS.items()
    )
    return customers_df.select("customer_id", *RFM_SCORE_COLUMNS, *scores)


def summarize_segments(scored_df: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM measures for each segment and each cube label."""
    return (
        scored_df.withColumnRenamed("rfm_cube", "cube")
        .unpivot(list(RFM_SCORE_COLUMNS), ["segment", "cube"], "scheme", "name")
        .groupBy("scheme", "name")
        .agg(
            count("*").alias("customers"),
            *(avg(measure).alias(f"mean_{measure}") for measure in RFM_SCORE_COLUMNS),
        )
    )


def compute_percentile_ranks(
    scored_df: DataFrame, jitter: float = 0.3, seed: int = 0
) -> DataFrame:
    """Compute the fraction of customers strictly below each customer per measure, and jittered scores for plotting."""
    counts_df = (
        _unpivot_measures(scored_df)
        .groupBy("measure", "merit")
        .agg(count("*").alias("rows"))
    )
    percentiles_df = materialize(
        with_running_totals(counts_df, ["merit"], ["rows"], by=["measure"]).select(
            "measure",
            "merit",
            ((col("rows_so_far") - col("rows")) / col("rows_total")).alias("beats"),
        )
    )
    output_cols = {
        "recency": "more_recent_than",
        "frequency": "more_frequent_than",
        "monetary": "spends_more_than",
    }
    for measure, output_col in output_cols.items():
        lookup_df = percentiles_df.filter(col("measure") == measure).select(
            "merit", col("beats").alias(output_col)
        )
        scored_df = lookup_join(
            scored_df.withColumn("merit", _oriented_measure(measure)),
            lookup_df,
            "merit",
        )
    jittered_scores = (
        (
            col(score_col)
            + jitter
            * (2 * deterministic_uniform(f"{seed}/{score_col}", "customer_id") - 1)
        ).alias(f"plot_{score_col[0]}")
        for score_col in RFM_SCORE_COLUMNS.values()
    )
    return scored_df.select("customer_id", *output_cols.values(), *jittered_scores)


def select_example_customers(
    scored_df: DataFrame, min_orders: int = 3, max_orders: int = 6
) -> DataFrame:
    """Select a typical Champions customer, and the most and least recent customers with the most common score sum."""
    median_frequency = (
        exact_quantiles(scored_df, "frequency", {"median": 0.5}).first().median
    )
    is_typical_champion = (col("segment") == "Champions") & col("frequency").between(
        min_orders, max_orders
    )
    sort_keys = {
        "typical": first_match(
            [(is_typical_champion, 0), (col("frequency") == lit(median_frequency), 1)],
            2,
        ),
        "same_sum_recent": -col("r_score"),
        "same_sum_quiet": col("r_score"),
    }
    output_cols = ["customer_id", "rfm_cell", "rfm_sum", *RFM_SCORE_COLUMNS]
    candidates_df = scored_df.groupBy("rfm_sum").agg(
        count("*").alias("customers"),
        *(
            F.min(struct(sort_key.alias("preference"), *output_cols)).alias(name)
            for name, sort_key in sort_keys.items()
        ),
    )
    mode_sort_key = struct("customers", -col("rfm_sum"))
    return (
        candidates_df.agg(
            F.min("typical").alias("typical"),
            max_by("same_sum_recent", mode_sort_key).alias("same_sum_recent"),
            max_by("same_sum_quiet", mode_sort_key).alias("same_sum_quiet"),
        )
        .unpivot([], list(sort_keys), "example", "customer")
        .filter(col("customer").isNotNull())
        .select("example", *(f"customer.{name}" for name in output_cols))
    )
