"""Customer segmentation, retention, lifetime value and churn risk jobs over ``invoice_lines``.

A valid line has a customer, a date and a positive quantity and price. Consumers are customers who are not
flagged as businesses; unless stated otherwise, jobs cover consumers only.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.functions.numeric import deterministic_uniform
from marketloom.operators.churn.grading import risk_segment, roc_auc
from marketloom.operators.churn.models import Candidate, fit_models
from marketloom.operators.customers import (
    actions,
    lookalike,
    retention,
    rfm,
    transactions,
    value,
)
from marketloom.operators.customers.customer_table import CustomerTable
from marketloom.operators.customers.transactions import BusinessThresholds, CustomerBase
from marketloom.operators.customers.value import Economics
from marketloom.runtime import create_local_dataframe, materialize
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table


def _load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.filter_valid_lines(read_table(spark, data_dir, "invoice_lines"))


def _load_consumers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CustomerBase]:
    valid_lines = _load_valid_lines(spark, data_dir)
    return valid_lines, transactions.build_customer_base(valid_lines)


def _load_scored_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_customers(_load_consumers(spark, data_dir)[1])


def _load_valued_consumers(
    spark: SparkSession, data_dir: str, economics: Economics
) -> DataFrame:
    valid_lines, base = _load_consumers(spark, data_dir)
    return value.with_lifetime_value(
        base.table, retention.compute_yearly_retention(valid_lines, base), economics
    )


def invoice_log_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_business: bool = False,
) -> DataFrame:
    """Filter the raw invoice log to valid consumer transactions.

    Returns one row per retained line with its revenue, published as ``transactions``. Invalid lines go to
    ``rejected_lines`` with a rejection reason. ``keep_business`` also retains business customers' lines. The log
    is parsed once into Parquet so that the business filter benefits from column pruning.
    """
    lines = JobOutputs(spark).publish(
        "parsed_log", read_table(spark, data_dir, "invoice_lines")
    )
    valid_lines = transactions.filter_valid_lines(lines)
    filtered_lines = (
        valid_lines
        if keep_business
        else transactions.filter_consumer_lines(valid_lines)
    )
    clean_transactions, _ = JobOutputs(spark, out_dir).publish_all(
        transactions=filtered_lines.select(
            "customer_id",
            "invoice",
            "stock_code",
            "invoice_date",
            "quantity",
            "price",
            "revenue",
        ),
        rejected_lines=lines.withColumn(
            "reason", transactions.rejection_reason()
        ).dropna(subset="reason"),
    )
    return clean_transactions


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into orders with a date, line count and amount.

    One row per customer and invoice, including businesses. An order that spans midnight takes the later date.
    """
    return transactions.aggregate_orders(_load_valid_lines(spark, data_dir))


def business_buyer_flags(
    spark: SparkSession, data_dir: str, **limits: float
) -> DataFrame:
    """Flag business customers (resellers) by purchase behaviour, since the log does not label them.

    One row per customer. A customer who meets any threshold is flagged; ``limits`` can override
    ``median_quantity`` (24), ``order_value`` (1000) and ``orders`` (50).
    """
    return transactions.flag_business_customers(
        _load_valid_lines(spark, data_dir), BusinessThresholds(**limits)
    )


def consumer_business_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consumers with business customers to show the effect of excluding businesses.

    One row per population, with customer and line counts, revenue share, median order value and quantity, and
    the correlations between recency, frequency and monetary value, which a few resellers can distort.
    """
    return transactions.compare_populations(_load_valid_lines(spark, data_dir))


def rfm_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each consumer from 1 to 5 on recency, frequency and monetary value, and assign an RFM segment.

    One row per consumer, published as ``rfm_segments``. Scores are quintiles. ``rfm_cube`` encodes each metric
    as H if it is better than the median and L otherwise.
    """
    return JobOutputs(spark, out_dir).publish(
        "rfm_segments", _load_scored_consumers(spark, data_dir)
    )


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean RFM metrics for each segment and cube cell.

    One row per ``scheme`` (``segment`` or ``cube``) and ``name``.
    """
    return rfm.summarize_segments(_load_scored_consumers(spark, data_dir))


def rfm_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's percentile rank on each RFM metric.

    One row per consumer; ties share a rank. The ``plot_`` columns hold the scores with deterministic jitter of
    up to 0.3, to avoid overplotting customers with equal scores.
    """
    return rfm.compute_percentile_ranks(_load_scored_consumers(spark, data_dir))


def rfm_example_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three example consumers to illustrate the RFM scores.

    One is a typical member of the Champions segment. The other two have the highest and lowest recency scores
    among consumers with the same score sum, which shows why the sum alone is a poor basis for segmentation.
    """
    return rfm.select_example_customers(_load_scored_consumers(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a global sort.

    One row per customer, including businesses. The metrics themselves are exact. Equal values get equal scores,
    so the five buckets may differ in size.
    """
    return rfm.approximate_scores(
        transactions.build_customer_base(
            _load_valid_lines(spark, data_dir), keep_business=True
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for consumer cohorts defined by month of first purchase.

    One row per cohort and month up to the end of the log, with the average across cohorts. Publishes
    ``cohort_matrix`` (the first 13 periods as percentages) and ``first_cohort`` (a summary of the earliest cohort).
    """
    cohorts = materialize(
        retention.build_monthly_cohorts(*_load_consumers(spark, data_dir))
    )
    JobOutputs(spark, out_dir).publish_all(
        cohort_matrix=retention.cohort_matrix(cohorts),
        first_cohort=retention.summarize_first_cohort(cohorts),
    )
    return cohorts


def retention_by_recency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of first-year consumers retained in the second year, by recency band.

    One row per band of days since the last purchase as of the end of year one, plus an ``all`` row.
    """
    yearly_retention = retention.compute_yearly_retention(
        *_load_consumers(spark, data_dir)
    )
    rows = [
        (band, *counts, yearly_retention.rate(band))
        for band, counts in yearly_retention.counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "band string, customers long, returned long, retention_rate double"
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **economics: float
) -> DataFrame:
    """Estimate each consumer's lifetime value using the yearly retention rate observed in the log.

    One row per consumer, published as ``customer_values``. Lifetime value is the annual margin projected with
    retention and discounting, minus the acquisition cost; its quartiles define four tiers. ``economics`` can
    override ``margin`` (0.30), ``discount_rate`` (0.10) and ``acquisition_cost`` (100).
    """
    customer_values = _load_valued_consumers(
        spark, data_dir, Economics(**economics)
    ).select(
        "customer_id",
        "revenue",
        "orders",
        "recency",
        "tenure_days",
        "retention_rate",
        "contribution",
        "future_value",
        "lifetime_value",
        "tier",
    )
    return JobOutputs(spark, out_dir).publish("customer_values", customer_values)


def behavioural_lifetime_value(
    spark: SparkSession, data_dir: str, **economics: float
) -> DataFrame:
    """Estimate lifetime value adjusted for the lower retention of inactive consumers.

    One row per consumer, using the retention rate of their recency band, with the discounted value for each of
    the next five years. See :func:`customer_lifetime_value` for ``economics``.
    """
    valid_lines, base = _load_consumers(spark, data_dir)
    return value.with_behavioural_value(
        base.table,
        retention.compute_yearly_retention(valid_lines, base),
        Economics(**economics),
    )


def equity_sensitivity(
    spark: SparkSession, data_dir: str, **economics: float
) -> DataFrame:
    """Compute the sensitivity of customer equity to the retention and discount rates.

    One row per retention rate from 35% to 95% and discount rate from 5% to 20%, with the total lifetime value
    and the share of consumers whose future value does not cover their acquisition cost.
    """
    return value.compute_equity_sensitivity(
        _load_consumers(spark, data_dir)[1].table, Economics(**economics)
    )


def value_tier_profile(
    spark: SparkSession, data_dir: str, **economics: float
) -> DataFrame:
    """Summarize the four value tiers, including their customer equity and unprofitable customer counts.

    One row per non-empty tier, plus an ``all`` row. Lifetime values can be negative, so equity shares can be
    negative or exceed 1.
    """
    return value.summarize_tiers(
        _load_valued_consumers(spark, data_dir, Economics(**economics))
    )


def segment_action_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **economics: float
) -> DataFrame:
    """Count consumers by RFM segment and value tier and recommend an action. This is the main customer job.

    One row per combination of non-empty segment and non-empty tier. Publishes ``customer_segments`` (one row
    per consumer), ``segment_by_tier`` (the pivoted counts) and ``action_list`` (largest group first). See
    :func:`customer_lifetime_value` for ``economics``.
    """
    outputs = JobOutputs(spark, out_dir)
    customers = actions.compute_segments_and_values(
        *_load_consumers(spark, data_dir), Economics(**economics)
    )
    table = materialize(
        actions.build_action_table(outputs.publish("customer_segments", customers))
    )
    outputs.publish_all(
        segment_by_tier=actions.segment_by_tier(table),
        action_list=actions.action_list(table),
    )
    return table


def winback_campaign_case(
    spark: SparkSession,
    data_dir: str,
    cost_per_customer: float = 25.0,
    success_rate: float = 0.10,
) -> DataFrame:
    """Estimate the ROI of a win-back campaign from its cost and the future value it would retain.

    Returns two rows: ``urgent`` for inactive high-value consumers and ``lost`` for churned low-value consumers.
    ``break_even_rate`` is the success rate at which the campaign covers its cost.
    """
    customers = actions.compute_segments_and_values(*_load_consumers(spark, data_dir))
    return actions.estimate_campaign_roi(customers, cost_per_customer, success_rate)


def merge_delivery(
    spark: SparkSession, data_dir: str, out_dir: str, delivery: str
) -> DataFrame:
    """Merge a batch of invoice lines into the stored totals for all customers.

    The lines in ``data_dir`` may arrive late or belong to invoices from earlier batches. The merge is idempotent
    per ``delivery`` name, so an interrupted call can be safely retried. Returns the totals, one row per customer.
    """
    table = CustomerTable(JobOutputs(spark, out_dir))
    table.merge(read_table(spark, data_dir, "invoice_lines"), str(delivery))
    return table.read()


def _build_timeline(
    valid_lines: DataFrame, period_days: dict[str, int]
) -> lookalike.Timeline:
    # An empty log yields empty periods for any end date, so falling back to today is safe.
    return lookalike.Timeline(
        transactions.last_day(valid_lines) or date.today(), **period_days
    )


def lookalike_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **period_days: int
) -> DataFrame:
    """Build a labelled training set of lapsed and retained customers without target leakage.

    One row per customer with a purchase in the observation period, including businesses, published as
    ``lapse_training``; ``lapse_periods`` summarizes the periods. ``period_days`` can override
    ``observation_days`` (84), ``buffer_days`` (14) and ``outcome_days`` (28).
    """
    valid_lines = _load_valid_lines(spark, data_dir)
    timeline = _build_timeline(valid_lines, period_days)
    training_set, _ = JobOutputs(spark, out_dir).publish_all(
        lapse_training=lookalike.build_training_set(valid_lines, timeline),
        lapse_periods=lookalike.summarize_periods(valid_lines, timeline),
    )
    return training_set


def lookalike_lapse_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = 0.2,
    **period_days: int
) -> DataFrame:
    """Score active customers' churn propensity with a lookalike model trained on past lapses.

    One row per customer in the latest observation period, published as ``lapse_scores``. A second model is
    fitted with ``test_share`` of the training set held out, and its ROC-AUC is published as ``lapse_holdout``.
    """
    valid_lines = _load_valid_lines(spark, data_dir)
    timeline = _build_timeline(valid_lines, period_days)
    labelled_df = materialize(
        lookalike.with_model_features(
            lookalike.build_training_set(valid_lines, timeline)
        )
    )
    is_holdout = deterministic_uniform("holdout", "customer_id") < test_share
    fit_specs = [
        (Candidate("logistic"), train_filter)
        for train_filter in (lit(True), ~is_holdout)
    ]
    full_model, eval_model = fit_models(
        labelled_df, lookalike.MODEL_FEATURES, "lapsed", fit_specs
    )
    predictions = full_model.score(
        lookalike.with_model_features(
            lookalike.compute_period_behaviour(valid_lines, timeline.present())
        )
    )
    scores, _ = JobOutputs(spark, out_dir).publish_all(
        lapse_scores=predictions.select(
            "customer_id",
            *lookalike.BEHAVIOUR_COLUMNS,
            "propensity",
            risk_segment(col("propensity")).alias("segment")
        ),
        lapse_holdout=roc_auc(
            eval_model.score(labelled_df.filter(is_holdout)), label="lapsed"
        ),
    )
    return scores
