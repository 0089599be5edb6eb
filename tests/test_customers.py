from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from marketloom.operators.customers import actions, transactions, value
from marketloom.operators.customers.customer_table import CustomerTable
from marketloom.plans.customers import jobs, sql
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    inject_task_failure,
    get_job_test_id,
    get_physical_plan,
    run_sql,
    table,
)

SQL_PARITY_CASES = [
    (jobs.customer_orders, sql.ORDER_HISTORY),
    (jobs.business_buyer_flags, sql.BUSINESS_FLAGS),
    (jobs.consumer_business_comparison, sql.POPULATION_COMPARISON),
    (jobs.rfm_segments, sql.RFM_SEGMENTS),
    (jobs.rfm_segment_profile, sql.SEGMENT_PROFILE),
    (jobs.rfm_example_customers, sql.EXAMPLE_CUSTOMERS),
    (jobs.cohort_retention, sql.MONTHLY_COHORTS),
    (jobs.retention_by_recency_band, sql.RETENTION_BY_BAND),
    (jobs.customer_lifetime_value, sql.LIFETIME_VALUES),
    (jobs.behavioural_lifetime_value, sql.BEHAVIOURAL_VALUES),
    (jobs.equity_sensitivity, sql.EQUITY_GRID),
    (jobs.value_tier_profile, sql.TIER_PROFILE),
    (jobs.segment_action_table, sql.ACTION_TABLE),
    (jobs.winback_campaign_case, sql.CAMPAIGN_BUSINESS_CASE),
    (jobs.lookalike_training_set, sql.LAPSE_TRAINING_SET),
]


def make_invoice_line(customer_id, invoice_id, invoice_date, quantity=1, price=10.0):
    return (
        invoice_id,
        "G1",
        None,
        quantity,
        datetime.fromisoformat(invoice_date),
        price,
        customer_id,
        None,
    )


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_segment_action_table_publishes_outputs_idempotently(
    spark, small_data, tmp_path, many_partitions
):
    outputs = JobOutputs(spark, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            jobs.segment_action_table(spark, small_data, outputs.folder),
            sql.ACTION_TABLE,
            small_data,
        )
    consumer_count = len(run_sql(sql.RFM_SEGMENTS, small_data))
    assert outputs.read("customer_segments").count() == consumer_count
    assert (
        outputs.read("segment_by_tier").toPandas()[list(value.TIERS)].to_numpy().sum()
        == consumer_count
    )
    actions_pdf = outputs.read("action_list").toPandas()
    assert (
        actions_pdf.customers.is_monotonic_decreasing
        and actions_pdf.action.notna().all()
    )


def test_empty_input_returns_empty_action_table(spark, empty_data):
    assert jobs.segment_action_table(spark, empty_data).isEmpty()


def test_tier_profile_includes_overall_row_for_empty_input(spark, empty_data):
    assert_matches_sql(
        jobs.value_tier_profile(spark, empty_data), sql.TIER_PROFILE, empty_data
    )


def test_csv_load_reconciles_valid_and_rejected_line_counts(spark, odd_data, tmp_path):
    raw_df = read_table(spark, odd_data, "invoice_lines")
    outputs = JobOutputs(spark, str(tmp_path / "out"))
    write_csv(raw_df, str(tmp_path / "invoice_lines.csv"))
    assert_matches_sql(
        jobs.invoice_log_load(spark, str(tmp_path), outputs.folder),
        sql.CLEAN_TRANSACTIONS,
        odd_data,
    )
    with_businesses_df = jobs.invoice_log_load(
        spark, str(tmp_path), outputs.folder, keep_business=True
    )
    rejected_pdf = outputs.read("rejected_lines").toPandas()
    assert with_businesses_df.count() + len(rejected_pdf) == raw_df.count()
    assert set(rejected_pdf.reason) == {
        "no customer",
        "no date",
        "quantity not positive",
        "price not positive",
    }


def test_business_thresholds_are_inclusive_and_configurable(spark, tmp_path):
    quantities_by_customer = {1: [23, 25], 2: [22, 25], 3: [1, 24, 24]}
    lines = [
        make_invoice_line(customer_id, "A", "2024-01-01", quantity, 1.0)
        for customer_id, quantities in quantities_by_customer.items()
        for quantity in quantities
    ]
    data_dir = write_input_tables(
        tmp_path,
        invoice_lines=[
            *lines,
            make_invoice_line(4, "B", "2024-01-01", 1, 999.996),
            make_invoice_line(5, "C", "2024-01-01", 1, 999.99),
        ],
    )

    def get_business_ids(**thresholds):
        return {
            row.customer_id
            for row in jobs.business_buyer_flags(spark, data_dir, **thresholds)
            .where("is_business")
            .collect()
        }

    assert get_business_ids() == {1, 3, 4}
    assert get_business_ids(median_quantity=23.5, order_value=2000) == {1, 2, 3}


def test_rfm_scores_with_fewer_customers_than_quintiles(spark, tmp_path):
    lines = [
        make_invoice_line(1, "A1", "2011-01-01", 2),
        make_invoice_line(1, "A1", "2011-01-01", 3),
        make_invoice_line(1, "A2", "2011-06-01", 5),
        make_invoice_line(2, "B1", "2011-02-01"),
    ]
    scores_df = jobs.rfm_segments(
        spark, write_input_tables(tmp_path, invoice_lines=lines)
    )
    assert_rows(
        scores_df.select("customer_id", "recency", "frequency", "monetary", "rfm_cell"),
        [(1, 1, 2, 100.0, "222"), (2, 121, 1, 10.0, "111")],
    )


def test_rfm_percentile_ranks_and_plot_jitter(spark, odd_data):
    percentile_ranks = jobs.rfm_standing(spark, odd_data).toArrow()
    assert_matches_sql(
        percentile_ranks.select(range(4)), sql.RFM_PERCENTILE_RANKS, odd_data
    )
    merged_pdf = percentile_ranks.to_pandas().merge(
        run_sql(sql.RFM_SEGMENTS, odd_data).to_pandas()
    )
    for dimension in "rfm":
        offsets = merged_pdf[f"plot_{dimension}"] - merged_pdf[f"{dimension}_score"]
        assert -0.3 <= offsets.min() < -0.2 and 0.2 < offsets.max() <= 0.3


def test_approximate_rfm_scores_preserve_ties_and_match_quintiles_within_tolerance(
    spark, medium_data
):
    scores_pdf = jobs.rfm_scores_approx(spark, medium_data).toPandas()
    tolerance = 0.002 + 1 / len(scores_pdf)
    for metric, score in [
        (-scores_pdf.recency, scores_pdf.r_score),
        (scores_pdf.frequency, scores_pdf.f_score),
        (scores_pdf.monetary, scores_pdf.m_score),
    ]:
        assert (
            score.groupby(metric).nunique().eq(1).all()
            and score.groupby(metric).max().is_monotonic_increasing
        )
        assert (
            (metric.rank(method="min") - 1) / len(scores_pdf) <= score / 5 + tolerance
        ).all()
        assert (
            metric.rank(method="max") / len(scores_pdf) >= (score - 1) / 5 - tolerance
        ).all()


def test_cohort_matrix_leaves_unobserved_periods_null(spark, tmp_path):
    lines = [
        make_invoice_line(customer_id, "A", "2024-01-31") for customer_id in (1, 2, 3)
    ] + [
        make_invoice_line(1, "B", "2024-02-01"),
        make_invoice_line(4, "C", "2024-03-15"),
    ]
    outputs = JobOutputs(spark, str(tmp_path / "out"))
    jobs.cohort_retention(
        spark, write_input_tables(tmp_path, invoice_lines=lines), outputs.folder
    )
    matrix_df = outputs.read("cohort_matrix").select(
        *(f"period_{period}" for period in range(4))
    )
    assert_rows(matrix_df, [(100.0, 33.3, 0.0, None), (100.0, None, None, None)])
    assert_rows(
        outputs.read("first_cohort").drop("cohort"), [(1 / 3, None, 0.0, 1 / 3)]
    )


def test_value_multiplier_equals_sum_of_discounted_retention():
    assert value.value_multiplier(0.64, 0.10) == pytest.approx(
        sum((0.64 / 1.1) ** year for year in range(1, 400))
    )


def test_campaign_roi_handles_empty_audience(spark):
    customers_df = table(
        spark,
        "segment string, tier string, future_value double",
        [("At Risk", "Premium", 100.0), ("At Risk", "High Value", 300.0)],
    )
    assert_rows(
        actions.estimate_campaign_roi(
            customers_df, cost_per_customer=10, success_rate=0.25
        ),
        [
            ("urgent", 2, 400.0, 20.0, 100.0, 80.0, 5.0, 0.05),
            ("lost", 0, 0.0, 0.0, 0.0, 0.0, None, None),
        ],
    )


def test_customer_equity_matches_manual_calculation(spark, tmp_path):
    # At 55% retention and a 10% discount rate, the multiplier is 0.55 / (1 - 0.55 + 0.1) = 1.
    lines = [
        make_invoice_line(1, "a", "2024-01-01", price=365.0),
        make_invoice_line(2, "b", "2024-01-01", price=73.0),
    ]
    sensitivity_df = jobs.equity_sensitivity(
        spark, write_input_tables(tmp_path, invoice_lines=lines)
    )
    expected_equity = 0.3 * 365.25 + 0.3 * 73.05 - 2 * 100
    assert_rows(
        sensitivity_df.where("retention_pct = 55 AND discount_pct = 10"),
        [(55, 10, 1.0, expected_equity, 0.5)],
    )


def test_batch_merge_is_idempotent_after_failure_and_replay(
    spark, odd_data, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_data, "invoice_lines")
    customer_table = CustomerTable(JobOutputs(spark, str(tmp_path)))
    first_df, second_df, third_df = (
        lines_df.where(pmod(F.hash("stock_code"), lit(3)) == bucket)
        for bucket in range(3)
    )
    customer_table.merge(first_df, "first")
    rows_before_failure = as_tuples(customer_table.read())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        original_upsert = customer_table.customers.upsert
        patch.setattr(
            customer_table.customers,
            "upsert",
            lambda df, label: original_upsert(inject_task_failure(df), label),
        )
        customer_table.merge(second_df, "second")
    assert_rows(customer_table.read(), rows_before_failure)
    for batch_df, batch_id in [
        (third_df, "third"),
        (second_df, "second"),
        (first_df, "first"),
    ]:
        customer_table.merge(batch_df, batch_id)
    assert_matches_sql(
        jobs.merge_delivery(spark, odd_data, str(tmp_path), "third"),
        sql.CUSTOMER_TOTALS,
        odd_data,
    )


def test_lookalike_periods_are_contiguous_without_data_leakage(spark, tmp_path):
    days_by_customer = {
        1: ["01", "02", "04", "05", "07"],
        2: ["04", "05"],
        3: ["05", "06"],
    }
    lines = [
        make_invoice_line(customer_id, day, f"2024-01-{day}T23:59:59")
        for customer_id, days in days_by_customer.items()
        for day in days
    ]
    outputs = JobOutputs(spark, str(tmp_path / "out"))
    data_dir = write_input_tables(tmp_path, invoice_lines=lines)
    training_df = jobs.lookalike_training_set(
        spark,
        data_dir,
        outputs.folder,
        observation_days=3,
        buffer_days=1,
        outcome_days=2,
    )
    assert_rows(training_df, [(1, 2, 20.0, 1, 1, 0), (2, 1, 10.0, 1, 1, 1)])
    periods_df = outputs.read("lapse_periods").select(
        "period", F.day("first_day"), F.day("last_day"), "lines", "customers"
    )
    assert_rows(
        periods_df,
        [("observation", 2, 4, 3, 2), ("buffer", 5, 5, 3, 3), ("outcome", 6, 7, 2, 2)],
    )


def test_lapse_scores_beat_chance_on_held_out_customers(spark, medium_data, tmp_path):
    scores_pdf = jobs.lookalike_lapse_scores(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    assert JobOutputs(spark, str(tmp_path)).read("lapse_holdout").first().roc_auc > 0.6
    assert (
        scores_pdf.propensity[scores_pdf.orders == 1].mean()
        > scores_pdf.propensity[scores_pdf.orders >= 3].mean()
    )
    assert scores_pdf.propensity.mean() == pytest.approx(
        run_sql(sql.LAPSE_TRAINING_SET, medium_data).to_pandas().lapsed.mean(), abs=0.1
    )


def test_customer_totals_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(
        transactions.aggregate_customer_totals(
            transactions.filter_valid_lines(
                read_table(spark, small_data, "invoice_lines")
            )
        )
    )
    assert (
        "GreaterThan(quantity,0)" in plan
        and "description" not in plan
        and "Sort" not in plan
    )
