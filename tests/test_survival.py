import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, exp

from marketloom.operators.churn.subscribers import KEYS, TEXT_FEATURES
from marketloom.operators.survival import curves, grading
from marketloom.operators.survival.features import NUMERIC_FEATURES, SurvivalFeatures
from marketloom.operators.survival.linear import CoxModel, fit_ranker
from marketloom.operators.survival.timeline import Timeline
from marketloom.plans.survival import jobs, sql
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_complete_rows,
    write_input_tables,
    get_job_test_id,
    pairwise_concordance,
    table,
)

SQL_PARITY_CASES = [
    (jobs.customer_lifetimes_censored, sql.CENSORED_LIFETIMES),
    (jobs.survival_curves, sql.SURVIVAL_CURVES),
    (jobs.survival_group_gaps, sql.GROUP_GAPS),
]


@pytest.fixture(scope="module")
def customers(odd_data) -> pd.DataFrame:
    pdf = read_complete_rows(odd_data, "subscribers")
    return pdf.assign(risk=pdf.support_calls / 4 - pdf.payment_delay / 8)


@pytest.fixture(scope="module")
def design(customers) -> pd.DataFrame:
    scaled_features = customers[list(NUMERIC_FEATURES)].apply(
        lambda column: (
            (column - column.mean()) / column.std(ddof=0)
            if column.nunique() > 2
            else column
        )
    )
    return scaled_features.join(
        pd.get_dummies(customers[list(TEXT_FEATURES)], drop_first=True)
    ).astype(float)


@pytest.fixture
def risks(spark, customers):
    return table(
        spark,
        "source_file string, customer_id long, tenure int, churn int, risk double",
        customers[[*KEYS, "tenure", "churn", "risk"]].itertuples(index=False),
    )


def comparable_pair_mask(customers: pd.DataFrame) -> np.ndarray:
    """Return a boolean matrix where ``[i, j]`` is true if customer ``i`` is known to have churned before ``j``."""
    tenure = customers.tenure.to_numpy()
    churn = customers.churn.to_numpy()
    return (churn[:, None] == 1) & (
        (tenure[:, None] < tenure) | ((tenure[:, None] == tenure) & (churn == 0))
    )


def kaplan_meier_survival(customers: pd.DataFrame, month: float) -> float:
    event_counts = customers[customers.tenure <= month].groupby("tenure").churn.sum()
    return np.prod(
        [
            1 - churned / (customers.tenure >= tenure).sum()
            for tenure, churned in event_counts.items()
        ]
    )


def still_observed(customers: pd.DataFrame, month: float) -> float:
    censored_counts = customers[
        (customers.tenure <= month) & (customers.churn == 0)
    ].tenure.value_counts()
    return np.prod(
        [
            1 - count / (count + (customers.tenure > tenure).sum())
            for tenure, count in censored_counts.items()
        ]
    )


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_cox_penalised_likelihood_gradient_is_zero_at_fitted_coefficients(
    spark, odd_data, customers, design
):
    coefficients = (
        jobs.cox_hazard_ratios(spark, odd_data)
        .toPandas()
        .set_index("feature")
        .coefficient
    )
    assert set(coefficients.index) == set(design)
    hazards = np.exp(design @ coefficients)
    gradient = -0.1 * coefficients
    for event_index in np.flatnonzero(customers.churn):
        at_risk = customers.tenure >= customers.tenure[event_index]
        gradient += design.iloc[event_index] - np.average(
            design[at_risk], axis=0, weights=hazards[at_risk]
        )
    assert gradient.abs().max() < 1e-5


def test_hazard_ratios_are_one_without_churn_events(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        subscribers=[
            row for row in generate_edge_case_tables()["subscribers"] if row[-1] == 0
        ],
    )
    assert set(jobs.cox_hazard_ratios(spark, data_dir).toPandas().hazard_ratio) == {1.0}


def test_customer_outlook_and_curves_match_breslow_estimator(
    spark, odd_data, customers, design, tmp_path
):
    outlook_df = jobs.survival_customer_outlook(spark, odd_data, str(tmp_path))
    model = CoxModel.from_document(
        JobOutputs(spark, str(tmp_path)).load_document("hazards_model")
    )
    hazards = np.exp(design[list(model.features.columns())] @ model.coefficients)
    baseline = (
        customers.groupby("tenure").churn.sum()
        / hazards.groupby(customers.tenure).sum()[::-1].cumsum()
    ).cumsum()
    survival_probs = pd.DataFrame(
        np.exp(-np.outer(hazards, baseline)), columns=baseline.index
    )
    medians = [
        min(
            (tenure for tenure, probability in curve.items() if probability <= 0.5),
            default=None,
        )
        for _, curve in survival_probs.iterrows()
    ]
    keys = [customers[key] for key in KEYS]
    assert_rows(
        outlook_df.drop("tenure", "churn"),
        zip(*keys, survival_probs[6], survival_probs[12], survival_probs[24], medians),
    )

    for model_dir in (None, str(tmp_path)):
        curves_by_customer = jobs.survival_customer_curves(
            spark, odd_data, model_dir
        ).groupBy(*KEYS)
        summary_df = curves_by_customer.agg(
            curves.survival_at(20), curves.median_lifetime()
        )
        assert_rows(summary_df, zip(*keys, survival_probs[13], medians))


def test_ranker_matches_least_squares_fit_over_comparable_pairs(
    spark, odd_data, customers, design
):
    subscribers_df = read_table(spark, odd_data, "subscribers").dropna()
    features = SurvivalFeatures.fit(subscribers_df)
    matrix = design[list(features.columns())].to_numpy()
    earlier_indices, later_indices = np.nonzero(comparable_pair_mask(customers))
    expected = np.linalg.lstsq(
        matrix[earlier_indices] - matrix[later_indices], np.ones(len(earlier_indices))
    )[0]
    assert fit_ranker(
        subscribers_df, features, Timeline.of(subscribers_df)
    ).coefficients == pytest.approx(expected, abs=1e-5)


def test_concordance_counts_all_pairs_and_reports_two_examples(
    spark, risks, customers, tmp_path, many_partitions
):
    signs = np.sign(np.subtract.outer(*[customers.risk.to_numpy()] * 2))[
        comparable_pair_mask(customers)
    ].tolist()
    outputs = JobOutputs(spark, str(tmp_path))
    expected = signs.count(1), signs.count(-1), signs.count(0), (np.mean(signs) + 1) / 2
    assert_rows(jobs.report_concordance(risks, outputs), [expected])
    examples = outputs.read("example_pairs").collect()
    assert {pair.verdict: pair.leaver.risk > pair.stayer.risk for pair in examples} == {
        "concordant": True,
        "discordant": False,
    }
    assert all(pair.stayer.tenure > pair.leaver.tenure + 6 for pair in examples)


def test_auc_and_brier_score_over_time_match_their_definitions(
    risks, customers, many_partitions
):
    eval_pdf = customers[customers.tenure < customers.tenure.max()]
    weights = eval_pdf.churn / eval_pdf.tenure.map(
        lambda tenure: still_observed(customers, tenure)
    )
    months = np.unique(
        np.percentile(eval_pdf.tenure[eval_pdf.churn == 1], range(10, 100, 10)).round(1)
    ).tolist()
    aucs, brier_scores = [], []
    for month in months:
        survived = eval_pdf.tenure > month
        survival_probs = np.exp(-month * np.exp(eval_pdf.risk) / 60)
        case_risks = eval_pdf.risk[~survived]
        control_risks = eval_pdf.risk[survived]
        aucs.append(
            pairwise_concordance(case_risks, control_risks, weights[~survived])
            if len(control_risks)
            else None
        )
        errors = np.where(
            survived,
            (1 - survival_probs) ** 2 / still_observed(customers, month),
            survival_probs**2 * weights,
        )
        brier_scores.append(errors.mean())
    # No evaluated customer survives past the last month, so it has no pairs or AUC and is excluded from the mean.
    assert aucs.index(None) == len(months) - 1
    mean_auc = np.average(
        aucs[:-1],
        weights=-np.diff(
            [1, *(kaplan_meier_survival(eval_pdf, month) for month in months[:-1])]
        ),
    )
    integrated_brier = np.trapezoid(brier_scores, months) / np.ptp(months)

    plan = grading.EvaluationPlan.of(Timeline.of(risks))
    predictions_df = risks.withColumn(
        "survival", array(*(exp(-month * exp("risk") / 60) for month in plan.months))
    )
    assert_rows(
        grading.auc_over_time(risks, plan),
        [(point, *pair, mean_auc) for point, pair in enumerate(zip(months, aucs), 1)],
    )
    assert_rows(
        grading.brier_over_time(predictions_df, plan).drop("beats_guessing"),
        [
            (point, *pair, integrated_brier)
            for point, pair in enumerate(zip(months, brier_scores), 1)
        ],
    )


def test_metrics_are_empty_without_churn_events(risks):
    censored_df = risks.where("churn = 0").withColumn("survival", array())
    plan = grading.EvaluationPlan.of(Timeline.of(censored_df))
    assert (
        grading.auc_over_time(censored_df, plan).isEmpty()
        and grading.brier_over_time(censored_df, plan).isEmpty()
    )
    assert_rows(grading.concordance(censored_df), [(0, 0, 0, None)])


def test_tied_risk_scores_share_a_risk_group(spark, risks, customers, tmp_path):
    quartiles = np.quantile(customers.risk, [0.25, 0.5, 0.75]).searchsorted(
        customers.risk
    )
    expected = [
        (
            curves.RISK_GROUPS[quartile],
            len(group),
            group.churn.mean(),
            group.tenure.mean(),
            kaplan_meier_survival(group, 12),
        )
        for quartile, group in customers.groupby(quartiles)
    ]
    assert_rows(
        jobs.report_risk_groups(risks, JobOutputs(spark, str(tmp_path))).drop(
            "overlaps_next"
        ),
        expected,
    )


def test_churn_rate_increases_across_cox_risk_groups(spark, small_data):
    groups = (
        jobs.cox_risk_strata(spark, small_data)
        .toPandas()
        .set_index("risk_group")
        .loc[list(curves.RISK_GROUPS)]
    )
    assert groups.churn_rate.is_monotonic_increasing and np.ptp(groups.customers) <= 1


def test_all_three_models_beat_chance_on_held_out_customers(
    spark, medium_data, tmp_path
):
    models = (
        jobs.survival_model_comparison(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index("model")
    )
    assert models.test_c.min() > 0.7 and models.index[models.is_best].tolist() == [
        models.test_c.idxmax()
    ]
    assert models.integrated_brier[["cox", "forest"]].between(
        0, 0.2
    ).all() and np.isnan(models.integrated_brier["ranker"])
    assert abs(models.test_rows - 0.3 * models.customers).max() <= 1
    assert (
        JobOutputs(spark, str(tmp_path))
        .read("auc_over_time")
        .toPandas()
        .groupby("model")
        .mean_auc.min()
        .gt(0.7)
        .sum()
        == 3
    )
