from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketloom.functions import (
    accuracy,
    boxes,
    dates,
    labels,
    numeric,
    statistics,
    text,
)
from tests.support import assert_rows, table


def evaluate_expression(spark, expression, schema, rows):
    df = table(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [value for (value,) in df.select(expression).collect()]


def test_good_friday_handles_earliest_latest_and_special_case_dates(spark):
    expected = [
        date(1818, 3, 20),
        date(1943, 4, 23),
        date(1954, 4, 16),
        date(1981, 4, 17),
        date(2010, 4, 2),
        date(2011, 4, 22),
        date(2024, 3, 29),
    ]
    assert (
        evaluate_expression(
            spark,
            dates.good_friday(col("year")),
            "year int",
            [day.year for day in expected],
        )
        == expected
    )


def test_round_to_cents_rounds_half_up_despite_floating_point_error(spark):
    assert evaluate_expression(
        spark,
        numeric.round_to_cents("x"),
        "x double",
        [1.0049999999999, 1.0050000000001, -1.005],
    ) == [1.01, 1.01, -1.01]


@pytest.mark.parametrize("count", [0, 1, 7, 8])
def test_bucket_index_matches_numpy_searchsorted(spark, count):
    values = np.arange(-1, 9, 0.5).tolist()
    actual = evaluate_expression(
        spark, numeric.bucket_index(col("x"), range(count)), "x double", values
    )
    assert actual == np.arange(count).searchsorted(values, "right").tolist()


def test_bucket_label_assigns_boundary_values_to_lowest_matching_bucket(spark):
    label_expr = labels.bucket_label(col("x"), [1, 1, 3], ["a", "b", "c", "d"])
    assert evaluate_expression(spark, label_expr, "x int", [0, 1, 2, 3, 4, None]) == [
        "a",
        "a",
        "c",
        "c",
        "d",
        None,
    ]


def test_deterministic_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples = (
        spark.range(4000)
        .select(
            numeric.deterministic_uniform(1, "id"),
            numeric.deterministic_uniform(2, "id"),
        )
        .toPandas()
        .to_numpy()
    )
    assert np.histogram(samples[:, 0], 4, (0, 1))[0] == pytest.approx(
        [1000] * 4, abs=100
    )
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.05


def test_correlation_with_a_constant_is_null(spark):
    df = table(
        spark,
        "a double, b double, c double",
        [(1.0, 0.1, 3.0), (2.0, 0.1, 1.0), (3.0, 0.1, -1.0)],
    )
    assert_rows(
        df.agg(statistics.correlation("a", "b"), statistics.correlation("a", "c")),
        [(None, -1.0)],
    )


def test_text_helpers(spark):
    assert evaluate_expression(
        spark, text.strip_whitespace(col("x")), "x string", ["\u00a0 a b\t\n"]
    ) == ["a b"]
    assert evaluate_expression(
        spark,
        text.parse_finite_number(col("x")),
        "x string",
        ["1e2", "1d", "NaN", "1e999", "3."],
    ) == [100, None, None, None, 3]
    assert evaluate_expression(
        spark, text.humanise_name("x"), "x string", ["gender_Male", "WebVisitsMonth"]
    ) == [
        "gender Male",
        "Web Visits Month",
    ]


def test_percentage_errors_skip_non_positive_actuals(spark):
    df = table(
        spark,
        "actual double, forecast double",
        [(100.0, 90.0), (0.0, 20.0), (-10.0, -10.0)],
    )
    mse = 500 / 3
    assert_rows(
        df.agg(*accuracy.error_metrics()),
        [(10.0, mse, mse**0.5, 10.0, 1 - 500 / 7400, 3.0)],
    )


def test_iou_of_identical_disjoint_shifted_and_empty_boxes(spark):
    box_type = "struct<x1: double, y1: double, x2: double, y2: double>"
    square = (0.0, 0.0, 10.0, 10.0)
    empty_box = (1.0, 1.0, 1.0, 1.0)
    pairs = [
        (square, square),
        (square, (20.0, 20.0, 30.0, 30.0)),
        (square, (5.0, 0.0, 15.0, 10.0)),
        (empty_box, empty_box),
    ]
    assert evaluate_expression(
        spark,
        boxes.intersection_over_union(col("a"), col("b")),
        f"a {box_type}, b {box_type}",
        pairs,
    ) == [1, 0, 1 / 3, 0]
