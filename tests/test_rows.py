import numpy as np
import pytest

from marketloom.plans.rows import jobs, sql
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


@pytest.mark.parametrize("compute", [None, np.mean], ids=["built in", "own function"])
def test_row_means_ignore_non_finite_values(spark, odd_data, compute):
    means = jobs.row_means(spark, odd_data, compute).toArrow()
    assert_rows(
        means, [(1, 3, 3.0), (2, 0, None), (3, 0, None), (4, 1, -3.0), (5, 0, None)]
    )
    assert_matches_sql(means, sql.ROW_MEANS, odd_data)


def test_builtin_row_means_avoid_python_udf_and_shuffle(spark, odd_data):
    plan = get_physical_plan(jobs.row_means(spark, odd_data))
    assert "Python" not in plan and "Exchange" not in plan


def test_bytes_per_host(spark, odd_data):
    hosts = jobs.page_bytes(spark, odd_data).toArrow()
    assert_rows(hosts, [("a.example", 2, 1, 2), (None, 3, 0, 4)])
    assert_matches_sql(hosts, sql.BYTES_PER_HOST, odd_data)
