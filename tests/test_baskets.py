import random
from collections import Counter
from itertools import combinations

import pytest

from marketloom.operators.baskets import itemsets
from marketloom.plans.baskets import jobs, sql
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.stored import JobOutputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    get_job_test_id,
    table,
)

SQL_PARITY_CASES = [
    (jobs.basket_frequent_itemsets, sql.FREQUENT_SETS),
    (jobs.basket_rules, sql.ASSOCIATION_RULES),
    (jobs.basket_suggestions, sql.SUGGESTIONS),
    (jobs.basket_rule_network, sql.RULE_NETWORK),
]


@pytest.fixture
def five_baskets(tmp_path):
    lines = [
        (member_id, "01-01-2024", item)
        for member_id in range(4)
        for item in ("milk", "bread")
    ]
    return write_input_tables(
        tmp_path / "data", basket_lines=[*lines, (4, "01-01-2024", "soda")]
    )


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_itemsets_up_to_size_four_match_brute_force_when_long_baskets_are_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(itemsets, "LONG_BASKET", 5)
    rng = random.Random(1)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 9))) for _ in range(100)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(basket, size)
    )
    lines_df = table(
        spark,
        get_table_schema("basket_lines"),
        [
            (member_id, "day", item)
            for member_id, items in enumerate(baskets)
            for item in items
        ],
    )
    # In floating point, 0.14 * 100 is slightly greater than 14.
    actual = itemsets.find_frequent_itemsets(lines_df, min_support=0.14, max_size=4)
    assert 14 in counts.values()
    assert_rows(
        actual.counts,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 14],
    )


def test_published_rules_include_readable_text_and_source(
    spark, five_baskets, tmp_path
):
    jobs.basket_rules(
        spark,
        five_baskets,
        str(tmp_path),
        min_support=0.1,
        min_confidence=0.5,
        source="till 3",
    )
    assert_rows(
        JobOutputs(spark, str(tmp_path))
        .read("basket_rules")
        .select("rule", "support", "confidence", "lift", "source"),
        [
            ("milk → bread", 0.8, 1.0, 1.25, "till 3"),
            ("bread → milk", 0.8, 1.0, 1.25, "till 3"),
        ],
    )


def test_popular_items_report_support_as_one_in_n_baskets(
    spark, five_baskets, tmp_path
):
    jobs.basket_frequent_itemsets(spark, five_baskets, str(tmp_path), max_size=1)
    popular_items_df = JobOutputs(spark, str(tmp_path)).read("popular_items")
    assert_rows(
        popular_items_df, [("bread", 0.8, 1), ("milk", 0.8, 1), ("soda", 0.2, 5)]
    )


def test_rule_network_is_empty_for_empty_input(spark, empty_data):
    assert jobs.basket_rule_network(spark, empty_data).isEmpty()
