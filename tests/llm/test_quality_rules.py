import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketloom.llm import jobs
from marketloom.llm.corpus import LABELS_SCHEMA, read_documents, read_labels
from marketloom.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from marketloom.llm.quality_rules import (
    drop_low_quality,
    classify_documents,
    learn_quality_rules,
)
from marketloom.runtime import store
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
    add_colliding_columns,
)
from tests.support import as_tuples, assert_rows, get_physical_plan, table


def fails_base_rules(text):
    n_words, *_, n_repeated = plain.compute_text_stats(text)
    return n_words < 50 or 2 * n_repeated > n_words


def examples(spark, features, labels):
    random_values = np.random.default_rng(9).random(len(labels))
    schema = "features struct<a: double, b: double, c: double>, is_positive boolean, draw double"
    return store(
        table(
            spark, schema, zip(map(tuple, features), map(bool, labels), random_values)
        )
    )


def test_text_stats_and_base_rules_match_reference(spark, tmp_path):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        "".join(rng.choices([*"aab   \n\n\r#|😀 \x01", "1"], k=rng.randrange(60)))
        for _ in range(1500)
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct_words[:49],
            distinct_words,
            distinct_words + ["x"] * 50,
            distinct_words + ["x"] * 51,
        )
    ]
    rows = make_edge_case_rows() + rows_of([*texts, "ha " * 100_000])
    expected = [
        (
            row[0],
            *plain.compute_text_stats(row[1]),
            fails_base_rules(row[1]),
            not fails_base_rules(row[1]),
            None,
        )
        for row in rows
    ]
    assert_rows(
        jobs.report_quality_filter(spark, write_corpus(spark, tmp_path, rows)), expected
    )


def test_learns_conjunction_and_second_rule_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6000, 3))
    true_labels = (features[:, 0] > 0.3) & (features[:, 1] <= -0.2) | (
        features[:, 2] > 0.85
    )
    model = learn_decision_list(
        examples(spark, features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.03))
    )
    prediction = model.first_match(col("features")).isNotNull()
    assert (
        examples(spark, features[4000:], true_labels[4000:])
        .where(prediction != col("is_positive"))
        .count()
        < 40
    )
    assert 2 <= len(model.rules) <= 4
    assert any(
        {condition.feature for condition in rule.conditions} >= {"a", "b"}
        for rule in model.rules
    )


def test_learns_no_rules_from_random_labels(spark):
    rng = np.random.default_rng(2)
    assert (
        learn_decision_list(
            examples(spark, rng.normal(size=(6000, 3)), rng.random(6000) < 0.2)
        ).rules
        == ()
    )


def test_first_match_follows_rule_order_and_never_matches_null_or_nan(spark):
    high_a = Condition("a", True, 1.0)
    low_b = Condition("b", False, 0.5)
    model = DecisionList((Rule((high_a, low_b)), Rule((high_a,))))
    examples_df = examples(
        spark, [(2, 0.5, 0), (2, None, 0), (1, 0, 0), (math.nan, 0, 0)], [False] * 4
    )
    matches_df = examples_df.select(model.first_match(col("features")))
    assert_rows(matches_df, [("a > 1.0 AND b <= 0.5",), ("a > 1.0",), (None,), (None,)])


def test_drop_low_quality_applies_learned_rules_and_preserves_columns(spark):
    texts = [
        generate_text(100 + i, 80).upper() if i % 3 == 0 else generate_text(100 + i, 80)
        for i in range(90)
    ]
    rows = [(1000 + doc_id, *rest) for doc_id, *rest in rows_of(texts)]
    labels = [(1000 + i, int(i % 3 > 0), None) for i in range(45)] * 2 + [
        (None, 0, 0),
        (1, None, 0),
    ]
    documents_df = documents(spark, rows + make_edge_case_rows())
    filtered_df = drop_low_quality(
        documents_df,
        learn_quality_rules(documents_df, table(spark, LABELS_SCHEMA, labels)),
    )
    assert_rows(
        filtered_df,
        [
            add_colliding_columns(row)
            for row in rows + make_edge_case_rows()
            if not (fails_base_rules(row[1]) or row[1].isupper())
        ],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(filtered_df))


def test_learned_rules_generalize_to_held_out_documents(spark, medium_data):
    documents_df = read_documents(spark, medium_data)
    labels_df = read_labels(spark, medium_data)
    predictions_df = classify_documents(
        documents_df, learn_quality_rules(documents_df, labels_df.where("doc_id < 500"))
    )
    held_out = as_tuples(
        predictions_df.where("doc_id >= 500 AND NOT base_failed").join(
            labels_df, "doc_id"
        )["kept", "quality"]
    )
    assert {quality for _, quality in held_out} == {0, 1}
    assert np.mean([prediction == quality for prediction, quality in held_out]) > 0.98


@pytest.mark.parametrize("labels", [[], [(1, 0, 0)]], ids=len)
def test_handles_empty_corpus(spark, tmp_path, labels):
    assert jobs.report_quality_filter(
        spark, write_corpus(spark, tmp_path, [], labels)
    ).isEmpty()
