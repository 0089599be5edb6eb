"""Tests for PII detection and redaction. All names, addresses, card numbers and phone numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

from marketloom.llm import jobs
from marketloom.llm.pii import RedactionPolicy, find_pii, sanitise
from marketloom.llm.pii_patterns import find_mentions, make_name_detector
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

TEXT_FRAGMENTS = [*"  ..--@@++()_%aé😀\n019", "255", "256", "007", "a@b.c", "1.2.3.4"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010-9999"]


def collect_pii_spans(spark, texts):
    mentions = table(spark, "text string", [(text,) for text in texts]).select(
        find_mentions(col("text"))
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for (spans,) in as_tuples(mentions)
    ]


def sanitise_texts(spark, texts, policy=RedactionPolicy()):
    return [
        row.text
        for row in sanitise(documents(spark, rows_of(texts)), policy)
        .orderBy("doc_id")
        .collect()
    ]


def test_linear_time_patterns_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [
        "a@b.c_d@e.f",
        "4111111111111111@1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "999.2.3.4.5",
        "+00000000000000",
    ]
    assert collect_pii_spans(spark, texts) == [
        plain.find_pii_spans(text) for text in texts
    ]


def test_scales_to_pathological_inputs_and_many_matches(spark):
    long_texts = [
        "1" * 500_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 500_000,
        "1-" * 200_000,
        "x@y" + ".z" * 200_000,
    ]
    *long_text_spans, repeated_email_spans = collect_pii_spans(
        spark, [*long_texts, "😀 a@b.c " * 30_000]
    )
    assert long_text_spans == [[], [], [], [], [("email", 0, 400_003)]]
    assert repeated_email_spans == [
        ("email", start, start + 5) for start in range(2, 240_000, 8)
    ]


def test_flags_exactly_the_terms_that_reach_disclosure_threshold(spark, large_tables):
    rng = random.Random(1)
    policy = RedactionPolicy(max_disclosure=0.71)
    texts = [generate_text(i, 20, 300) for i in range(90)]
    texts[:30] = [
        f"{text[:60]} u{rng.randrange(9)}@example.org {text[60:]}"
        for text in texts[:30]
    ]
    entities = [re.search(r"u\d@example.org", text) for text in texts]
    terms = [
        list(re.finditer(r"\w+", re.sub(r"u\d@example.org", " " * 14, text)))
        for text in texts
    ]
    pairs_by_doc = [
        {(entity[0], term[0]) for term in doc_terms}
        for entity, doc_terms in zip(entities[:30], terms)
    ]
    cooccurrences = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    entity_doc_freq = Counter(match[0] for match in entities[:30])
    term_doc_freq = Counter(
        term for doc_terms in terms for term in {match[0] for match in doc_terms}
    )

    def is_disclosing(entity, term):
        pmi = math.log(
            cooccurrences[entity, term]
            * 90
            / entity_doc_freq[entity]
            / term_doc_freq[term]
        )
        return pmi >= policy.max_disclosure * math.log(90 / entity_doc_freq[entity])

    disclosing_terms = [
        {term for entity, term in pairs if is_disclosing(entity, term)}
        for pairs in pairs_by_doc
    ]
    expected = [
        (i, *term.span())
        for i in range(30)
        for term in terms[i]
        if term[0] in disclosing_terms[i]
    ]
    spans = find_pii(documents(spark, rows_of(texts)), policy).select(
        "doc_id", inline("spans")
    )
    assert 20 < len(expected) < 150
    assert_rows(spans.where("kind = 'term'").select("doc_id", "start", "end"), expected)


@pytest.mark.parametrize("close", [0, 9])
def test_redacts_name_regardless_of_distance_from_email(spark, close):
    body = "with kind regards " * 20
    texts = [f"Quill mq@example.org {body}"] * close + [
        f"Quill {body}mq@example.org"
    ] * (10 - close)
    redacted = [
        text.replace("Quill", "[REDACTED]").replace("mq@example.org", "[EMAIL]")
        for text in texts
    ]
    assert sanitise_texts(spark, texts + [body] * 90) == redacted + [body] * 90


def test_redacts_terms_for_both_shared_and_single_document_entities(spark):
    body = " and so on" * 20
    texts = [
        f"Quill Zorbex{body} mq@example.org 10.0.0.1 10.0.0.2",
        f"Quill{body} mq@example.org",
    ]
    redacted = [
        f"[REDACTED] [REDACTED]{body} [EMAIL] [IP] [IP]",
        f"[REDACTED]{body} [EMAIL]",
    ]
    assert sanitise_texts(spark, texts + [body] * 20) == redacted + [body] * 20


def test_generalises_disclosing_term_when_sufficient_and_redacts_otherwise(spark):
    clean_texts = ["please write to the market or call"] * 20
    text = f"﻿😀 Write to Marzipan Quill, mq@example.org or +1 555 010 9999{' ' * 200}QUILL"
    redacted = f"﻿😀 Write to mar* [REDACTED], [EMAIL] or [PHONE]{' ' * 200}[REDACTED]"
    assert sanitise_texts(spark, [text, *clean_texts]) == [redacted, *clean_texts]


def test_redacts_custom_named_entities(spark):
    texts = ["treated for Blue Fever with zorbex"] * 3 + [
        "treated for a cold with tea",
        "no blue feverfew",
    ] * 9
    actual = sanitise_texts(
        spark, texts, RedactionPolicy([make_name_detector("illness", ["blue fever"])])
    )
    assert actual == ["treated for [ILLNESS] with [REDACTED]"] * 3 + texts[3:]


def test_entity_in_every_document_has_no_disclosing_terms_and_overlapping_spans_merge(
    spark,
):
    assert sanitise_texts(spark, ["only 4111111111111111@10.0.0.1 here"]) == [
        "only [CARD] here"
    ]


def test_preserves_columns_and_clean_text_in_edge_case_rows(spark):
    pii_rows = [(None, "10.0.0.1", None, None, None)] * 2 + [
        (20, "a@b.c " * 5000, "en", "web", 1)
    ]
    redacted_rows = [(None, "[IP]", None, None, None)] * 2 + [
        (20, "[EMAIL] " * 5000, "en", "web", 1)
    ]
    actual = sanitise(documents(spark, make_edge_case_rows() + pii_rows))
    assert_rows(
        actual, map(add_colliding_columns, make_edge_case_rows() + redacted_rows)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual))


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", "Zyx: 4111111111111111@10.0.0.1 4111111111111112"]],
    ids=len,
)
def test_report_includes_spans_and_digest(spark, tmp_path, texts):
    entity_spans = "email:5:30,card:5:21,ip:22:30"
    empty_digest = hashlib.sha256().hexdigest()
    expected = [(doc_id, 0, 0, 0, 0, empty_digest, "", 0) for doc_id in range(2)]
    expected += [
        (
            2,
            1,
            1,
            1,
            0,
            hashlib.sha256(entity_spans.encode()).hexdigest(),
            f"term:0:3,{entity_spans},term:31:47",
            2,
        )
    ]
    assert_rows(
        jobs.report_pii(spark, write_corpus(spark, tmp_path, rows_of(texts))),
        expected[: len(texts)],
    )
