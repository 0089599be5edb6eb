import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import jobs
from marketloom.llm.repeats import remove_repeated_passages
from marketloom.llm.suffix_sort import HashedText, suffix_array
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from tests.support import assert_rows


def assert_matches_reference(spark, rows, min_bytes, **options):
    expected = [
        (
            row[0],
            len((row[1] or "").encode()),
            [{"start": start, "end": end} for start, end in spans],
            deduplicated,
        )
        for row, (spans, deduplicated) in zip(
            rows, plain.remove_duplicate_spans([row[1] for row in rows], min_bytes)
        )
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), min_bytes, **options), expected
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
    st.integers(1, 200),
)
def test_hash_based_mergesort_sorts_each_bucket_lexicographically(
    values, depth, bucket_size
):
    content = bytes(values)
    suffixes = np.arange(len(values) - depth + 1)
    actual = HashedText(np.frombuffer(content, np.uint8), depth).mergesort(
        suffixes, suffixes // bucket_size
    )
    assert actual.tolist() == sorted(
        suffixes,
        key=lambda start: (start // bucket_size, content[start : start + depth]),
    )


def test_suffix_array_handles_hash_collisions():
    # A Thue-Morse word and its complement have equal polynomial hashes modulo 2**64, regardless of the base.
    word = np.array([i.bit_count() % 2 for i in range(2048)], np.uint8)
    content = np.concatenate([word, 1 - word, word])
    suffixes = np.array([0, 2048, 4096])
    assert (
        HashedText(content, 2048).common_extensions(suffixes[:1], suffixes[1:2]) == 2048
    )
    order, ties = suffix_array(content, suffixes, np.zeros(3, int), 2048)
    assert (order.tolist(), ties.tolist()) == ([0, 4096, 2048], [True, False])


def test_edge_case_documents_match_reference(spark):
    assert_matches_reference(spark, make_edge_case_rows(), 400)


def test_handles_empty_corpus(spark):
    assert_matches_reference(spark, [], 400)


def test_min_bytes_is_exact_and_matches_respect_document_boundaries(spark, tmp_path):
    at_threshold, below_threshold, split_passage = (
        random.Random(size).randbytes(size).hex()[:size] for size in (400, 399, 600)
    )
    texts = [
        f"<{at_threshold}>",
        f"é{at_threshold}é{below_threshold}!",
        f"({below_threshold})",
        split_passage[:300],
        split_passage[300:],
        split_passage,
        "y" * 400,
        "z" * 401,
    ]
    texts += [
        generate_text(1, 9000),
        generate_text(1, 9000)[30_000:36_000],
        "ha " * 30_000,
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (text, (spans, deduplicated)) in enumerate(
            zip(texts, plain.remove_duplicate_spans(texts, 400))
        )
    ]
    assert [row[2] for row in expected[:8]] == [400, 400, 0, 0, 0, 0, 0, 401]
    assert_rows(
        jobs.report_repeated_passages(
            spark, write_corpus(spark, tmp_path, rows_of(texts))
        ),
        expected,
    )


@pytest.mark.parametrize("min_bytes", [12, 40])
def test_finds_all_matches_in_skewed_buckets(spark, large_tables, min_bytes):
    rng = random.Random(min_bytes)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(12)))

    texts = [
        generate_noise()
        + "a passage that all texts share, whole"[: min_bytes - 4]
        + generate_noise()
        for _ in range(400)
    ]
    assert_matches_reference(
        spark,
        rows_of(texts) + rows_of(texts)[:1] * 200,
        min_bytes,
        bucket_bytes=60 * min_bytes,
    )


def test_rejects_min_bytes_below_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_passages(documents(spark, []), 7)
