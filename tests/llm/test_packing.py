import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import jobs, packing
from marketloom.llm.packing_plan import SubsetSumIndex, plan_sequences
from marketloom.llm.tokens import Vocabulary
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from tests.support import as_tuples, assert_rows, table

examples = settings(deadline=None, database=None, derandomize=True)


def count_packed_sequences(lengths, capacity):
    patterns = plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            0
            <= pattern.gap
            == capacity - sum(length * copies for length, copies in pattern.runs)
        )
        for length, copies in pattern.runs:
            packed_counts[length] += copies * pattern.sequences
    assert packed_counts == Counter(lengths)
    return sum(pattern.sequences for pattern in patterns)


def assert_contiguous(assignments, capacity):
    for _, pieces in assignments.sort_values("offset").groupby("sequence_id"):
        assert (
            pieces.offset == pieces.length.cumsum() - pieces.length
        ).all() and pieces.length.sum() <= capacity


@examples
@given(st.lists(st.integers(1, 20), min_size=1, max_size=14), st.integers(0, 6))
def test_subset_sum_index_matches_brute_force_after_removals(lengths, num_removed):
    index = SubsetSumIndex(np.bincount(lengths, minlength=21))
    remaining = lengths[num_removed:]
    for length in lengths[:num_removed]:
        index.add(length, -1)
    for gap in range(21):
        sizes = [
            size
            for size in range(4)
            if any(sum(subset) == gap for subset in combinations(remaining, size))
        ]
        actual = index.complement(gap)
        assert (
            (len(actual), sum(actual)) == (sizes[0], gap)
            and Counter(actual) <= Counter(remaining)
            if sizes
            else not actual
        )


@examples
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_plan_assigns_each_piece_exactly_once(lengths):
    assert (
        count_packed_sequences(lengths, 30)
        <= 11 / 9 * plain.best_fit_decreasing(lengths, 30) + 1
    )


def test_exact_complements_outperform_best_fit_decreasing():
    lengths = [51, 27, 26, 23, 23] * 60
    assert (
        count_packed_sequences(lengths, 100),
        plain.best_fit_decreasing(lengths, 100),
    ) == (90, 110)


def test_falls_back_to_shorter_pieces_without_exact_complement():
    assert count_packed_sequences([3000, 1024] * 1000, 4096) == 1000


@pytest.mark.parametrize("typical", [40, 600])
def test_lognormal_lengths_pack_with_minimal_padding(typical):
    lengths = (
        np.random.default_rng(0)
        .lognormal(math.log(typical), 1, 50_000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    assert count_packed_sequences(lengths, 4096) <= 1.001 * sum(lengths) / 4096 + 1


def test_splits_and_packs_edge_case_documents(spark, tmp_path, many_partitions):
    rows = make_edge_case_rows()
    assignments = jobs.report_sequence_packing(
        spark, write_corpus(spark, tmp_path, rows)
    )
    expected = [
        (
            row[0],
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            plain.checksum(ids[start : start + 4096]),
        )
        for row, ids in zip(
            rows,
            plain.token_ids(
                Vocabulary.load(*jobs.PACKING_VOCABULARY), [row[1] for row in rows]
            ),
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_rows(assignments.drop("sequence_id", "offset"), expected)
    assert_contiguous(assignments.toPandas(), 4096)


def test_empty_corpus_produces_empty_report(spark, tmp_path):
    assert jobs.report_sequence_packing(
        spark, write_corpus(spark, tmp_path, [])
    ).isEmpty()


def test_assignment_ignores_row_order_preserves_columns_and_handles_skew(
    spark, many_partitions
):
    rows = [(i, 7 if i % 3 else 1 + i % 32, "own", -1) for i in range(600)]
    pieces = table(spark, "rank long, length int, row string, offset int", rows)
    assignments = packing.assign_to_sequences(pieces, 32)
    assert_rows(assignments.drop("sequence_id", "offset"), [row[:3] for row in rows])
    assert_rows(
        packing.assign_to_sequences(pieces.orderBy("length"), 32),
        as_tuples(assignments),
    )
    assert_contiguous(assignments.toPandas(), 32)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 32"):
        packing.assign_to_sequences(table(spark, "length int", [(length,)]), 32)


def test_sequences_contain_each_document_at_its_offset(spark):
    vocabulary = Vocabulary.load(*jobs.PACKING_VOCABULARY)
    texts = [generate_text(i, i) for i in range(30)]
    assignments = packing.assign_to_sequences(
        packing.split_into_pieces(documents(spark, rows_of(texts)), vocabulary, 128),
        128,
    )
    tokens_by_doc = {
        doc_id: sequence.token_ids[start:end]
        for sequence in packing.assemble_sequences(assignments).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    }
    assert tokens_by_doc == dict(enumerate(plain.token_ids(vocabulary, texts)))
