from collections import Counter

import corpus_pipeline
from marketloom.llm import jobs
from marketloom.llm.packing import assemble_sequences
from marketloom.llm.tokens import Vocabulary
from marketloom.runtime import store
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from tests.support import as_tuples

# Synthetic data: labelled low-quality and clean texts, an unlabelled low-quality text, a near-duplicate and an
# email address.
LABELLED_ROWS = [
    (
        100 + n,
        generate_text(100 + n, 80).replace(" ", " | " if n % 3 == 0 else " "),
        "en",
        "web",
        0,
    )
    for n in range(45)
]
LABELS = [(100 + n, int(n % 3 > 0), 0) for n in range(45)]
INJECTED_ROWS = [
    (200, generate_text(200, 80).replace(" ", " | "), "en", "web", 0),
    (201, generate_text(201, 2000), "en", "web", 0),
    (202, generate_text(201, 2000) + "ba", "en", "web", 0),
    (203, generate_text(203, 80) + "someone@example.org", "en", "web", 0),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = make_edge_case_rows() + LABELLED_ROWS + INJECTED_ROWS
    data_dir = write_corpus(spark, tmp_path, rows, LABELS)
    docs = documents(spark, rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = store(stage(spark, docs, data_dir))
        results.append(as_tuples(docs))
    filtered, deduplicated, redacted, mixed, packed = results

    def count_ids(stage_rows):
        return Counter(row[0] for row in stage_rows)

    assert count_ids(rows) - count_ids(filtered) == Counter(
        [None, 30, 31, 32, 33, 34, 200, *range(100, 145, 3)]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([0, 20, 20, 202])
    assert [
        row[0] for row in redacted if row[1] not in {row[1] for row in deduplicated}
    ] == [203]
    assert count_ids(redacted) == count_ids(deduplicated) and all(
        row[4] == len(row[1]) and "@" not in row[1] for row in redacted
    )
    assert set(mixed) <= set(redacted) and len(mixed) > len(redacted)
    encoded = plain.token_ids(
        Vocabulary.load(*jobs.PACKING_VOCABULARY), [row[1] for row in mixed]
    )
    assert Counter((row[0], row[4]) for row in packed) == Counter(
        (row[0], plain.checksum(tokens[start : start + 4096]))
        for row, tokens in zip(mixed, encoded)
        for start in range(0, len(tokens), 4096)
    )


def test_assembles_sequences_from_final_stage_output_alone(spark, tmp_path):
    texts = [generate_text(i, 100 + 40 * i) for i in range(6)]
    packed = corpus_pipeline.pack(
        spark, documents(spark, rows_of(texts)), str(tmp_path)
    )
    tokens_by_doc = {}
    for row in assemble_sequences(packed).collect():
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            tokens_by_doc[doc_id] = row.token_ids[start:end]
    assert tokens_by_doc == dict(
        enumerate(plain.token_ids(Vocabulary.load(*jobs.PACKING_VOCABULARY), texts))
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]
