import json
import random
from dataclasses import replace
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import jobs, tokens
from marketloom.llm.token_store import StorageLayout, TokenStore
from marketloom.llm.tokens import Vocabulary
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from tests.support import as_tuples, assert_rows, get_physical_plan

TEXT_FRAGMENTS = [
    *"     \n\t  \x1c\x85\x00aZ9'.,\né́Σİ中😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
    "12",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(*jobs.STORE_VOCABULARY)


def encode(vocabulary, *batches):
    encoded = vocabulary.encode(
        (pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches),
        {},
    )
    return [
        ids for _, batch_token_ids in encoded for ids in batch_token_ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "choice",
    [jobs.STORE_VOCABULARY, jobs.PACKING_VOCABULARY],
    ids=lambda choice: choice[0],
)
def test_per_word_encoding_matches_full_text_encoding(choice, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 15_000)
    monkeypatch.setattr(tokens, "_SLOT_BITS", 9)
    vocabulary = Vocabulary.load(*choice)
    rng = random.Random(0)
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
        for _ in range(4)
    ]
    batches += [[""], [f"one{tokens._SEPARATOR} two", "\x02", "\x01"]]
    assert encode(vocabulary, *batches) == plain.token_ids(
        vocabulary, list(chain(*batches))
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    definition = json.loads(vocabulary.definition) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    prepend_vocabulary = replace(vocabulary, definition=json.dumps(definition))
    assert encode(prepend_vocabulary, ["one two", "", "three"]) == plain.token_ids(
        prepend_vocabulary, ["one two", "", "three"]
    )


def test_special_tokens_can_be_encoded_as_text(vocabulary):
    assert encode(vocabulary, ["<|endoftext|>"]) == [[50256, 0]]
    assert (
        50256
        not in encode(replace(vocabulary, special_as_text=True), ["<|endoftext|>"])[0]
    )


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, many_partitions
):
    rows = make_edge_case_rows()
    report_df = jobs.token_store_round_trip(spark, write_corpus(spark, tmp_path, rows))
    encoded = plain.token_ids(vocabulary, [row[1] for row in rows])
    assert_rows(
        report_df.drop("start"),
        [(row[0], len(ids), plain.checksum(ids)) for row, ids in zip(rows, encoded)],
    )
    doc_ids, starts, lengths, _ = zip(
        *sorted(as_tuples(report_df), key=lambda row: row[1])
    )
    assert starts == (0, *accumulate(lengths[:-1])) and doc_ids == (
        None,
        None,
        *sorted(doc_ids[2:]),
    )


def test_empty_corpus_creates_empty_store(spark, tmp_path, vocabulary):
    token_store = TokenStore.write(documents(spark, []), str(tmp_path), vocabulary)
    assert (
        token_store.documents().isEmpty() and token_store.token_range(0, 10).isEmpty()
    )


@pytest.mark.parametrize(
    ("encoding", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(
    spark, tmp_path, vocabulary, encoding, used
):
    texts = [generate_text(i, 200) for i in range(300)]
    layout = StorageLayout(
        encoding, row_group_bytes=40_000, page_bytes=8_000, page_documents=8
    )
    token_store = TokenStore.write(
        documents(spark, rows_of(texts)[::-1]), str(tmp_path), vocabulary, layout
    )
    file_metadata = [
        pq.read_metadata(path)
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert len(row_groups) > len(file_metadata) and all(
        used in group.column(4).encodings for group in row_groups
    )
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(
        first.column(0).statistics.max < second.column(0).statistics.min
        for first, second in pairwise(row_groups)
    )
    assert pq.read_table(tmp_path / "tokens")[
        "token_ids"
    ].to_pylist() == plain.token_ids(vocabulary, texts)

    document_df = token_store.documents().filter("doc_id = 77")
    assert document_df.first().token_ids == plain.token_ids(vocabulary, [texts[77]])[0]
    assert "EqualTo(doc_id,77)" in get_physical_plan(
        document_df
    ) and "token_ids" not in get_physical_plan(document_df.drop("token_ids"))


def test_reads_arbitrary_token_ranges(spark, tmp_path, vocabulary, many_partitions):
    texts = [generate_text(i, 30) for i in range(60)]
    TokenStore.write(documents(spark, rows_of(texts)), str(tmp_path), vocabulary)
    token_store = TokenStore.open(spark, str(tmp_path))
    token_stream = list(chain(*plain.token_ids(vocabulary, texts)))
    assert token_store.shards.count() > 4
    for start, end in [
        (0, 1),
        (500, 2500),
        (700, 700),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        chunks = token_store.token_range(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
            start:end
        ]


def test_rejects_unknown_encoding():
    with pytest.raises(ValueError, match="unknown encoding"):
        StorageLayout("plain").writer_options()
