import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import jobs, kneser_ney, short_ids
from marketloom.llm.corpus import LABELS_SCHEMA, read_labels
from marketloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_trigram_model,
)
from marketloom.llm.ngram_blocks import BlockCodec, sum_by_key, trigrams
from marketloom.llm.perplexity import (
    apply_perplexity_threshold,
    compute_perplexities,
    filter_trusted_documents,
)
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from tests.support import as_tuples, assert_rows, table


def get_word_ids(text):
    return trigrams(pa.array([text or ""]))[3][1:-1].tolist()


def fit_reference_model(train_texts):
    """Return a reference perplexity function that operates on words rather than word ids.

    The vocabulary consists of the training words plus the end and unknown tokens.
    """
    lowercased = [(text or "").lower() for text in train_texts]
    perplexity = plain.fit_kneser_ney(
        lowercased, len({word for text in lowercased for word in plain.words(text)}) + 2
    )
    return lambda text: perplexity((text or "").lower())


def test_word_ids_depend_on_every_byte_but_ignore_case():
    distinct_words = [
        "a",
        "a\x00",
        "été",
        "é\u00a0té",
        *("x" * i + "y" + "x" * (19 - i) for i in range(20)),
    ]
    assert get_word_ids(" ".join(distinct_words)) == get_word_ids(
        "\t\r\n".join(distinct_words).upper() + " "
    )
    assert len(set(get_word_ids(" ".join(distinct_words)))) == len(distinct_words)


def test_word_ids_are_unique_for_over_a_million_words():
    assert (
        len(set(get_word_ids(" ".join(f"word{i}" for i in range(1_200_000)))))
        == 1_200_000
    )


def test_oov_words_do_not_collide_with_training_words(spark):
    # Synthetic data: a large training vocabulary and a set of out-of-vocabulary (OOV) words.
    train_texts = [
        " ".join(f"w{doc_id}x{i}" for i in range(1000)) for doc_id in range(50)
    ]
    oov_words = [f"zq{i}" for i in range(500)]
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=150_000, passes=1
    )
    actual = (
        compute_perplexities(documents(spark, rows_of(oov_words)), model, passes=1)
        .toPandas()
        .perplexity
    )
    assert actual.nunique() == 1 and actual.tolist() == pytest.approx(
        [fit_reference_model(train_texts)("zq")] * 500, rel=1e-5
    )


def test_blocks_encode_frequent_words_compactly(spark):
    # Synthetic data: each text is a different permutation of the same 5,000 words.
    rng = np.random.default_rng(3)
    train_texts = [" ".join(f"w{i}" for i in rng.permutation(5000)) for _ in range(8)]
    blocks = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=80_000, passes=1
    ).trigrams.collect()
    assert len(blocks) == 6 and max(len(block.words) for block in blocks) < 2 * 5000


def test_slot_collisions_do_not_merge_word_counts(spark, monkeypatch):
    monkeypatch.setattr(short_ids, "SLOT_BITS", 4)
    train_texts = [generate_text(i, 200, vocabulary=300) for i in range(10)]
    texts = [train_texts[0], generate_text(50, 500, vocabulary=600)]
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=5000, passes=1
    )
    actual = (
        compute_perplexities(documents(spark, rows_of(texts)), model, passes=1)
        .orderBy("doc_id")
        .toPandas()
    )
    assert actual.perplexity.tolist() == pytest.approx(
        [*map(fit_reference_model(train_texts), texts)], rel=1e-5
    )


def test_small_vocabulary_uses_fewer_shards_than_trigrams(spark):
    train_texts = [generate_text(i, 200, vocabulary=300) for i in range(20)]
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=3000, passes=1
    )
    assert model.shards > 4 and model.words.count() == 1


def test_matches_reference_with_fewer_word_shards_than_trigram_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "WORDS_PER_SHARD", 110)
    train_texts = [generate_text(i, 200, vocabulary=300) for i in range(20)]
    texts = [train_texts[0], generate_text(50, 500, vocabulary=600)]
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=3000, passes=1
    )
    actual = (
        compute_perplexities(documents(spark, rows_of(texts)), model, passes=1)
        .orderBy("doc_id")
        .toPandas()
    )
    assert 1 < model.word_shards < model.shards
    assert actual.perplexity.tolist() == pytest.approx(
        [*map(fit_reference_model(train_texts), texts)], rel=1e-5
    )


def test_sum_by_key_sorts_and_counts_mixed_short_ids_and_hashes():
    word_ids = np.array([-(2**63), -5, 0, 1, 7, 2**20 - 1, 2**20, 2**20 + 1, 2**63 - 1])
    keys = np.random.default_rng(0).choice(word_ids, (3, 10_000))
    actual = sum_by_key(keys, np.ones(10_000, np.int64))
    expected = np.unique(keys, axis=1, return_counts=True)
    assert all(map(np.array_equal, actual, expected))


def test_sum_by_key_sorts_keys_with_millions_of_distinct_words():
    keys = np.arange(3 * 750_000).reshape(-1, 3).T
    assert np.array_equal(sum_by_key(keys[:, ::-1], np.ones(750_000))[0], keys)


def test_codec_skips_all_zero_byte_planes():
    codec = BlockCodec()
    sums = np.zeros((200_000, 7), np.int64)
    assert np.array_equal(codec.unpack(codec.pack(sums), (np.int64, 7)), sums)
    sums[5, 3] = 2**40
    packed = codec.pack(sums)
    assert (
        np.array_equal(codec.unpack(packed, (np.int64, 7)), sums) and len(packed) < 100
    )


def test_sum_by_key_sorts_and_counts_hashes_differing_only_in_low_bits():
    word_ids = np.add.outer([-(2**62), 2**62], np.arange(5)).ravel()
    keys = np.random.default_rng(1).choice(word_ids, (3, 5000))
    actual = sum_by_key(keys, np.ones(5000, np.int64))
    expected = np.unique(keys, axis=1, return_counts=True)
    assert all(map(np.array_equal, actual, expected))


def test_matches_reference_with_empty_shards(spark):
    train_texts = ["aaaa bbbb", "aaaa"]
    texts = ["aaaa bbbb", "bbbb aaaa cccc", generate_text(1, 100)]
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=1, passes=1
    )
    actual = (
        compute_perplexities(documents(spark, rows_of(texts)), model, passes=1)
        .orderBy("doc_id")
        .toPandas()
    )
    assert actual.perplexity.tolist() == pytest.approx(
        [*map(fit_reference_model(train_texts), texts)], rel=1e-5
    )


def test_sharded_scores_match_reference_on_edge_case_rows(spark):
    train_texts = [generate_text(100 + i, 150, vocabulary=300) for i in range(40)] + [
        None,
        "",
        "ba ba ba ba",
    ] * 2
    model = train_trigram_model(
        documents(spark, rows_of(train_texts)), shard_bytes=5000, passes=2
    )
    rows = make_edge_case_rows()[:-1] + rows_of(
        [*train_texts[:3], generate_text(3, 40_000, vocabulary=300), "ba " * 30_000]
    )
    actual = as_tuples(
        compute_perplexities(
            documents(spark, rows), model, passes=2, lookups_per_task=6000
        )
    )

    perplexity = fit_reference_model(train_texts)
    expected = [
        (row[0], row[2], len(plain.words(row[1])), perplexity(row[1])) for row in rows
    ]
    assert model.shards > 4 and len(actual) == len(expected)
    for row, expected_row in zip(sorted(actual, key=str), sorted(expected, key=str)):
        assert row == (
            *expected_row[:3],
            expected_row[3] and pytest.approx(expected_row[3], rel=1e-5),
        )


def test_estimates_discounts_from_counts_of_counts_or_falls_back():
    assert estimate_discounts(np.array([100, 50, 30, 20])) == pytest.approx(
        [0, 0.5, 1.1, 5 / 3]
    )
    assert (
        tuple(estimate_discounts(np.array([9, 0, 0, 0])))
        == tuple(estimate_discounts(np.array([9, 1, 50, 1])))
        == FALLBACK_DISCOUNTS
    )


def test_trusted_documents_require_positive_label_and_no_negative_labels(spark):
    labels = [
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
        (0, 1, 0),
    ]
    actual = filter_trusted_documents(
        documents(spark, rows_of("abcdef")), table(spark, LABELS_SCHEMA, labels)
    )
    assert_rows(actual, [(0, "a"), (1, "b")])


def test_applies_quantile_threshold_per_language(spark, many_partitions):
    scores = {
        "en": [1.0, 2.0, 3.0, 4.0, None],
        "de": [50.0, 50.0, 50.0],
        None: [7.0, 9.0],
        "fr": [None],
    }
    thresholds = {"en": 2.5, "de": 50.0, None: 8.0, "fr": None}
    rows = [(lang, value, "own") for lang, values in scores.items() for value in values]
    actual = apply_perplexity_threshold(
        table(spark, "lang string, perplexity double, language string", rows), 0.5
    )
    assert_rows(
        actual,
        [
            (
                *row,
                thresholds[row[0]],
                row[1] is not None and row[1] <= thresholds[row[0]],
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("texts", [[], ["a b c", "d", generate_text(1, 500)]], ids=len)
def test_keeps_all_documents_without_training_data(spark, tmp_path, texts):
    report = jobs.report_perplexity_filter(
        spark, write_corpus(spark, tmp_path, rows_of(texts))
    ).toPandas()
    assert report.kept.all() and report.perplexity.tolist() == pytest.approx(
        [*map(fit_reference_model([]), texts)]
    )


def test_keeps_clean_and_drops_most_low_quality_held_out_documents(
    spark, medium_data, tmp_path
):
    labels = read_labels(spark, medium_data).toPandas()
    rows = as_tuples(spark.read.parquet(f"{medium_data}/documents.parquet"))
    data_dir = write_corpus(spark, tmp_path, rows, labels[::2].itertuples(index=False))
    keep_rates = (
        jobs.report_perplexity_filter(spark, data_dir)
        .toPandas()
        .merge(labels[1::2])
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5
