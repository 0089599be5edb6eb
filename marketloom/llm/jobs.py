"""Jobs that apply each corpus operator to a full table in a data directory and return a compact audit report.

For operators that output text or tokens, the report contains a digest of that output.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    sha2,
    size,
    transform,
    when,
)

from marketloom.llm import mixing, packing, repeats, simhash, warc
from marketloom.llm.corpus import read_documents, read_labels
from marketloom.llm.kneser_ney import train_trigram_model
from marketloom.llm.neighbours import find_nearest_neighbours
from marketloom.llm.perplexity import (
    KEEP_FRACTION,
    apply_perplexity_threshold,
    compute_perplexities,
    filter_trusted_documents,
)
from marketloom.llm.pii import TERM_KIND, RedactionPolicy, find_pii
from marketloom.llm.quality_rules import classify_documents, learn_quality_rules
from marketloom.llm.token_store import StorageLayout, TokenStore
from marketloom.llm.tokens import Vocabulary, checksums
from marketloom.runtime import new_scratch_path, store
from marketloom.sources.tables import read_table

# Pairs of vocabulary file name and end-of-document token id.
STORE_VOCABULARY = ("byte_bpe_50k.json", 0)
PACKING_VOCABULARY = ("word_bpe_49k.json", 1)

SOURCE_WEIGHTS = (3, 1, 2)


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to Zstandard-compressed WARC files, read them back and report on the records.

    Returns one row per page with its payload size and SHA-256. A revisit takes both from the page it ``refers_to``.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type") == "revisit"
    return warc.resolve_revisits(store(records), ["page_id", *payload_cols]).select(
        "page_id",
        *(
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in payload_cols
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", checksums(batch["token_ids"])
        )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> DataFrame:
    """Write ``documents`` to Parquet as token ids, read them back and report each document's offset and checksum."""
    vocabulary = Vocabulary.load(*STORE_VOCABULARY, tokenizer_dir)
    store_dir = store_dir or new_scratch_path(spark, "tokens")
    token_store = TokenStore.write(
        read_documents(spark, data_dir), store_dir, vocabulary, layout
    )
    return token_store.documents().mapInArrow(
        _with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def report_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = repeats.MIN_BYTES
) -> DataFrame:
    """Report the bytes of repeated passages removed from each document and the digest of the remaining text."""
    return repeats.remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def report_sequence_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report the training sequence and offset assigned to each piece of each document."""
    vocabulary = Vocabulary.load(*PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), vocabulary, capacity, with_ids=False
    )
    return packing.assign_to_sequences(pieces, capacity)


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _count_spans(kind: str) -> Column:
    return (
        size(F.filter("spans", lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def report_pii(
    spark: SparkSession, data_dir: str, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Report the spans of PII, and of terms that reveal it, in each document as ``kind:start:end``.

    ``base_sha256`` is the digest of that list excluding the term spans, which are the only corpus-dependent ones.
    """
    direct_pii_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return find_pii(read_documents(spark, data_dir), policy).select(
        "doc_id",
        *(_count_spans(detector.kind) for detector in policy.detectors),
        sha2(_format_spans(direct_pii_spans), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        _count_spans(TERM_KIND),
    )


def report_simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def report_perplexity_filter(
    spark: SparkSession, data_dir: str, keep_fraction: float = KEEP_FRACTION
) -> DataFrame:
    """Score documents with a trigram model trained on trusted ones, and keep the lowest perplexities per language."""
    documents = read_documents(spark, data_dir)
    model = train_trigram_model(
        filter_trusted_documents(documents, read_labels(spark, data_dir))
    )
    return apply_perplexity_threshold(
        compute_perplexities(documents, model), keep_fraction
    )


def report_source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_ratio: float = mixing.BUDGET_RATIO,
    max_epochs: float = mixing.MAX_EPOCHS,
) -> DataFrame:
    """Report how many words each document contributes to the mixture, assigning ``weights`` to sources round-robin."""
    plan = mixing.plan_mixture(
        read_documents(spark, data_dir),
        mixing.round_robin_weights(weights),
        budget_ratio,
        max_epochs,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def report_embedding_neighbours(
    spark: SparkSession, data_dir: str, limit: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the nearest neighbours in ``embeddings`` of each vector whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_step == 0), limit
    )


def report_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, classify every document and report the ``rule`` it matches."""
    documents = read_documents(spark, data_dir)
    classified = classify_documents(
        documents, learn_quality_rules(documents, read_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")
