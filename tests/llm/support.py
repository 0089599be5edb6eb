"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import table

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    row row_key owner content copies rank size spans fingerprint group first origin draw shard features kept length
    _piece _slab a.b""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a Zipf-like word distribution and twelve words per line."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = (
        "".join("bdéfgklmnp"[int(digit)] + "a" for digit in str(word_id))
        for word_id in word_ids
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    )


def rows_of(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate ids, rows and texts."""
    return [
        *[(i, generate_text(i, 70 + 9 * i), "en", "web", 1) for i in range(8)],
        *[(20, generate_text(20, 150), "de", "books", 2)] * 3,
        (20, generate_text(21, 90), "de", "books", None),
        (-(2**63), generate_text(0, 70), None, "Web", 3),
        (None, generate_text(22, 120), "fr", None, 4),
        (None, None, None, None, None),
        (30, None, "en", "web", None),
        (31, "", "en", "empty", 0),
        (32, " \t\r\n\x0b\x0c", "en", "empty", 6),
        (33, "One", "en", "web", 3),
        (34, "﻿Été À 😀\x00 <|endoftext|>  it's  ́中文 ", "en", "😀", 5),
        (2**63 - 1, generate_text(23, 60_000), "en", "books", 6),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_columns = {name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    return table(spark, DOCUMENTS_SCHEMA, rows).coalesce(3).withColumns(extra_columns)


def add_colliding_columns(row: Sequence) -> tuple:
    return (*row, *(f"own {name}" for name in COLLIDING_COLUMN_NAMES))


def write_corpus(
    spark: SparkSession,
    folder: Path,
    rows: Iterable[Sequence],
    labels: Iterable[Sequence] = (),
) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    table(spark, LABELS_SCHEMA, labels).write.parquet(str(folder / "labels.parquet"))
    return str(folder)
