"""Parquet storage for a tokenised corpus, laid out so that a trainer reads only the data it needs.

``<folder>/tokens`` has one row per document, with its token ids in a list column. The files (shards), row groups and
pages all cover ascending ranges of ``doc_id``. The page index can therefore prune a lookup by id or by token stream
offset to a few pages, and queries on lengths never read the token ids. ``<folder>/shards`` records each shard's
offset in the stream. It is written last, so a partially written store cannot be opened.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from marketloom.llm.corpus import doc_id, text_or_empty
from marketloom.llm.tokens import Vocabulary
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import with_running_totals

_TOKENS_SCHEMA = "doc_id long, shard int, start_in_shard long, end_in_shard long, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_end long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings for the token ids.

    Dictionary encoding suits text, where a few ids dominate. Delta encoding needs no dictionary page, so each page
    can be decoded independently. A row group is the minimum a task reads, and a page is the minimum a selective read
    decodes.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"unknown encoding {self.encoding!r}; use 'dictionary' or 'delta'"
            )
        return {
            "compression": self.compression,
            # Parquet v2 uses delta binary packing for integers that are not dictionary encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            # Min/max statistics on token ids are useless for pruning and slow down writes.
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # A single document can fill a page, so check the page size more often than every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


def _tokenize_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, token_ids in vocabulary.encode(batches, worker_cache.value):
            bounds = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
            tokens_written = bounds[-1]
            position_columns = {
                "shard": batch["shard"],
                "start_in_shard": bounds[:-1],
                "end_in_shard": bounds[1:],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **position_columns, "token_ids": token_ids}
            )

    return (
        documents.select(doc_id(), text_or_empty())
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
    )


@dataclass(frozen=True)
class TokenStore:
    """A tokenised corpus, stored as a ``tokens`` table and a ``shards`` offset table."""

    tokens: DataFrame
    shards: DataFrame

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
    ) -> Self:
        """Tokenise the ``text`` of every row and write it to a new ``folder``, sorted by ascending ``doc_id``.

        Null or empty text encodes to just the end id. Null ids sort first. Rows with duplicate ids are all written,
        ordered by text hash. Each document is one row regardless of length. Empty input creates an empty store.
        """
        _tokenize_documents(documents, vocabulary).write.options(
            **layout.writer_options()
        ).parquet(f"{folder}/tokens")
        tokens = documents.sparkSession.read.schema(_TOKENS_SCHEMA).parquet(
            f"{folder}/tokens"
        )
        shard_sizes = tokens.groupBy("shard").agg(F.max("end_in_shard").alias("size"))
        shard_end = col("size_so_far")
        shards = with_running_totals(shard_sizes, ["shard"], ["size"]).select(
            "shard", shard_end - col("size"), shard_end
        )
        shards.toDF("shard", "shard_start", "shard_end").coalesce(1).write.parquet(
            f"{folder}/shards"
        )
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens"),
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards"),
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        return lookup_join(tokens, self.shards, "shard").select(
            "doc_id",
            (col("shard_start") + col("start_in_shard")).alias("start"),
            (col("end_in_shard") - col("start_in_shard")).alias("n_tokens"),
            "token_ids",
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the page index, and token ids are read only if selected.
        """
        return self._placed(self.tokens)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the rows of :meth:`documents` that overlap token offsets ``[start, end)``, trimmed to that range."""
        overlapping_shards = self.shards.filter(
            (col("shard_end") > start) & (col("shard_start") < end) & lit(start < end)
        )
        shard_position = struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None:
            return self.documents().limit(0)
        shard = col("shard")
        overlapping_docs = self.tokens.filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (col("end_in_shard") > start - first.shard_start)
            )
            & ((shard < last.shard) | (col("start_in_shard") < end - last.shard_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return self._placed(overlapping_docs).withColumns(
            {"start": slice_start, "n_tokens": length, "token_ids": ids}
        )
