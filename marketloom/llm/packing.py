"""Pack documents into training sequences with minimal padding, splitting only those that exceed the sequence length.

Spark computes a histogram of piece lengths, ``packing_plan`` turns it into a bin-packing plan, and each piece is
assigned a slot by its rank among pieces of the same length. Packing is global, so partition boundaries add no padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    when,
)

from marketloom.llm.arrays import offsets, concat_ranges
from marketloom.llm.corpus import doc_id, text_or_empty
from marketloom.llm.packing_plan import plan_sequences
from marketloom.llm.tokens import Vocabulary, checksums
from marketloom.operators.common.joins import content_hash
from marketloom.operators.common.ordering import with_row_numbers
from marketloom.runtime import collect_bounded, create_local_dataframe, store

MAX_SEQUENCE_LENGTH = 4096

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus a remainder.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, ``length``, the checksum
    ``ids_crc32`` and, if ``with_ids`` is set, ``token_ids``. Null or empty text yields one piece containing only the
    end token. Duplicate rows and rows with null or duplicate ids are split independently. Empty input returns no rows.
    """
    encoding_cache = documents.sparkSession.sparkContext.broadcast({})

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc_tokens in vocabulary.encode(batches, encoding_cache.value):
            doc_offsets = doc_tokens.offsets.to_numpy()
            counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, doc_offsets[-1]
            )
            token_ids = pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32), doc_tokens.values
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": checksums(token_ids),
            }
            yield pa.record_batch(
                {**columns, "token_ids": token_ids} if with_ids else columns
            )

    schema = f"{_PIECES_SCHEMA}, token_ids array<int>" if with_ids else _PIECES_SCHEMA
    return documents.select(doc_id(), text_or_empty()).mapInArrow(split_batches, schema)


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in collect_bounded(
        pieces.groupBy(valid_length).count(), capacity + 1, "lengths"
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        counts[length] = count
    return counts


def _slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position of the pieces in each run of each pattern. Pieces are ranked by length."""
    next_rank = offsets(counts).tolist()
    first_sequence = 0
    for pattern in plan_sequences(counts):
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.sequences


def assign_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by content hash, which
    shuffles the corpus deterministically and spreads skewed lengths across tasks. Duplicate rows get distinct slots.
    Empty input returns no rows.
    """
    rows = store(
        pieces.select(
            "length", content_hash(pieces).alias("draw"), struct("*").alias("row")
        )
    )
    # The size of the plan is bounded by the capacity alone, so this table is safe to broadcast.
    slots = create_local_dataframe(
        pieces.sparkSession, _slots(_length_counts(rows, capacity)), _SLOTS_SCHEMA
    )
    ranked = with_row_numbers(rows, ["length", "draw"], "rank").join(
        broadcast(slots), "length"
    )
    slot_index = col("rank") - col("first_rank")
    assigned_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", slot_index, col("copies")),
        )
        .withField(
            "offset", col("first_offset") + slot_index % col("copies") * col("length")
        )
    )
    return (
        ranked.filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["token_ids"]).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
