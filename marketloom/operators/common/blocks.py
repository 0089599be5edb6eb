"""Block-wise aggregation of numeric rows, for iterative algorithms that compute small summaries per iteration.

Rows are packed into NumPy blocks, each serialized as one value of a binary column. A pass aggregates each block
within its task and tree-reduces the partial results on the executors, so only a few are collected to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketloom.runtime import get_partition_count

Summary = TypeVar("Summary")

PACKED_SCHEMA = "packed binary"
SUMMARIES_PER_TASK = 64


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, or scalars to a single column. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten() if pa.types.is_list(vectors.type) else vectors
    return values.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def stack_columns(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack scalar or vector columns horizontally into one matrix of doubles."""
    return np.hstack([as_matrix(column) for column in columns], dtype=float)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def pack(value: Any) -> pa.RecordBatch:
    """Serialize NumPy arrays, or plain containers of them, into a single-row batch with ``PACKED_SCHEMA``."""
    return pa.record_batch({"packed": [pickle.dumps(value)]})


def _deserialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(blob.as_buffer()) for batch in batches for blob in batch["packed"]
    )


@dataclass(frozen=True)
class RowBlocks:
    """A DataFrame of serialized ``blocks`` with ``tasks`` partitions.

    Use it as a context manager to cache the blocks between passes. Blocks lost to an executor failure are
    recomputed from their source rows.
    """

    blocks: DataFrame
    tasks: int

    @classmethod
    def of(cls, materialized_df: DataFrame, columns: Sequence[Column | str]) -> Self:
        """Build one matrix per Arrow batch of a materialized DataFrame, stacking ``columns`` horizontally."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pack(stack_columns(batch.columns))
                for batch in batches
                if batch.num_rows
            )

        selected_df = materialized_df.select(*columns).toDF(
            *(f"cell_{i}" for i in range(len(columns)))
        )
        return cls(
            selected_df.mapInArrow(pack_batches, PACKED_SCHEMA),
            get_partition_count(materialized_df),
        )

    def __enter__(self) -> Self:
        self.blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def summarise(
        self,
        map_fn: Callable[[Any], Summary],
        merge_fn: Callable[[Summary, Summary], Summary] = add,
    ) -> Summary:
        """Apply ``map_fn`` to every block and reduce with ``merge_fn`` in one pass. Requires at least one row."""

        def reduce_partition(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
            if (first := next(summaries, None)) is not None:
                yield pack(reduce(merge_fn, summaries, first))

        partials = self.blocks.mapInArrow(
            lambda batches: reduce_partition(map(map_fn, _deserialise_blocks(batches))),
            PACKED_SCHEMA,
        )
        num_partitions = self.tasks
        while num_partitions > SUMMARIES_PER_TASK:
            num_partitions = math.ceil(num_partitions / SUMMARIES_PER_TASK)
            partials = partials.repartition(num_partitions).mapInArrow(
                lambda batches: reduce_partition(_deserialise_blocks(batches)),
                PACKED_SCHEMA,
            )
        return reduce(
            merge_fn, (pickle.loads(row.packed) for row in partials.collect())
        )
