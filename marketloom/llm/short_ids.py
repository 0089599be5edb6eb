"""Short ids for frequent words, to reduce the size of the word lists stored in blocks.

A 64-bit hash is incompressible, and a frequent word appears in nearly every block. The low bits of a hash select one
of a fixed number of *slots*, and the most frequent word in each slot uses the slot index as its id. All other words
keep their full hash, so words that share a slot remain distinguishable and the vocabulary size is unbounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod

from marketloom.llm.arrays import slice_batches
from marketloom.llm.ngram_blocks import END, word_ids_with_markers, trigrams
from marketloom.runtime import temporary_tables

SLOT_BITS = 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words, counts = np.unique(
            word_ids_with_markers(batch["text"]), return_counts=True
        )
        yield pa.record_batch({"word": words, "count": counts})


@dataclass(frozen=True)
class ShortIds:
    """Short id lookup. ``holders`` maps each slot to its word's hash; marker and empty slots map to their own index."""

    holders: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame) -> Self:
        """Assign each slot to the word with the highest count in any single batch of the ``text`` column."""
        spark = texts.sparkSession
        slot_hashes = np.arange(2**SLOT_BITS)
        top_words = (
            texts.mapInArrow(_count_words, "word long, count long")
            .groupBy(pmod("word", lit(len(slot_hashes))).alias("slot"))
            .agg(max_by("word", col("count") + col("word") / 2.0**64).alias("word"))
            .filter(col("slot") > END)
        )
        with temporary_tables(spark) as materialize:
            words = materialize(top_words.select("word")).toArrow()["word"].to_numpy()
        slot_hashes[words % len(slot_hashes)] = words
        return cls(spark.sparkContext.broadcast(slot_hashes))

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (len(self.holders.value) - 1)
        return np.where(self.holders.value.take(slots) == hashes, slots, hashes)

    def trigrams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and three word ids of each trigram, using short ids where available."""
        return trigrams(texts, self.shorten)
