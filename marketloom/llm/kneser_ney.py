"""A word trigram model with interpolated modified Kneser-Ney smoothing, trained and stored in shards.

For words u v w, with count-dependent discounts D and the total discounted mass m of a context,

    P(w | u v) = m(u v) / c(u v *) * (surplus(u v w) + P(w | v)),    surplus = (c(u v w) - D) / m(u v)

The bigram order has the same form but uses continuation counts: the number of distinct words preceding a bigram.
Trigrams are first sharded by u v to compute the surplus and the leading factor (the backoff), then resharded by v w.
Per-word sums are sharded by word, and each trigram shard is joined to the sums of the words it contains.

The vocabulary is every word in the trusted corpus, the end marker and one unknown word. A text's log probability is
that of an equally long sequence of unknown words, plus a *weight* for each of its unigrams, bigrams and trigrams that
is in the model. The weight of a unigram or bigram includes the backoff for the next word.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from marketloom.llm.arrays import offsets, run_bounds, slice_batches
from marketloom.llm.corpus import text_or_empty
from marketloom.llm.ngram_blocks import (
    BLOCKS_SCHEMA,
    END,
    NO_WORD,
    START,
    BlockCodec,
    sum_by_key,
    merge_encoded_sums,
    sum_by_encoded_key,
    make_ngram_keys,
    word_ids_with_markers,
    context_words,
    rows_of,
    shards_per_pass,
    assign_shards,
    dictionary_encode,
)
from marketloom.llm.short_ids import ShortIds
from marketloom.operators.common.joins import union_all
from marketloom.runtime import store, temporary_tables

SHARD_TEXT_BYTES = 8 * 2**20
WORDS_PER_SHARD = 2**18
NUM_PASSES = 4

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Column indices of the per-word sums. Columns 1 to 5 hold how many of the word's bigrams have that count (5 means 5+).
_PAIR_TOTAL, _MANY, _PRECEDED = 0, 5, 6
_WORD_SUMS_DTYPE = np.dtype((np.int64, _PRECEDED + 1))

_MERGE_BATCH_SIZE = 2**21


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams that occur 1, 2, 3 and 4 times."""
    if counts_of_counts.all():
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        counts = np.arange(1, 4)
        estimated = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (estimated > 0).all():
            return np.append(0.0, estimated)
    return np.array(FALLBACK_DISCOUNTS)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, _MANY), minlength=_MANY + 1)[1:]


def _discounted_mass(counts_of_counts: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    return counts_of_counts @ by_count[np.minimum(np.arange(1, _MANY + 1), 3)]


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters shared by all shards. ``unknown`` is the probability of an out-of-vocabulary word."""

    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int
    unknown: float

    @classmethod
    def from_counts_of_counts(
        cls, pair_histogram: np.ndarray, word_histogram: np.ndarray
    ) -> Self:
        num_pairs = int(pair_histogram.sum())
        word_discounts = estimate_discounts(word_histogram[:-1])
        discounted_mass = (
            _discounted_mass(word_histogram, word_discounts) / num_pairs
            if num_pairs
            else 1
        )
        # The word counts already include the end marker, unless the corpus is empty.
        vocab_size = max(word_histogram.sum(), 1) + 1
        return cls(
            estimate_discounts(pair_histogram[:-1]),
            word_discounts,
            num_pairs,
            float(discounted_mass / vocab_size),
        )

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        counts = sums[:, _PRECEDED]
        return (
            counts - self.word_discounts[np.minimum(counts, 3)]
        ) / self.pairs + self.unknown

    def backoffs(self, sums: np.ndarray) -> np.ndarray:
        totals = sums[:, _PAIR_TOTAL]
        return np.where(
            totals,
            _discounted_mass(sums[:, 1 : _MANY + 1], self.pair_discounts)
            / np.maximum(totals, 1),
            1,
        )


def _search_keys(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each ``wanted`` key, returning in-bounds indices and a mask of the keys that were found."""
    indices = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return indices, sorted_keys.take(indices) == wanted


class WordShard:
    """Unigram weights, built from a block of per-word sums."""

    def __init__(self, smoothing: SmoothingParams, block: dict) -> None:
        (_, self._words, _), sums = BlockCodec().entries(block, _WORD_SUMS_DTYPE)
        self._weights = np.log(
            smoothing.probabilities(sums) / smoothing.unknown * smoothing.backoffs(sums)
        )

    @staticmethod
    def key(
        first: np.ndarray, second: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return np.broadcast_arrays(NO_WORD, word, NO_WORD)

    @staticmethod
    def spell(
        keys: Sequence[np.ndarray], selection: np.ndarray
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        words, indices = dictionary_encode(np.append(NO_WORD, keys[1].take(selection)))
        return words, np.broadcast_arrays(indices[0], indices[1:], indices[0])

    def log_weights(self, words: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return each dictionary-encoded key's contribution to the log probability of its document."""
        shard_indices, is_known = _search_keys(self._words, words)
        return (self._weights[shard_indices] * is_known)[indices[1]]


class TrigramShard:
    """Bigram and trigram weights, built from an n-gram block and the matching block of per-word sums.

    The n-gram block stores the surplus of u v w under the key v w u, and the log backoff of v w under v w ``NO_WORD``.
    """

    def __init__(
        self, smoothing: SmoothingParams, block: dict, word_block: dict
    ) -> None:
        codec = BlockCodec()
        self._words, indices = codec.spelled_keys(block)
        values = codec.unpack(block["values"], np.float32)
        pair, previous, word, counts = _pairs(self._words, indices)
        self._pairs, self._trigrams = (
            previous * len(self._words) + word,
            pair * len(self._words) + indices[2],
        )

        (_, word_ids, _), sums = codec.entries(word_block, _WORD_SUMS_DTYPE)
        previous, word = np.searchsorted(word_ids, self._words)[[previous, word]]
        backoff_probs = (
            smoothing.backoffs(sums)[previous] * smoothing.probabilities(sums)[word]
        )
        discounted_probs = (
            counts - smoothing.pair_discounts[np.minimum(counts, 3)]
        ) / np.maximum(sums[previous, _PAIR_TOTAL], 1)
        is_backoff = self._words[indices[2]] == NO_WORD
        self._pair_weights = np.log1p(discounted_probs / backoff_probs) + np.bincount(
            pair, values * is_backoff
        )
        self._trigram_weights = np.log1p(
            values * ~is_backoff / (discounted_probs + backoff_probs)[pair]
        )

    @staticmethod
    def key(
        first: np.ndarray, second: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return second, word, first

    @staticmethod
    def spell(
        keys: Sequence[np.ndarray], selection: np.ndarray
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        return dictionary_encode(
            make_ngram_keys(*(ids.take(selection) for ids in keys))
        )

    def log_weights(self, words: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return each dictionary-encoded key's contribution to the log probability of its document."""
        (previous, word, first), is_known = (
            result.take(indices) for result in _search_keys(self._words, words)
        )
        pair, has_pair = _search_keys(self._pairs, previous * len(self._words) + word)
        trigram, has_trigram = _search_keys(
            self._trigrams, pair * len(self._words) + first
        )
        weights = self._pair_weights[pair] + self._trigram_weights[trigram] * (
            has_trigram & is_known[2]
        )
        return weights * (has_pair & is_known[0] & is_known[1])


def _pairs(words: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group sorted, encoded keys v w u by bigram. Return each key's bigram index, and each bigram's v, w and count of u."""
    bounds = run_bounds(indices[0] * len(words) + indices[1])
    counts = np.add.reduceat(words[indices[2]] != NO_WORD, bounds[:-1], dtype=np.int64)
    return (
        np.repeat(np.arange(len(counts)), np.diff(bounds)),
        *indices[:2, bounds[:-1]],
        counts,
    )


@dataclass(frozen=True)
class TrigramModel:
    """A trained model, stored as tables with the blocks of each non-empty shard, numbered by the ``part`` column.

    ``trigrams`` is split into ``shards`` shards, and the much smaller ``words`` into ``word_shards``.
    """

    trigrams: DataFrame
    words: DataFrame
    shards: int
    word_shards: int
    smoothing: SmoothingParams
    ids: ShortIds


def _merge_blocks(blocks: DataFrame, shards: int, kind: DTypeLike) -> DataFrame:
    """Incrementally merge blocks into one per shard, summing values by key."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, parts, num_pending = BlockCodec(), [], 0
        for block in rows_of(batches):
            parts.append(
                (*codec.spelled_keys(block), codec.unpack(block["values"], kind))
            )
            num_pending += len(parts[-1][2])
            if num_pending > max(len(parts[0][2]), _MERGE_BATCH_SIZE):
                parts = [merge_encoded_sums(parts)]
                num_pending = 0
        if parts:
            parts = [merge_encoded_sums(parts)]
            yield pa.RecordBatch.from_pylist(
                [codec.spelled_block(block["shard"], *parts[0])]
            )

    return blocks.repartitionById(shards, "shard").mapInArrow(
        merge_partition, BLOCKS_SCHEMA
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], ids: ShortIds, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SHARD_TEXT_BYTES):
        words, indices = dictionary_encode(
            word_ids_with_markers(batch["text"], ids.shorten)
        )
        start_index = np.searchsorted(words, START)
        indices = make_ngram_keys(
            *context_words(indices, np.flatnonzero(indices == start_index)), indices
        ).compress(indices != start_index, 1)
        _, indices, counts = sum_by_encoded_key(
            words, indices, np.ones(indices.shape[1], np.int64)
        )
        shard_ids = assign_shards(*words.take(indices[:2]), shards)
        yield from BlockCodec().spelled_blocks(
            words, indices, counts, shard_ids, range(shards)
        )


def _sum_counts_of_counts(
    blocks: DataFrame, kind: DTypeLike, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count`` to the values of each block and sum the resulting counts of counts."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rows_of(batches):
            yield pa.record_batch(
                {"tally": [count(BlockCodec().unpack(block["values"], kind))]}
            )

    histograms = blocks.select("values").mapInArrow(
        compute_histograms, "tally array<long>"
    )
    return np.array(
        histograms.agg(
            *(zeroifnull(F.sum(histograms.tally[i])) for i in range(_MANY))
        ).first()
    )


def _discount_trigrams(
    batches: Iterator[pa.RecordBatch], by_count: np.ndarray, shards: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    """Convert trigram counts sharded by context into surplus and backoff entries for the ``wanted`` model shards."""
    codec = BlockCodec()
    for block in rows_of(batches):
        (words, indices), counts = codec.spelled_keys(block), codec.unpack(
            block["values"], np.int64
        )
        bounds = run_bounds(indices[0] * len(words) + indices[1])
        discount = by_count.take(counts, mode="clip")
        discounted_mass = np.add.reduceat(discount, bounds[:-1])
        totals = np.diff(offsets(counts).take(bounds))
        surplus = (counts - discount) / np.repeat(discounted_mass, np.diff(bounds))
        backoff = np.log(discounted_mass / totals)
        # No trigram contains ``NO_WORD``, so inserting it into the dictionary shifts later indices up by one.
        no_word_index = np.int32(np.searchsorted(words, NO_WORD))
        words, (first, second, word) = np.insert(
            words, no_word_index, NO_WORD
        ), indices.astype(np.int32) + (indices >= no_word_index)
        contexts = make_ngram_keys(
            first.take(bounds[:-1]), second.take(bounds[:-1]), no_word_index
        )
        indices = np.hstack([make_ngram_keys(second, word, first), contexts])
        values = np.hstack([surplus, backoff], dtype="f4")
        yield from codec.spelled_blocks(
            words,
            indices,
            values,
            assign_shards(*words.take(indices[:2]), shards),
            wanted,
        )


def _partial_word_sums(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Compute each trigram shard's partial per-word sums, keyed by (``NO_WORD``, word, source shard)."""
    codec = BlockCodec()
    for block in rows_of(batches):
        words, indices = codec.spelled_keys(block)
        _, previous, word, counts = _pairs(words, indices)
        sums = np.zeros(len(words), _WORD_SUMS_DTYPE)
        np.add.at(sums, (previous, np.minimum(counts, _MANY)), 1)
        sums[:, _PAIR_TOTAL] = np.bincount(previous, counts, len(words))
        sums[:, _PRECEDED] = np.bincount(word, counts > 0, len(words))
        used = np.flatnonzero(np.bincount(np.append(previous, word)))
        keys = make_ngram_keys(NO_WORD, words[used], block["shard"])
        yield from codec.blocks(
            keys, sums[used], assign_shards(*keys[:2], shards), range(shards)
        )


def _total_word_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = BlockCodec()
    for block in rows_of(batches):
        (_, word, _), partial_sums = codec.entries(block, _WORD_SUMS_DTYPE)
        totals = sum_by_key(make_ngram_keys(NO_WORD, word, NO_WORD), partial_sums)
        yield pa.RecordBatch.from_pylist([codec.block(block["shard"], *totals)])


def _reshard_word_totals(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    codec = BlockCodec()
    for block in rows_of(batches):
        keys, totals = codec.entries(block, _WORD_SUMS_DTYPE)
        yield from codec.blocks(
            keys, totals, assign_shards(*keys[:2], shards), range(shards)
        )


def _scatter_word_totals(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Send each word's totals back to every trigram shard that contributed a partial sum."""
    codec = BlockCodec()
    for block in rows_of(batches):
        (_, word, source_shard), partial_sums = codec.entries(block, _WORD_SUMS_DTYPE)
        bounds = run_bounds(word)
        totals = np.repeat(
            np.add.reduceat(partial_sums, bounds[:-1]), np.diff(bounds), axis=0
        )
        yield from codec.blocks(
            make_ngram_keys(NO_WORD, word, NO_WORD), totals, source_shard, range(shards)
        )


def _union_parts(*tables: DataFrame) -> DataFrame:
    return union_all(
        blocks.withColumn("part", lit(part)) for part, blocks in enumerate(tables)
    )


def train_trigram_model(
    trusted_docs: DataFrame,
    shard_bytes: int = SHARD_TEXT_BYTES,
    passes: int = NUM_PASSES,
) -> TrigramModel:
    """Train a trigram model on the ``text`` column, without pruning.

    Each document is one word sequence, and null text is treated as empty. Duplicate rows are counted every time they
    occur. Empty input gives a uniform model. One shard is created per ``shard_bytes`` of text. The second shuffle is
    split into ``passes`` passes to reduce peak scratch space. Neither setting affects the model's probabilities.
    """
    texts = trusted_docs.select(text_or_empty())
    shards = max(
        1,
        math.ceil(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    ids = ShortIds.fit(texts)
    count_fn = partial(_count_trigrams, ids=ids, shards=shards)
    with temporary_tables(trusted_docs.sparkSession) as store_temp:
        trigram_counts = store_temp(
            _merge_blocks(texts.mapInArrow(count_fn, BLOCKS_SCHEMA), shards, np.int64)
        )
        discounts = estimate_discounts(
            _sum_counts_of_counts(trigram_counts, np.int64, _counts_of_counts)[:-1]
        )
        discount_fn = partial(_discount_trigrams, by_count=discounts, shards=shards)
        blocks = union_all(
            store(
                _merge_blocks(
                    trigram_counts.mapInArrow(
                        partial(discount_fn, wanted=shard_range), BLOCKS_SCHEMA
                    ),
                    len(shard_range),
                    np.float32,
                )
            )
            for shard_range in shards_per_pass(shards, passes)
        )
    with temporary_tables(trusted_docs.sparkSession) as store_temp:
        partial_sums = store_temp(
            _merge_blocks(
                blocks.mapInArrow(
                    partial(_partial_word_sums, shards=shards), BLOCKS_SCHEMA
                ),
                shards,
                _WORD_SUMS_DTYPE,
            )
        )
        totals = store_temp(partial_sums.mapInArrow(_total_word_sums, BLOCKS_SCHEMA))
        scattered_totals = store(
            _merge_blocks(
                partial_sums.mapInArrow(
                    partial(_scatter_word_totals, shards=shards), BLOCKS_SCHEMA
                ),
                shards,
                _WORD_SUMS_DTYPE,
            )
        )
        pair_histogram = _sum_counts_of_counts(
            totals, _WORD_SUMS_DTYPE, lambda sums: sums[:, 1 : _MANY + 1].sum(axis=0)
        )
        word_histogram = _sum_counts_of_counts(
            totals, _WORD_SUMS_DTYPE, lambda sums: _counts_of_counts(sums[:, _PRECEDED])
        )
        # Scoring costs a request and a sum per document and shard, so use only as many word shards as needed.
        word_shards = min(shards, int(word_histogram.sum()) // WORDS_PER_SHARD + 1)
        resharded_totals = totals.mapInArrow(
            partial(_reshard_word_totals, shards=word_shards), BLOCKS_SCHEMA
        )
        words = store(_merge_blocks(resharded_totals, word_shards, _WORD_SUMS_DTYPE))
    smoothing = SmoothingParams.from_counts_of_counts(pair_histogram, word_histogram)
    return TrigramModel(
        _union_parts(blocks, scattered_totals),
        _union_parts(words),
        shards,
        word_shards,
        smoothing,
        ids,
    )
