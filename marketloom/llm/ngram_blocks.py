"""Store word trigrams as sorted, compressed blocks, one per shard, so each n-gram takes only a few bytes in a shuffle.

A word id is the word's 64-bit hash or a short id that replaces it, and keys are arrays with three rows of ids. Blocks
are dictionary-encoded: each stores its distinct words once and its keys as indices into that list, so vocabulary size
is unlimited. Keys are sharded by their first two words, which bounds skew: even the most frequent bigram adds at most
one key per vocabulary word to its shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

from marketloom.llm.arrays import (
    bytes_and_offsets,
    offsets,
    concat_ranges,
    run_bounds,
    mix_hash,
    slice_batches,
)

# Reserved ids: padding for an unused key slot, and the document start and end markers.
NO_WORD, START, END = range(3)

BLOCKS_SCHEMA = "shard int, words binary, pairs binary, thirds binary, values binary"

IdMapper = Callable[[np.ndarray], np.ndarray]

_CHUNK_BYTES = 8
_COUNT_BYTES = 4
_HASH_BATCH_SIZE = 2**18
_SHARDING_BATCH_SIZE = 2**14
_MAX_SMALL_IDS = 2**20
_SMALL_IDS_PER_WORD = 64


def _chunk_hashes(
    content: np.ndarray, chunk_starts: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Hash up to 8 bytes from each chunk start, stopping at the end of the word, along with the word's remaining length."""
    remaining = (word_ends - chunk_starts).view(np.uint64)
    chunks = np.ndarray(len(content) - _CHUNK_BYTES + 1, "<u8", content, strides=1)[
        chunk_starts
    ]
    word_bytes = chunks << 8 * (_CHUNK_BYTES - np.minimum(remaining, _CHUNK_BYTES))
    return mix_hash(mix_hash(word_bytes) + remaining)


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of all lowercased words and each text's offset into them. Words are hashed in 8-byte chunks."""
    content, bounds = bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts), " " * _CHUNK_BYTES, "")
    )
    in_word = (content != 0x20) & (content - 0x09 > 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    hashes = _chunk_hashes(content, starts, ends)
    long_words = np.flatnonzero(ends - starts > _CHUNK_BYTES)
    num_extra_chunks = (ends[long_words] - starts[long_words] - 1) // _CHUNK_BYTES
    chunk_starts = np.repeat(
        starts[long_words], num_extra_chunks
    ) + _CHUNK_BYTES * concat_ranges(1, num_extra_chunks)
    extra_hashes = _chunk_hashes(
        content, chunk_starts, np.repeat(ends[long_words], num_extra_chunks)
    )
    hashes[long_words] += np.add.reduceat(extra_hashes, offsets(num_extra_chunks)[:-1])
    return np.maximum(hashes, END + 1).view(np.int64), np.searchsorted(starts, bounds)


def word_ids_with_markers(
    texts: pa.Array, id_mapper: IdMapper = np.asarray
) -> np.ndarray:
    """Return all word ids, with each text wrapped in start and end markers. ``id_mapper`` maps hashes to ids."""
    id_arrays = []
    for batch in slice_batches(
        [pa.record_batch({"text": texts.cast(pa.string())})], "text", _HASH_BATCH_SIZE
    ):
        ids, text_offsets = _word_ids(batch["text"])
        id_arrays.append(
            np.insert(
                id_mapper(ids),
                np.repeat(text_offsets, 2)[1:-1],
                np.tile([START, END], len(batch)),
            )
        )
    return np.concatenate(id_arrays)


def context_words(
    tokens: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two words preceding each token. Each text is left-padded with its start marker, found at ``starts``."""
    first = np.roll(tokens, 2)
    second = np.roll(tokens, 1)
    first[starts] = first[starts + 1] = second[starts] = tokens[starts]
    return first, second


def trigrams(
    texts: pa.Array, id_mapper: IdMapper = np.asarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigram's row index and three word ids. A row's first trigram is all ``START``; its last ends in ``END``."""
    tokens = word_ids_with_markers(texts, id_mapper)
    starts = np.flatnonzero(tokens == START)
    row_indices = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(tokens))
    )
    return row_indices, *context_words(tokens, starts), tokens


def make_ngram_keys(
    first: np.ndarray | int, second: np.ndarray | int, third: np.ndarray | int
) -> np.ndarray:
    return np.stack(np.broadcast_arrays(first, second, third))


def assign_shards(
    first: np.ndarray | int, second: np.ndarray, shards: int
) -> np.ndarray:
    """Hash each pair of ids to a shard, in batches small enough to stay in the CPU cache."""
    first, second = (
        ids.view(np.uint64) for ids in (np.broadcast_to(first, second.shape), second)
    )
    shard_ids = np.empty(len(second), np.min_scalar_type(shards))
    for start in range(0, len(shard_ids), _SHARDING_BATCH_SIZE):
        batch = slice(start, start + _SHARDING_BATCH_SIZE)
        shard_ids[batch] = (
            (mix_hash(mix_hash(first[batch]) + second[batch]) >> 32) * shards
        ) >> 32
    return shard_ids


def shards_per_pass(shards: int, num_passes: int) -> list[range]:
    """Split the shards into at most ``num_passes`` contiguous ranges, one per pass."""
    num_passes = min(num_passes, shards)
    return [
        range(shards * i // num_passes, shards * (i + 1) // num_passes)
        for i in range(num_passes)
    ]


def group_by_shard(
    shard_ids: np.ndarray, wanted: range
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``wanted`` shard that occurs in ``shard_ids``, along with the positions where it occurs."""
    order = np.flatnonzero((shard_ids >= wanted.start) & (shard_ids < wanted.stop))
    order = order.take(np.argsort(shard_ids.take(order), kind="stable"))
    for start, end in pairwise(run_bounds(shard_ids.take(order))):
        yield int(shard_ids[order[start]]), order[start:end]


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    The high bits almost always determine the order, so the low bits can carry each hash's position through the sort.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    bounds = run_bounds(sorted_hashes)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return sorted_hashes.take(bounds[:-1]), inverse


def dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct words and the keys encoded as indices into them.

    Frequent words have small ids, which go through a lookup table. Only the remaining ids need to be sorted.
    """
    small_id_limit = min(_MAX_SMALL_IDS, _SMALL_IDS_PER_WORD * keys.size)
    clipped_ids = np.minimum(keys.ravel().view(np.uint64), small_id_limit).view(
        np.int64
    )
    large_positions = np.flatnonzero(clipped_ids == small_id_limit)
    large_ids, large_inverse = _unique_with_inverse(keys.take(large_positions))
    is_used = np.zeros(small_id_limit + 1, bool)
    is_used[clipped_ids] = True
    small_ids = np.flatnonzero(is_used[:small_id_limit])
    num_negative = np.searchsorted(large_ids, 0)
    lookup = np.empty(small_id_limit + 1, np.int32)
    lookup[small_ids] = np.arange(num_negative, num_negative + len(small_ids))
    indices = lookup.take(clipped_ids)
    indices[large_positions] = large_inverse + len(small_ids) * (
        large_inverse >= num_negative
    )
    return np.concatenate(
        [large_ids[:num_negative], small_ids, large_ids[num_negative:]]
    ), indices.reshape(keys.shape)


def _compact_dictionary(
    words: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unused words from the dictionary and remap the indices."""
    is_used = np.zeros(len(words), bool)
    lookup = np.empty(len(words), np.int32)
    is_used[indices] = True
    used = np.flatnonzero(is_used)
    lookup[used] = np.arange(len(used))
    return words.take(used), lookup.take(indices)


def _pair_codes(words: np.ndarray, indices: Sequence[np.ndarray]) -> np.ndarray:
    return indices[0] * np.int64(len(words)) + indices[1]


def _sort_codes(words: np.ndarray, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """Map each key to a single integer that preserves the sort order."""
    if len(words) ** 3 > 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * len(words) + thirds


def _argsort(codes: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers. When the value range allows, pack each index into the low bits and sort in place."""
    if (codes[1:] >= codes[:-1]).all():
        return np.arange(len(codes))
    order = codes - codes.min()
    index_bits = len(codes).bit_length()
    if order.max() >> (63 - index_bits):
        return np.argsort(order)
    order <<= index_bits
    order |= np.arange(len(codes))
    order.sort()
    order &= 2**index_bits - 1
    return order


class BlockCodec:
    """Compresses numeric arrays one byte plane at a time, since high bytes are far more regular than low bytes.

    Most planes are all zeros and are omitted. A header stores the element count and a bitmap of the planes present.
    """

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        plane_mask = (
            np.bitwise_or.reduce(values.view(f"u{values.itemsize}"), keepdims=True)
            .view(np.uint8)
            .ravel()
        )
        planes = values.view(np.uint8).reshape(len(values), -1).T
        nonzero_planes = np.flatnonzero(plane_mask)
        stream = self._compressor.compressobj(len(values) * len(nonzero_planes))
        parts = [len(values).to_bytes(_COUNT_BYTES), np.packbits(plane_mask).tobytes()]
        for plane_index in nonzero_planes:
            parts += [
                stream.compress(planes[plane_index].copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*parts, stream.flush()])

    def unpack(self, packed: bytes, kind: DTypeLike) -> np.ndarray:
        count = int.from_bytes(packed[:_COUNT_BYTES])
        itemsize = np.dtype(kind).itemsize
        plane_bitmap, body = np.split(
            np.frombuffer(packed, np.uint8, offset=_COUNT_BYTES), [(itemsize + 7) // 8]
        )
        planes = np.frombuffer(self._decompressor.decompress(body), np.uint8).reshape(
            -1, count
        )
        value_bytes = np.zeros((count, itemsize), np.uint8)
        for plane_index, plane in zip(
            np.flatnonzero(np.unpackbits(plane_bitmap)), planes
        ):
            value_bytes[:, plane_index] = plane
        return np.frombuffer(value_bytes, kind)

    def spelled_block(
        self,
        shard: int,
        words: np.ndarray,
        indices: Sequence[np.ndarray],
        values: np.ndarray,
    ) -> dict:
        """Build a ``BLOCKS_SCHEMA`` row, sorted by key, from dictionary-encoded keys. Requires at least one key."""
        pairs = _pair_codes(words, indices)
        order = _argsort(_sort_codes(words, pairs, indices[2]))
        return {
            "shard": np.int32(shard),
            "words": self.pack(np.diff(words, prepend=0)),
            "pairs": self.pack(np.diff(pairs.take(order), prepend=0)),
            "thirds": self.pack(indices[2].astype(np.int32, copy=False).take(order)),
            "values": self.pack(values.take(order, axis=0)),
        }

    def block(self, shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
        """Like :meth:`spelled_block`, but for keys of raw word ids."""
        return self.spelled_block(shard, *dictionary_encode(keys), values)

    def spelled_blocks(
        self,
        words: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        shard_ids: np.ndarray,
        wanted: range,
    ) -> Iterator[pa.RecordBatch]:
        """Group dictionary-encoded keys by shard and yield a batch with a ``BLOCKS_SCHEMA`` row per non-empty ``wanted`` shard."""
        rows = [
            self.spelled_block(
                shard,
                *_compact_dictionary(words, indices.take(positions, axis=1)),
                values.take(positions, axis=0),
            )
            for shard, positions in group_by_shard(shard_ids, wanted)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def blocks(
        self, keys: np.ndarray, values: np.ndarray, shard_ids: np.ndarray, wanted: range
    ) -> Iterator[pa.RecordBatch]:
        """Like :meth:`spelled_blocks`, but for keys of raw word ids."""
        return self.spelled_blocks(*dictionary_encode(keys), values, shard_ids, wanted)

    def spelled_keys(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted word dictionary of a ``BLOCKS_SCHEMA`` row and its keys as indices into that dictionary."""
        words, pairs = (
            np.cumsum(self.unpack(block[name], np.int64)) for name in ("words", "pairs")
        )
        indices = np.empty((3, len(pairs)), np.int64)
        np.floor_divide(pairs, len(words), out=indices[0])
        np.subtract(pairs, indices[0] * len(words), out=indices[1])
        indices[2] = self.unpack(block["thirds"], np.int32)
        return words, indices

    def entries(self, block: dict, kind: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
        """Decode the keys and values of a ``BLOCKS_SCHEMA`` row."""
        words, indices = self.spelled_keys(block)
        return words.take(indices), self.unpack(block["values"], kind)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def sum_by_encoded_key(
    words: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum values by dictionary-encoded key, returning the dictionary, the sorted distinct keys and their sums."""
    codes = _sort_codes(words, _pair_codes(words, indices), indices[2])
    order = _argsort(codes)
    group_starts = run_bounds(codes.take(order))[:-1]
    values = values.take(order, axis=0)
    if len(group_starts) < len(order):
        order = order.take(group_starts)
        values = np.add.reduceat(values, group_starts)
    return words, indices.take(order, axis=1), values


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key, returning the sorted distinct keys and their sums."""
    words, indices, sums = sum_by_encoded_key(*dictionary_encode(keys), values)
    return words.take(indices), sums


def merge_encoded_sums(
    parts: Sequence[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Apply :func:`sum_by_encoded_key` across parts with separate dictionaries, re-encoding only the dictionaries."""
    dictionaries, indices, values = zip(*parts)
    words, merged_indices = dictionary_encode(np.concatenate(dictionaries))
    lookups = np.split(merged_indices, offsets([*map(len, dictionaries)])[1:-1])
    return sum_by_encoded_key(
        words, np.hstack([*map(np.take, lookups, indices)]), np.concatenate(values)
    )
