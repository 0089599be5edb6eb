"""Text tokenization using a pretrained vocabulary from the ``tokenizers`` library."""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from marketloom.llm.arrays import (
    bytes_and_offsets,
    offsets,
    concat_ranges,
    mix_hash,
    slice_batches,
)

# Word cache capacity in token ids: roughly three million words, or about 150 MB.
REMEMBERED_IDS = 12_000_000

_SLOT_BITS, _KEY_PARTS = 23, 3
_SLICE_BYTES = 2**18
_WORD_BATCH_SIZE = 32
# A control character sequence that is not a token in any vocabulary.
_SEPARATOR = "\x02\x01"

# Covers every kind of word boundary, to detect vocabularies whose tokenization crosses one.
_PROBE_TEXT = "It's one, two.\nOf the  2 000 (odd) cases:\n \tÉté  \u0301a , 'll do!\u00a0 中 文  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, serialized with each task, and the end-of-document token id.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> Self:
        """Read a vocabulary file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id, special_as_text)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with no padding or truncation, single-threaded by default since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.special_as_text
        return tokenizer

    def encode(
        self, batches: Iterator[pa.RecordBatch], cache: dict
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield slices of the input batches, each paired with the token ids of its ``text`` column.

        Previously encoded words are stored in ``cache``. Pass the value of an empty broadcast dictionary so that
        each Python worker reuses it across the job's tasks. Caching never affects the ids.
        """
        if "encoder" not in cache:
            cache["encoder"] = _Encoder(self)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield batch, cache["encoder"].encode(batch["text"])


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return word boundaries: spaces and newlines next to visible ASCII, and full stops or commas after a word."""
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    is_letter = (content >= ord("a")) & (content <= ord("z"))
    current = content[1:-1]
    spaces = (current == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    punctuation = ((current == ord(".")) | (current == ord(","))) & is_letter[:-2]
    newlines = (
        np.flatnonzero((current == ord("\n")) & is_visible[:-2] & is_visible[2:]) + 1
    )
    return np.concatenate(
        [np.flatnonzero(spaces | punctuation) + 1, newlines, newlines + 1]
    )


def _append_with_resize(array: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    """Append ``values`` after the first ``size`` elements, reallocating to twice the required size if needed."""
    if size + len(values) > len(array):
        array, old_array = np.empty(2 * (size + len(values)), array.dtype), array
        array[:size] = old_array[:size]
    array[size : size + len(values)] = values
    return array


class _WordCache:
    """A direct-mapped cache of each word's token ids, backed by flat arrays. A collision evicts the existing entry.

    Words are keyed by their raw bytes, so there are no false hits. Entry 0 is a sentinel that holds the end id.
    """

    def __init__(self, end_id: int) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = list(np.zeros((_KEY_PARTS, 1), np.uint64))
        self._entry_count = self.id_count = 1
        self.ids = np.array([end_id], np.int32)
        self.bounds = np.array([0, 1], np.int32)

    @staticmethod
    def keys_of(content: np.ndarray, word_bounds: np.ndarray) -> list[np.ndarray]:
        """Return each word's cache key: its leading bytes, padded with 0xFF, which never occurs in UTF-8."""
        padded = np.append(content, np.zeros(8 * _KEY_PARTS, np.uint8))
        lengths = np.minimum(np.diff(word_bounds), 8 * _KEY_PARTS)
        pad_masks = (
            np.triu(np.full((8 * _KEY_PARTS + 1, 8 * _KEY_PARTS), 0xFF, np.uint8))
            .view("<u8")
            .T
        )
        parts = (
            np.ndarray(len(content), "<u8", padded, offset=8 * part, strides=1)
            for part in range(_KEY_PARTS)
        )
        return [
            part[word_bounds[:-1]] | pad_mask[lengths]
            for part, pad_mask in zip(parts, pad_masks)
        ]

    @staticmethod
    def _slots_of(keys: list[np.ndarray]) -> np.ndarray:
        return (
            reduce(lambda acc, part: mix_hash(acc ^ part), keys, 0) >> 64 - _SLOT_BITS
        ).view(np.int64)

    def find(self, keys: list[np.ndarray]) -> np.ndarray:
        """Return each word's entry index, or 0 if it is not cached or is too long for its key to end in padding."""
        entries = self._slots[self._slots_of(keys)].astype(np.int64)
        is_hit = keys[-1] >> 56 == 0xFF
        for cached, part in zip(self._keys, keys):
            is_hit &= cached[entries] == part
        return entries * is_hit

    def add(
        self, keys: list[np.ndarray], ids: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Insert words with their concatenated token ``ids`` and return their entry indices."""
        self._slots[self._slots_of(keys)] = entries = (
            np.arange(len(ends)) + self._entry_count
        )
        self._keys = [
            _append_with_resize(cached, self._entry_count, part)
            for cached, part in zip(self._keys, keys)
        ]
        self.bounds = _append_with_resize(
            self.bounds, self._entry_count + 1, self.id_count + ends
        )
        self.ids = _append_with_resize(self.ids, self.id_count, ids)
        self._entry_count, self.id_count = self._entry_count + len(
            ends
        ), self.id_count + len(ids)
        return entries


class _Encoder:
    """Encodes each distinct word once, which is several times faster than encoding every text.

    The ids are identical as long as no token spans a word boundary, as with byte-level and end-of-word BPE.
    If a vocabulary fails this check on the probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._plain = vocabulary.tokenizer()
        self._separating = vocabulary.tokenizer()
        self._end_id = vocabulary.end_id
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memory = _WordCache(self._end_id)
        self._by_word = True
        expected = self._plain.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT])).values.to_pylist()[:-1] == expected
        )
        self._memory = _WordCache(self._end_id)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each.

        Call overhead exceeds the cost of encoding a word, so words are batched, joined by a separator none contains.
        """
        ids = []
        separator_id = self._separating.token_to_id(_SEPARATOR)
        for batch in batched(texts, _WORD_BATCH_SIZE):
            joined = _SEPARATOR.join(batch)
            can_join = self._by_word and joined.count(_SEPARATOR) < len(batch)
            tokenizer, inputs = (
                (self._separating, [joined]) if can_join else (self._plain, list(batch))
            )
            for encoding in tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            ):
                ids += [*encoding.ids, separator_id]
        ids = np.array(ids, np.int32)
        ends = np.flatnonzero(ids == separator_id)
        return np.delete(ids, ends), ends - np.arange(len(ends))

    def _entries(self, content: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Return each word's cache entry index, encoding and inserting any cache misses."""
        if self._memory.id_count > REMEMBERED_IDS:
            self._memory = _WordCache(self._end_id)
        keys = self._memory.keys_of(content, word_bounds)
        entries = self._memory.find(keys)
        misses = np.flatnonzero(entries == 0)
        words = pa.LargeStringArray.from_buffers(
            len(entries), pa.py_buffer(word_bounds), pa.py_buffer(content)
        )
        new_words = words.take(misses).dictionary_encode()
        dict_indices = new_words.indices.to_numpy()
        source_indices = np.zeros(len(new_words.dictionary), np.int64)
        source_indices[dict_indices] = misses
        encoded = self._encode_each(
            new_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        entries[misses] = self._memory.add(
            [part[source_indices] for part in keys], *encoded
        )[dict_indices]
        return entries

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, terminated by the end id."""
        content, text_bounds = bytes_and_offsets(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_word:
            is_boundary[_word_starts(content)] = True
        word_bounds = np.flatnonzero(is_boundary)
        first_words = np.searchsorted(word_bounds, text_bounds)
        entries = np.insert(self._entries(content, word_bounds), first_words[1:], 0)
        starts = self._memory.bounds[entries]
        lengths = self._memory.bounds[entries + 1] - starts
        id_bounds = offsets(lengths)[first_words + np.arange(len(first_words))]
        return pa.ListArray.from_arrays(
            id_bounds.astype(np.int32), self._memory.ids[concat_ranges(starts, lengths)]
        )


def checksums(token_ids: pa.ListArray) -> pa.Array:
    """Return the CRC-32 of each list, computed over its ids as little-endian unsigned 32-bit integers."""
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
