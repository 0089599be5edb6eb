"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. Sorting all suffixes of a corpus would shuffle hundreds of times its
size, so they are first partitioned into buckets such that equal windows stay together:

1. Each window selects an *anchor* (a minimizer) based only on its content. Adjacent windows usually share an anchor
   and are grouped into one *segment*, keyed by a hash of the bytes after the anchor.
2. A window whose key occurs once cannot be a duplicate. Only the text of the remaining segments is shuffled.
3. Their suffixes are sorted by ``suffix_sort``. A window is repeated if it equals a neighbour in sort order.
4. A skewed key with too much text for one task is salted across several buckets. Each bucket emits one copy of each
   distinct window, rekeyed by a hash of all its bytes, and steps 2 to 4 are repeated on those.

Keys only determine which windows are compared. A hash collision costs time but never changes the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from marketloom.llm.arrays import (
    bytes_and_offsets,
    concat_ranges,
    run_bounds,
    slice_batches,
)
from marketloom.llm.corpus import doc_id
from marketloom.llm.expressions import let, merge_spans, replace_spans
from marketloom.llm.suffix_sort import HASH_BASE, suffix_array
from marketloom.operators.common.joins import lookup_join, union_all
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.runtime import store, temporary_tables

MIN_BYTES = 400
BUCKET_BYTES = 4 * 2**20

_GRAM_BYTES = 8
_WINDOW_BATCH_SIZE = 2**15
_MAX_SEGMENT_LENGTH = 2**12
_BLOCK_BYTES = 2**21

_OWNER_FIELD = "owner struct<doc_id: long, text_hash: long>"
_SEGMENTS_SCHEMA = f"{_OWNER_FIELD}, start int, windows int, key long, anchors int"
_RESULTS_SCHEMA = f"{_OWNER_FIELD}, repeated array<struct<start: int, bytes: int>>, undecided array<struct<start: int, key: long>>"


def _key_bytes(min_bytes: int) -> int:
    """Return the key length. Shorter keys allow more anchor positions and give fewer segments, but more shared keys."""
    return max(_GRAM_BYTES, min_bytes * 3 // 8)


def _anchors(content: np.ndarray, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield each window's anchor in batches: the leftmost minimum-hash position among those where a key fits."""
    num_candidates = min_bytes - _key_bytes(min_bytes) + 1
    for batch_start in range(0, len(content) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        num_positions = (
            min(_WINDOW_BATCH_SIZE, len(content) - min_bytes + 1 - batch_start)
            + num_candidates
            - 1
        )
        min_hashes = np.ndarray(
            num_positions, "<u8", content, offset=batch_start, strides=1
        ) * np.uint64(HASH_BASE)
        min_hashes.view("<u4")[::2] = np.arange(
            batch_start, batch_start + num_positions, dtype=np.uint32
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        yield min_hashes.astype(np.int32)


def _keys(
    content: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    view = content.data
    hashes = [
        xxh3_64_intdigest(view[start : start + length], seed)
        for start in starts.tolist()
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _anchor_runs(
    content: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and anchor of each run of windows sharing an anchor in the concatenated texts."""
    changes, anchors = [], []
    for batch_index, batch_anchors in enumerate(_anchors(content, min_bytes)):
        run_starts = run_bounds(batch_anchors)[:-1]
        changes.append(run_starts + batch_index * _WINDOW_BATCH_SIZE)
        anchors.append(batch_anchors[run_starts])
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    window_ends = bounds[1:] - min_bytes + 1
    splits = np.sort(np.concatenate([changes, bounds[:-1], window_ends]))
    rows = np.searchsorted(bounds, splits[:-1], side="right") - 1
    valid = np.flatnonzero(
        (splits[:-1] < splits[1:]) & (splits[:-1] < window_ends[rows])
    )
    starts = splits[valid]
    return (
        rows[valid],
        starts,
        splits[valid + 1] - starts,
        anchors[np.searchsorted(changes, starts, side="right") - 1],
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. Consecutive runs with the same key ("ha ha ha") form one with multiple ``anchors``."""
    for batch in slice_batches(batches, "content"):
        content, bounds = bytes_and_offsets(batch["content"])
        rows, starts, windows, anchors = _anchor_runs(content, bounds, min_bytes)
        starts = starts - bounds[rows]
        keys = _keys(content, anchors, _key_bytes(min_bytes))
        first_runs = np.flatnonzero((starts == 0) | (keys != np.roll(keys, 1)))
        is_new_anchor = anchors != np.append(-1, anchors[:-1])
        windows, anchors = (
            np.add.reduceat(counts, first_runs) for counts in (windows, is_new_anchor)
        )

        num_chunks = -(-windows // _MAX_SEGMENT_LENGTH)
        segment_ids = np.repeat(np.arange(len(first_runs)), num_chunks)
        chunk_offsets = concat_ranges(0, num_chunks) * _MAX_SEGMENT_LENGTH
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(rows[first_runs][segment_ids]),
                "start": np.int32(starts[first_runs][segment_ids] + chunk_offsets),
                "windows": np.int32(
                    np.minimum(
                        windows[segment_ids] - chunk_offsets, _MAX_SEGMENT_LENGTH
                    )
                ),
                "key": keys[first_runs][segment_ids],
                "anchors": np.int32(anchors[segment_ids]),
            }
        )


def _candidate_segments(
    segments: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Collect each ``owner``'s segments with a non-unique key into ``wanted``, with the key's number of ``buckets``."""
    num_buckets = (
        ceil(F.sum(col("windows") + min_bytes) / bucket_bytes)
        .cast("int")
        .alias("buckets")
    )
    duplicate_keys = (
        segments.groupBy("key")
        .agg(num_buckets, F.sum("anchors").alias("uses"))
        .filter(col("uses") > 1)
    )
    return (
        lookup_join(segments, store(duplicate_keys.drop("uses")), "key")
        .groupBy("owner", "start", "windows", "key", "buckets")
        .agg((count("*") > 1).alias("is_copied"))
        .groupBy("owner")
        .agg(
            collect_list(
                struct("start", "windows", "key", "buckets", "is_copied")
            ).alias("wanted")
        )
    )


def _extract_segments(texts: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """Extract each candidate's ``content``, partitioned and sorted by ``bucket``. Duplicate rows are processed once."""

    def with_content(content: Column, segment: Column) -> Column:
        salt = pmod(
            xxhash64("owner", segment["start"], segment["key"]), segment["buckets"]
        )
        return struct(
            segment["start"].alias("start"),
            xxhash64(segment["key"], salt).alias("bucket"),
            (segment["buckets"] > 1).alias("is_split"),
            segment["is_copied"].alias("is_copied"),
            substring(
                content, segment["start"] + 1, segment["windows"] + min_bytes - 1
            ).alias("content"),
        )

    segments = let(
        col("content"),
        lambda content: transform(
            "wanted", lambda segment: with_content(content, segment)
        ),
    )
    candidate_texts = top_n_per_group(texts, ["owner"], ["owner"], 1).join(
        wanted, "owner"
    )
    return (
        candidate_texts.select("owner", inline(segments))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small blocks without splitting any bucket."""
    pending = []
    for batch in slice_batches(batches, "content", _BLOCK_BYTES):
        if last_bucket_start := run_bounds(batch["bucket"].to_numpy())[-2]:
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _classify_windows(
    content: np.ndarray, bounds: np.ndarray, buckets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return two masks over the concatenated segments: repeated windows, and the first of each distinct window."""
    windows = np.diff(bounds) - min_bytes + 1
    suffixes = concat_ranges(bounds[:-1], windows)
    # Equal windows also have the same anchor offset, so buckets can be subdivided by it.
    anchor_offsets = (
        np.concatenate([*_anchors(content, min_bytes)])[suffixes] - suffixes
    )
    sub_buckets = (
        np.repeat(np.unique(buckets, return_inverse=True)[1] * min_bytes, windows)
        + anchor_offsets
    )
    suffixes, ties = suffix_array(content, suffixes, sub_buckets, min_bytes)
    is_repeated, is_first = masks = np.zeros((2, len(content)), bool)
    is_repeated[suffixes[:-1][ties]] = is_repeated[suffixes[1:][ties]] = True
    is_first[suffixes[np.append(True, ~ties)]] = True
    return masks


def _sort_block(block: pa.RecordBatch, min_bytes: int, seed: int) -> pa.RecordBatch:
    """Return each segment's ``repeated`` byte ranges and the ``undecided`` windows to compare across buckets.

    Identical segments are deduplicated before sorting.
    """
    _, unique_rows, inverse, counts = np.unique_all(
        block["content"].dictionary_encode().indices
    )
    content, bounds = bytes_and_offsets(block["content"].take(unique_rows))
    is_repeated, is_first = _classify_windows(
        content, bounds, block["bucket"].to_numpy()[unique_rows], min_bytes
    )
    starts = block["start"].to_numpy()
    is_split, is_copied = (
        block[flag].to_numpy(zero_copy_only=False) for flag in ("is_split", "is_copied")
    )

    def group_by_segment(
        positions: np.ndarray, field_name: str, values: np.ndarray
    ) -> pa.ListArray:
        segment_ids = np.searchsorted(bounds, positions, side="right") - 1
        text_offsets = np.int32(
            positions - bounds[segment_ids] + starts[unique_rows[segment_ids]]
        )
        list_offsets = np.int32(
            np.searchsorted(unique_rows[segment_ids], np.arange(len(block) + 1))
        )
        return pa.ListArray.from_arrays(
            list_offsets,
            pa.StructArray.from_arrays([text_offsets, values], ["start", field_name]),
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    partial_matches = group_by_segment(
        run_starts, "bytes", np.int32(run_ends - run_starts + min_bytes - 1)
    )
    full_spans = pa.StructArray.from_arrays(
        [starts, pc.binary_length(block["content"]).cast("int32")], ["start", "bytes"]
    )
    full_matches = pa.ListArray.from_arrays(
        np.arange(len(block) + 1, dtype=np.int32), full_spans
    )
    undecided = np.flatnonzero(
        is_first & np.repeat(is_split[unique_rows], np.diff(bounds))
    )
    return pa.record_batch(
        {
            "owner": block["owner"],
            "repeated": pc.if_else(
                is_copied | (counts[inverse] > 1), full_matches, partial_matches
            ),
            "undecided": group_by_segment(
                undecided, "key", _keys(content, undecided, min_bytes, seed)
            ),
        }
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    return (
        _sort_block(block, min_bytes, seed) for block in _rebatch_by_bucket(batches)
    )


def _repeated_spans(texts: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Materialize and return the merged ``spans`` of each ``owner`` that contains repeated text."""
    texts = texts.filter(F.length("content") >= min_bytes)
    results = []
    with temporary_tables(texts.sparkSession) as materialize:
        segments = materialize(
            texts.mapInArrow(
                partial(_find_segments, min_bytes=min_bytes), _SEGMENTS_SCHEMA
            )
        )
        while not results or not segments.isEmpty():
            candidates = _candidate_segments(segments, min_bytes, bucket_bytes)
            sort_fn = partial(_sort_buckets, min_bytes=min_bytes, seed=len(results))
            results.append(
                materialize(
                    _extract_segments(texts, candidates, min_bytes).mapInArrow(
                        sort_fn, _RESULTS_SCHEMA
                    )
                )
            )
            segments = results[-1].select("owner", inline("undecided"))
            segments = segments.withColumns({"windows": lit(1), "anchors": lit(1)})
        matches = union_all(results).select("owner", inline("repeated"))
        span = struct("start", (col("start") + col("bytes")).alias("end"))
        return store(
            matches.groupBy("owner").agg(merge_spans(collect_list(span)).alias("spans"))
        )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte offsets,
    and the ``kept`` bytes; a span boundary may split a character. All occurrences are removed, including overlapping
    ones, and matches never cross document boundaries. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. Duplicate rows match each other regardless of id, and each still produces an output
    row. Empty input gives empty output. ``bucket_bytes`` limits how much text is sorted at once and does not affect
    the result.
    """
    if min_bytes < _GRAM_BYTES or bucket_bytes < 4 * min_bytes:
        raise ValueError(
            f"min_bytes must be at least {_GRAM_BYTES}, and bucket_bytes at least four times min_bytes"
        )
    content = coalesce("text", lit("")).cast("binary")
    owner = struct(doc_id(), xxhash64(content).alias("text_hash"))
    texts = documents.select(owner.alias("owner"), content.alias("content"))

    def remove_spans(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        return replace_spans(
            slice_text, F.length(text_bytes), col("spans"), lambda span: lit("")
        ).cast("binary")

    joined = lookup_join(
        texts, _repeated_spans(texts, min_bytes, bucket_bytes), "owner", "left"
    )
    return joined.withColumn("spans", coalesce("spans", array())).select(
        "owner.doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        let(col("content"), remove_spans).alias("kept"),
    )
