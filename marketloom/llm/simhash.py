"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r have a midpoint within r/2 bits of both. Each distinct fingerprint
therefore emits all its variants within half the radius, and fingerprints that share a variant are linked.
Fingerprints are deduplicated first, so the number sharing a variant is bounded by the size of one Hamming ball
(65 at the default radius). Bucket sizes do not grow with the corpus, and no link is missed.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, col, explode, lit, struct, when

from marketloom.llm.corpus import doc_id, replicate_rows, row_key, text_or_empty
from marketloom.operators.common.components import connected_components, relabel_nodes
from marketloom.operators.common.joins import lookup_join
from marketloom.runtime import store

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLE_BATCH_SIZE = 2**16 - 1


def _shingles(text: bytes, size: int) -> Iterator[bytes]:
    """Yield word shingles. On bytes, ``lower`` only affects A to Z and ``split`` only splits on ASCII whitespace."""
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(size, len(words))))),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, total = np.zeros(BITS, np.int64), 0
    all_hashes = map(
        xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(HASH_SEED)
    )
    for hashes in batched(all_hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        total = total + len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(BITS), size)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (``hub``, ``fingerprint``) edges that connect all distinct fingerprints within ``max_distance``.

    An odd distance is split into an inner and an outer radius. A fingerprint within the inner radius of a variant is
    within ``max_distance`` of all others that share it. The smallest such fingerprint is the hub, and edges to the
    hub replace the pairwise edges.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must lie between 0 and 6; beyond that a ball has over 600,000 variants"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    value = col("fingerprint")
    variants = distinct_fingerprints.select(
        value, explode(lit(_hamming_ball_masks(outer_radius))).alias("mask")
    )
    variants = variants.select(value, value.bitwiseXOR(col("mask")).alias("variant"))
    is_inner = bit_count(value.bitwiseXOR(col("variant"))) <= inner_radius
    return (
        variants.select(
            F.min(when(is_inner, value))
            .over(Window.partitionBy("variant"))
            .alias("hub"),
            value,
        )
        .filter(col("hub") != value)
        .distinct()
        .filter(bit_count(value.bitwiseXOR(col("hub"))) <= max_distance)
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, first_agg: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``group`` and ``first``, the value of ``first_agg`` on its rows."""
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(first_agg.alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    return relabel_nodes(
        distinct_fingerprints.withColumn("group", col("fingerprint")),
        "group",
        components,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows and ids are preserved.
    Rows with a null id still link other rows, but ``component_id`` is null only if all ids in the component are null.
    Empty input gives empty output.
    """
    fingerprints = store(
        documents.select(
            doc_id(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    groups = store(_cluster_fingerprints(fingerprints, F.min("doc_id"), max_distance))
    component_ids = store(
        groups.groupBy("group").agg(F.min("first").alias("component_id"))
    )
    component_lookup = store(
        lookup_join(groups, component_ids, "group").select(
            "fingerprint", "component_id"
        )
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    fingerprints = documents.select(
        row_key(documents),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    first_agg = F.min(struct(col("row_key.doc_id").isNull(), "row_key"))
    representatives = (
        _cluster_fingerprints(fingerprints, first_agg, max_distance)
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )
    return replicate_rows(
        documents, representatives.select("first.row_key", lit(1).alias("copies"))
    )
