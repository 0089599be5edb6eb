"""Per-row array and span expressions that run in near-linear time, even on very long texts.

A *span* is a struct with a 0-based ``start`` as its first field and an exclusive ``end``.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SubstringFn = Callable[[Column, Column], Column]

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is reused or referenced in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _strides(values: Column) -> Column:
    """Return the powers of two up to the size of an array."""
    exponents = sequence(lit(0), floor(log2(size(values) + 1)))
    return transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``. The stride doubles at each step, so the cost is O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    return let(values, lambda bound: aggregate(_strides(bound), bound, scan_step))


def contains_sorted(values: Column, value: Column) -> Column:
    """Check whether an ascending array contains ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(values, index + stride) <= value, index + stride).otherwise(
            index
        )

    return get(
        values, aggregate(reverse(_strides(values)), lit(0), advance)
    ).eqNullSafe(value)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the code point span and ``value`` of each leftmost match. The pattern must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(matches, prefix_scan(segment_lengths, add), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent. Other fields come from the first span of each group."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, index: Column) -> Column:
            return when(
                (index == 0) | (span["start"] > get(max_ends, index - 1)), index
            )

        def merge_groups(group_starts: Column) -> Column:
            def last_index(group: Column) -> Column:
                return coalesce(get(group_starts, group + 1), size(sorted_spans)) - 1

            return transform(
                group_starts,
                lambda i, group: sorted_spans[i].withField(
                    "end", max_ends[last_index(group)]
                ),
            )

        return let(
            F.filter(
                transform(sorted_spans, mark_group_start), lambda i: i.isNotNull()
            ),
            merge_groups,
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return let(sort_array(spans), merge_sorted)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` slices ``text`` by code point with random access."""

    def apply_body(utf32: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    F.substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        return body(substring)

    return let(encode(text, "UTF-32"), apply_body)


def replace_spans(
    substring: SubstringFn,
    length: Column,
    merged: Column,
    replace: Callable[[Column], Column],
) -> Column:
    """Rebuild a text of the given ``length``, substituting ``replace(span)`` for each of the ``merged`` spans."""

    def build_text(spans: Column) -> Column:
        def span_end(index: Column) -> Column:
            return coalesce(get(spans, index)["end"], lit(0))

        parts = transform(
            spans,
            lambda span, i: concat(
                substring(span_end(i - 1), span["start"]), replace(span)
            ),
        )
        return concat(
            array_join(parts, ""), substring(span_end(size(spans) - 1), length)
        )

    return let(merged, build_text)
