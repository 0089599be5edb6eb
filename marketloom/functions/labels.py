"""Column expressions for bucketing values and mapping them to labels."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a ``CASE WHEN`` expression that returns the value of the first matching rule, or ``default``."""
    result = None
    for condition, value in rules:
        result = (
            when(condition, value) if result is None else result.when(condition, value)
        )
    return lit(default) if result is None else result.otherwise(default)


def map_lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small, static mapping."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def bucket_label(
    value: Column, edges: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of the first bucket whose upper edge is at least ``value``. The last bucket is unbounded."""
    bucket = first_match(
        ((value <= edge, label) for edge, label in zip(edges, labels)), labels[-1]
    )
    return when(value.isNotNull(), bucket)


def ordinal_position(order: Sequence[str], name: Column | str) -> Column:
    """Return the 1-based position of ``name`` in ``order``, or 0 if it is not found."""
    name = col(name) if isinstance(name, str) else name
    return array_position(lit(list(order)).cast("array<string>"), name)
