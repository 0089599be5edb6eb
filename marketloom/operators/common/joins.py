"""Join utilities, including salted joins for skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from marketloom.functions.numeric import sum_columns, array_sum
from marketloom.runtime import cached, materialize

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_PIECE = 1_000_000
MOST_PIECES = 100_000
NUMBERS_PER_PIECE = 10_000

_WORD_BYTES = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the join key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum_columns(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType():
            payload_bytes = array_sum(
                transform(
                    value,
                    lambda element: _estimate_value_bytes(element, kind.elementType),
                )
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            payload_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            return lit(_WORD_BYTES)
    return _WORD_BYTES + zeroifnull(payload_bytes)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, estimating its size in one scan."""
    size_bytes = df.agg(
        F.sum(_estimate_value_bytes(struct(*df.columns), df.schema))
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def can_broadcast_numeric(rows: int, columns: int) -> bool:
    """Variant of :func:`can_broadcast` for a numeric table with a known row count."""
    return rows * (columns + 1) * _WORD_BYTES <= BROADCAST_BYTES


def content_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash over all columns of a row that is sensitive to the position of nulls."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = col("`" + name.replace("`", "``") + "`")
        hash_inputs += [
            value.isNull(),
            value.cast("string") if "map<" in dtype or "variant" in dtype else value,
        ]
    return xxhash64(*hash_inputs)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the ``keys`` too large for one task, with their salt bucket count in ``_pieces``.

    Load is the row count, or the sum of ``weight``, and is materialized per oversized key. The target bucket
    size is at least 1/``MOST_PIECES`` of the total load to split, so there are fewer than ``MOST_PIECES`` hot
    keys and the result can always be broadcast.
    """
    key_load_df = rows.groupBy(*keys).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("_work")
    )
    oversized_df = materialize(key_load_df.filter(col("_work") > ROWS_PER_PIECE))
    bucket_size = max(
        ROWS_PER_PIECE, (oversized_df.agg(F.sum("_work")).first()[0] or 0) / MOST_PIECES
    )
    return oversized_df.filter(col("_work") > bucket_size).select(
        *keys, ceil(col("_work") / bucket_size).alias("_pieces")
    )


def _add_salt(rows: DataFrame, hot: DataFrame, piece: str = "_piece") -> DataFrame:
    """Assign a salt bucket to each row of a ``hot`` key, and bucket 0 to all other rows.

    The salt is derived from the row's content and partition ID. This spreads both a key concentrated in one
    partition and exact duplicates across many partitions, and stays deterministic on task retries.
    """
    salt = pmod(xxhash64(content_hash(rows), spark_partition_id()), "_pieces")
    joined_df = null_safe_join(
        rows, broadcast(hot), hot.drop("_pieces").columns, "left"
    )
    return joined_df.withColumn(piece, zeroifnull(salt)).drop("_pieces")


def _replicate_hot_keys(
    rows: DataFrame, hot: DataFrame, piece: str = "_piece"
) -> DataFrame:
    """Replicate each row of a ``hot`` key once per salt bucket."""
    joined_df = rows.join(broadcast(hot), hot.drop("_pieces").columns, "left")
    salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
    return joined_df.withColumn(piece, explode(salts)).drop("_pieces")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join a materialized lookup ``table`` to possibly skewed ``rows``. ``how`` must be an inner or left join type.

    A small table is broadcast. For a larger one, an extra scan of the join keys in ``rows`` finds the hot keys,
    which are then salted. Pass ``is_small`` to reuse an earlier :func:`can_broadcast` result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small is None:
        is_small = can_broadcast(table)
    if is_small:
        return rows.join(broadcast(table), keys, how)
    hot_keys_df = find_hot_keys(rows, keys)
    return (
        _add_salt(rows, hot_keys_df)
        .join(_replicate_hot_keys(table, hot_keys_df), [*keys, "_piece"], how)
        .drop("_piece")
    )


def shuffle_lookup_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`lookup_join` on similarly sized inputs as a sort-merge join, never broadcasting either."""
    hot_keys_df = find_hot_keys(rows, [key])
    return (
        _add_salt(rows, hot_keys_df)
        .join(_replicate_hot_keys(table, hot_keys_df).hint("merge"), [key, "_piece"])
        .drop("_piece")
    )


@contextmanager
def reusable_lookup_join(
    rows: DataFrame, key: str, is_small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs a :func:`lookup_join` of ``rows`` against successive tables.

    ``is_small`` must apply to all of the tables. For large tables, hot keys are detected once, and ``rows`` is
    shuffled once and cached, partitioned by the salted join key.
    """
    if is_small:
        yield lambda table: rows.join(broadcast(table), key)
        return
    hot_keys_df = find_hot_keys(rows, [key])
    join_keys = [key, "_piece"]
    partitioned_df = (
        _add_salt(rows, hot_keys_df)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned_df):
        yield lambda table: partitioned_df.join(
            _replicate_hot_keys(table, hot_keys_df).hint("merge"), join_keys
        ).drop("_piece")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, is_small: bool | None = None
) -> DataFrame:
    """Run an inner :func:`lookup_join` on materialized tables that may both have many rows per key.

    A key is hot if its join output is too large for one task. Hot keys are salted on both sides, forming a grid
    whose cells hold roughly as many left rows as right rows.
    """
    if can_broadcast(right) if is_small is None else is_small:
        return left.join(broadcast(right), key)
    counts_df = (
        left.groupBy(key)
        .count()
        .toDF(key, "_left")
        .join(right.groupBy(key).count().toDF(key, "_right"), key)
    )
    left_buckets = least(
        ceil(sqrt(col("_pieces") * col("_left") / col("_right"))), "_pieces"
    )
    salt_grid_df = find_hot_keys(counts_df, [key], col("_left") * col("_right")).join(
        counts_df, key
    )
    salt_grid_df = materialize(
        salt_grid_df.select(
            key,
            left_buckets.alias("_across"),
            ceil(col("_pieces") / left_buckets).alias("_down"),
        )
    )
    left_hot_df, right_hot_df = (
        salt_grid_df.select(key, col(axis).alias("_pieces"))
        for axis in ("_across", "_down")
    )
    left = _replicate_hot_keys(
        _add_salt(left, left_hot_df, "_across"), right_hot_df, "_down"
    )
    right = _replicate_hot_keys(
        _add_salt(right, right_hot_df, "_down"), left_hot_df, "_across"
    )
    return left.join(right, [key, "_across", "_down"]).drop("_across", "_down")


def explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Emit one row per integer in ``[0, count)``, splitting long ranges across tasks. ``count`` must be positive."""
    chunks_df = df.withColumn(
        "_first", explode(sequence(lit(0), count - 1, lit(NUMBERS_PER_PIECE)))
    )
    indices = sequence("_first", least(col("_first") + NUMBERS_PER_PIECE, count) - 1)
    return (
        chunks_df.repartition(content_hash(chunks_df))
        .withColumn(output_col, explode(indices))
        .drop("_first")
    )
