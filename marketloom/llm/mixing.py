"""Mix sources to target weights using systematic sampling.

Within a source, a running total assigns each document an interval whose length is its expected number of copies. All
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Its copy count
is therefore always the floor or ceiling of the expected value. Documents are ordered by size so that the rounding
errors of similar documents cancel: a source's sampled word count misses its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.numeric import deterministic_uniform, ratio_or_zero
from marketloom.llm.corpus import replicate_rows, row_key, text_or_empty, words
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import with_row_numbers, with_running_totals
from marketloom.operators.common.sampling import DEFAULT_SEED
from marketloom.runtime import materialize, store

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2.0

# Decimal sums are order-independent, so the sample is deterministic across runs and retries.
_DECIMAL_TYPE = "decimal(18, 12)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightsFn:
    """Assign weights by source name. The key ``None`` matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightsFn:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_numbers(sources, [asc_nulls_last("source")], "rank")
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def _target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's share of the budget, redistributing any excess until no source exceeds its cap."""
    total_size, min_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.min("weight"))
    ).first()
    if min(min_weight, budget, max_epochs) < 0:
        raise ValueError("weights, budget and max_epochs may not be negative")
    weight = col("weight")
    max_size = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_size
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, weight))
        ).first()
        next_size_per_weight = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return least(weight * size_per_weight, max_size)
        size_per_weight = next_size_per_weight


def plan_mixture(
    documents: DataFrame,
    weights_fn: WeightsFn,
    budget: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    Sizes are word counts. A total of ``budget`` times the corpus size is split across sources by weight, with each
    source capped at ``max_epochs`` times its own size. If every source is capped, the mixture stays under budget.
    Null is treated as a regular source. Null or empty text has size 0, and a source of total size 0 is not sampled.
    Duplicate rows and ids count as separate documents, and ties in size are broken by a row hash. Empty input gives
    an empty result.
    """
    source_key = struct("source").alias("origin")
    sizes = store(
        documents.select(
            row_key(documents),
            source_key,
            size(words(text_or_empty())).cast("long").alias("size"),
        )
    )
    source_sizes = sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(weights_fn(source_sizes))
    sources = sources.select(
        source_key,
        "source",
        "source_size",
        _target_size(sources, budget, max_epochs).alias("target"),
    )

    expected_copies = ratio_or_zero("target", "source_size").cast(_DECIMAL_TYPE)
    joined = (
        lookup_join(sizes, sources, "origin")
        .drop("origin")
        .withColumn("expected", expected_copies)
    )
    order_by = ["size", xxhash64(lit(seed), "row_key")]
    interval_end = col("expected_so_far") + deterministic_uniform(seed, "source").cast(
        _DECIMAL_TYPE
    )
    copies = (
        (floor(interval_end) - floor(interval_end - col("expected")))
        .cast("int")
        .alias("copies")
    )
    cumulative = with_running_totals(joined, order_by, ["expected"], by=["source"])
    return cumulative.select(
        "row_key", "row_key.doc_id", "source", "size", "source_size", "target", copies
    )


def mix_documents(
    documents: DataFrame,
    weights_fn: WeightsFn,
    budget: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that :func:`plan_mixture` assigns to it."""
    return replicate_rows(
        documents, plan_mixture(documents, weights_fn, budget, max_epochs, seed)
    )
