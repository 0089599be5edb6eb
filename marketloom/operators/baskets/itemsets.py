"""Frequent itemset mining with a maximum itemset size.

Receipt lines are scanned once and reduced to distinct basket contents. Lines are deduplicated first, so the
rows collected per basket are bounded by the number of distinct items. Itemsets are then extended one item at
a time, pruning infrequent ones at each level. Spark ML's FP-growth has no size limit, so a few identical long
baskets would make it enumerate all of their subsets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from marketloom.operators.common.joins import lookup_join, union_all
from marketloom.operators.common.ordering import with_running_totals
from marketloom.runtime import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    compute_task_count,
)

BASKET_KEYS = ("member_number", "basket_date")
LONG_BASKET = 40

# The number of frequent items is bounded by the mean basket size divided by the minimum support.
MAX_ITEMS = 200_000

_LONG_BASKET_COST_PER_TASK = (2_000, 2_000_000)


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets (items in code-point order) with their ``baskets`` counts, and the ``total`` basket count."""

    counts: DataFrame
    total: int


def basket_items(lines: DataFrame) -> DataFrame:
    """Select the basket keys and ``item`` from receipt lines, dropping rows where any of them is null."""
    return lines.dropna(subset=[*BASKET_KEYS, "item_description"]).select(
        *BASKET_KEYS, col("item_description").alias("item")
    )


def _extend_itemsets(prefixes: DataFrame, item_col: str) -> DataFrame:
    """Extend each row's itemset with each of its ``later`` items, producing one row per extension."""
    return (
        prefixes.select("*", posexplode("later").alias("place", item_col))
        .withColumn("later", F.slice("later", col("place") + 2, F.size("later")))
        .drop("place")
    )


def _explode_first_items(
    distinct_baskets: DataFrame, frequent_items: list[str], long_basket_cost: int
) -> DataFrame:
    """Explode each basket into one row per frequent item (``item_1``), with the frequent items after it in ``later``.

    ``long_basket_cost`` is the sum of the squared sizes of the long baskets. Those baskets are repartitioned
    after the explode to avoid skew, so that no single task processes an entire long basket.
    """
    baskets = distinct_baskets.select(
        "times",
        F.filter("items", lambda item: item.isin(frequent_items)).alias("later"),
    )
    if not long_basket_cost:
        return _extend_itemsets(baskets, "item_1")
    is_long = F.size("later") > LONG_BASKET
    num_partitions = compute_task_count(
        distinct_baskets.sparkSession, long_basket_cost, *_LONG_BASKET_COST_PER_TASK
    )
    repartitioned = _extend_itemsets(baskets.filter(is_long), "item_1").repartition(
        num_partitions
    )
    return _extend_itemsets(baskets.filter(~is_long), "item_1").unionByName(
        repartitioned
    )


def find_frequent_itemsets(
    lines: DataFrame, min_support: float = 0.001, max_size: int = 3
) -> FrequentItemsets:
    """Find the itemsets with at most ``max_size`` items and a support of at least ``min_support``."""
    distinct_baskets = materialize(
        basket_items(lines)
        .distinct()
        .groupBy(*BASKET_KEYS)
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("times"))
    )
    basket_size = F.size("items").cast("long")
    total, long_basket_cost = distinct_baskets.agg(
        zeroifnull(F.sum("times")),
        zeroifnull(F.sum(when(basket_size > LONG_BASKET, basket_size * basket_size))),
    ).first()

    basket_count = F.sum("times").alias("baskets")
    is_frequent = col("baskets") >= math.ceil(Fraction(str(min_support)) * total)
    item_counts = (
        distinct_baskets.select(explode("items").alias("item"), "times")
        .groupBy("item")
        .agg(basket_count)
    )
    frequent_item_rows = collect_bounded(
        item_counts.filter(is_frequent), MAX_ITEMS, "frequent items"
    )
    singletons = [([row.item], row.baskets) for row in frequent_item_rows]
    levels = [
        create_local_dataframe(
            lines.sparkSession, singletons, "itemset array<string>, baskets long"
        )
    ]

    candidates = _explode_first_items(
        distinct_baskets, [row.item for row in frequent_item_rows], long_basket_cost
    )
    for size in range(2, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = _extend_itemsets(candidates, item_cols[-1])
        frequent = materialize(
            candidates.groupBy(*item_cols).agg(basket_count).filter(is_frequent)
        )
        levels.append(frequent.select(array(*item_cols).alias("itemset"), "baskets"))
        if size < max_size:
            candidates = lookup_join(candidates, frequent, item_cols, "left_semi")
    return FrequentItemsets(union_all(levels), total)


def rank_itemsets(itemsets: FrequentItemsets) -> DataFrame:
    """Return each itemset with its support and its rank among itemsets of the same size. Ties share a rank."""
    with_size = itemsets.counts.withColumn("size", F.size("itemset"))
    histogram = with_size.groupBy("size", "baskets").agg(F.count("*").alias("sets"))
    running_totals = with_running_totals(
        histogram, [desc("baskets")], ["sets"], by=["size"]
    )
    rank = (col("sets_so_far") - col("sets") + 1).cast("int")
    return with_size.join(running_totals, ["size", "baskets"]).select(
        "itemset",
        "size",
        "baskets",
        try_divide("baskets", lit(itemsets.total)).alias("support"),
        rank.alias("rank"),
    )


def popular_items(itemsets: FrequentItemsets, count: int = 20) -> DataFrame:
    """Return the ``count`` most frequent items with their support, also expressed as "1 in N baskets"."""
    return (
        itemsets.counts.filter(F.size("itemset") == 1)
        .orderBy(desc("baskets"), "itemset")
        .limit(count)
        .select(
            col("itemset")[0].alias("item"),
            try_divide("baskets", lit(itemsets.total)).alias("support"),
            F.round(itemsets.total / col("baskets"))
            .cast("long")
            .alias("one_basket_in"),
        )
    )
