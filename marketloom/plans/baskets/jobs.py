"""Market basket analysis of ``basket_lines``. Item descriptions are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.operators.baskets import itemsets, rules
from marketloom.runtime import materialize
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.1


def _mine_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float,
    min_confidence: float,
    max_size: int,
) -> DataFrame:
    itemsets_df = itemsets.find_frequent_itemsets(
        read_table(spark, data_dir, "basket_lines"), min_support, max_size
    )
    return rules.generate_association_rules(itemsets_df, min_confidence)


def basket_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    max_size: int = 3,
) -> DataFrame:
    """Mine frequent itemsets and count the baskets that contain them.

    Returns one row per itemset of up to ``max_size`` items, ranked within its size. The 20 most frequent
    items are published as ``popular_items``.
    """
    itemsets_df = itemsets.find_frequent_itemsets(
        read_table(spark, data_dir, "basket_lines"), min_support, max_size
    )
    JobOutputs(spark, out_dir).publish(
        "popular_items", itemsets.popular_items(itemsets_df)
    )
    return itemsets.rank_itemsets(itemsets_df)


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_size: int = 3,
    source: str | None = None,
) -> DataFrame:
    """Mine association rules between items that are bought together.

    Returns one row per rule. Confidence is the probability of the consequent given the antecedent, and lift is
    confidence divided by the consequent's support. The rules are published as ``basket_rules`` with a readable
    description and a ``source``, which defaults to the data directory.
    """
    rules_df = _mine_rules(spark, data_dir, min_support, min_confidence, max_size)
    annotated_df = rules_df.withColumns(
        {"rule": rules.format_rule(), "source": lit(source or data_dir)}
    )
    return (
        JobOutputs(spark, out_dir)
        .publish("basket_rules", annotated_df)
        .select(rules_df.columns)
    )


def basket_suggestions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Recommend products to offer when an item is added to the basket.

    Returns one row per item and ``rank``. Only rules with lift above 1 are used, so staples are not
    recommended on popularity alone.
    """
    return rules.recommend_items(
        _mine_rules(spark, data_dir, MIN_SUPPORT, MIN_CONFIDENCE, max_size=2), count
    )


def basket_rule_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Build a product graph from the highest-lift rules and identify the product with the highest degree.

    Returns one row per edge. The rule with the highest confidence overall is published as ``surest_rule``.
    """
    rules_df = materialize(
        _mine_rules(spark, data_dir, MIN_SUPPORT, MIN_CONFIDENCE, max_size=3)
    )
    JobOutputs(spark, out_dir).publish(
        "surest_rule", rules.highest_confidence_rule(rules_df)
    )
    return rules.build_rule_network(rules_df, count)
