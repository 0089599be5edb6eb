"""Association rules, and the item recommendations and product network derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    size,
    try_divide,
)

from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.baskets.itemsets import FrequentItemsets
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.runtime import materialize


def _rule_sort_order() -> list[Column | str]:
    return [
        rounded_sort_key(col("lift")).desc(),
        desc("confidence"),
        "antecedent",
        "consequent",
    ]


def generate_association_rules(
    itemsets: FrequentItemsets, min_confidence: float = 0.1
) -> DataFrame:
    """Return every antecedent/consequent split of a frequent itemset that meets ``min_confidence``."""

    def select_items(bit: int) -> Column:
        return F.filter("itemset", lambda _, index: getbit("division", index) == bit)

    bitmasks = sequence(lit(1), F.pow(2, size("itemset")).cast("long") - 2)
    rules = (
        itemsets.counts.filter(size("itemset") > 1)
        .withColumn("division", explode(bitmasks))
        .select(
            select_items(1).alias("antecedent"),
            select_items(0).alias("consequent"),
            col("baskets").alias("baskets_both"),
        )
    )
    for name in ("antecedent", "consequent"):
        rules = rules.join(itemsets.counts.toDF(name, f"baskets_{name}"), name)
    joint_count, antecedent_count, consequent_count = (
        col(f"baskets_{name}") for name in ("both", "antecedent", "consequent")
    )
    return rules.filter(joint_count / antecedent_count >= min_confidence).select(
        "antecedent",
        "consequent",
        joint_count,
        antecedent_count,
        consequent_count,
        try_divide(joint_count, lit(itemsets.total)).alias("support"),
        (joint_count / antecedent_count).alias("confidence"),
        (
            joint_count
            * float(itemsets.total)
            / (antecedent_count.cast("double") * consequent_count)
        ).alias("lift"),
    )


def format_rule() -> Column:
    """Format a rule for display, such as ``bread, butter → milk``."""
    return concat_ws(
        " → ", array_join("antecedent", ", "), array_join("consequent", ", ")
    )


def recommend_items(rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top recommendations per item from item-to-item rules with lift above 1, ranked by lift."""
    positive_rules = rules.filter(
        (size("antecedent") == 1) & (size("consequent") == 1) & (col("lift") > 1)
    )
    return top_n_per_group(
        positive_rules, ["antecedent"], _rule_sort_order(), top_n
    ).select(
        col("antecedent")[0].alias("item"),
        "rank",
        col("consequent")[0].alias("suggestion"),
        "support",
        "confidence",
        "lift",
    )


def highest_confidence_rule(rules: DataFrame) -> DataFrame:
    """Return the rule with the highest confidence."""
    return rules.orderBy(desc("confidence"), *_rule_sort_order()).limit(1)


def build_rule_network(rules: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the item-to-item edges of the top rules by lift, annotated with the highest-degree item (the hub)."""
    edges = materialize(
        top_n_per_group(rules, [], _rule_sort_order(), top_n, "rule_rank")
        .withColumn("from_item", explode("antecedent"))
        .select(
            "rule_rank",
            "from_item",
            explode("consequent").alias("to_item"),
            "lift",
            "confidence",
        )
    )
    neighbours = (
        edges.select("from_item", "to_item")
        .union(edges.select("to_item", "from_item"))
        .distinct()
    )
    hub, degree = neighbours.groupBy("from_item").count().orderBy(
        desc("count"), "from_item"
    ).first() or ("", 0)
    return edges.withColumns({"hub": lit(hub), "hub_partners": lit(degree)})
