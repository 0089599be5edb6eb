"""Subscriber data cleaning and feature preparation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count_if, desc, row_number

from marketloom.functions.statistics import correlation
from marketloom.operators.common.encoding import CategoryEncoding
from marketloom.operators.common.ordering import with_row_numbers, global_window
from marketloom.operators.common.sampling import (
    DEFAULT_SEED,
    in_class_fraction,
    shuffle_within_classes,
)
from marketloom.runtime import repartition_across_cores

KEYS = ("source_file", "customer_id")
LABEL = "churn"
FEATURES = (
    "age",
    "gender",
    "tenure",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "subscription_type",
    "contract_length",
    "total_spend",
    "last_interaction",
)
TEXT_FEATURES = ("gender", "subscription_type", "contract_length")
TRAIN_FRACTION = 0.8


def drop_incomplete_rows(subscribers: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Empty strings do not count as null."""
    return subscribers.dropna()


def assign_subscriber_ids(cleaned_df: DataFrame) -> DataFrame:
    """Assign a consecutive surrogate key across all exports, since customer ids are only unique per export."""
    numbered_df = with_row_numbers(
        cleaned_df, [desc("source_file"), "customer_id"], "subscriber_no"
    )
    return numbered_df.select(*KEYS, "subscriber_no", *FEATURES, LABEL)


def count_dropped_per_export(subscribers: DataFrame) -> DataFrame:
    """Count the rows per export that are ``kept`` and that are ``dropped`` for containing a null."""
    has_null = array_contains(
        array(*(col(name).isNull() for name in subscribers.columns)), True
    )
    return subscribers.groupBy("source_file").agg(
        count_if(~has_null).alias("kept"), count_if(has_null).alias("dropped")
    )


def build_modelling_table(
    cleaned_df: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, CategoryEncoding]:
    """Return the materialized, encoded subscribers with a random rank within each class, and the fitted encoding."""
    encoding = CategoryEncoding.fit(cleaned_df, TEXT_FEATURES)
    return (
        repartition_across_cores(
            shuffle_within_classes(encoding.encode(cleaned_df), LABEL, KEYS, seed)
        ),
        encoding,
    )


def is_training() -> Column:
    """Return a predicate that selects the stratified training split of the modelling table."""
    return in_class_fraction(TRAIN_FRACTION)


def feature_correlations(encoded_df: DataFrame) -> DataFrame:
    """Compute each feature's correlation with churn, flagging the highest, the lowest and the closest to zero."""
    corr = col("correlation")

    def is_first(sort_key: Column) -> Column:
        rank = row_number().over(
            global_window().orderBy(sort_key.asc_nulls_last(), "feature")
        )
        return corr.isNotNull() & (rank == 1)

    return (
        encoded_df.agg(*(correlation(name, LABEL).alias(name) for name in FEATURES))
        .unpivot([], list(FEATURES), "feature", "correlation")
        .withColumns(
            {
                "is_highest": is_first(-corr),
                "is_lowest": is_first(corr),
                "is_weakest": is_first(F.abs(corr)),
            }
        )
    )
