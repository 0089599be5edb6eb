"""Compare three survival models on the same train/test split."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from marketloom.operators.churn.subscribers import KEYS, LABEL
from marketloom.operators.common.joins import union_all
from marketloom.operators.common.ordering import global_window
from marketloom.operators.common.sampling import (
    in_class_fraction,
    shuffle_within_classes,
)
from marketloom.operators.survival.features import SurvivalFeatures
from marketloom.operators.survival.forest import fit_forest
from marketloom.operators.survival.grading import (
    EvaluationPlan,
    auc_over_time,
    brier_over_time,
    concordance,
)
from marketloom.operators.survival.linear import fit_cox, fit_ranker
from marketloom.operators.survival.timeline import Timeline
from marketloom.runtime import repartition_across_cores, materialize, run_concurrently

MODELS = {"cox": fit_cox, "forest": fit_forest, "ranker": fit_ranker}


def _train_and_test_concordance(predicted: DataFrame) -> DataFrame:
    c_index = col("c_index")
    is_test = col("is_test")
    return (
        concordance(predicted, ["model", "is_test"])
        .groupBy("model")
        .agg(
            F.max(when(~is_test, c_index)).alias("train_c"),
            F.max(when(is_test, c_index)).alias("test_c"),
        )
        .withColumn("gap", col("train_c") - col("test_c"))
    )


def compare_survival_models(
    customers: DataFrame, test_fraction: float = 0.3
) -> tuple[DataFrame, DataFrame]:
    """Return each model's concordance index and integrated Brier score, and its time-dependent test AUC."""
    spark = customers.sparkSession
    split_df = repartition_across_cores(
        shuffle_within_classes(customers, LABEL, KEYS)
    ).withColumn("is_test", in_class_fraction(test_fraction))
    train_df = split_df.filter(~col("is_test"))
    test_df = split_df.filter("is_test")
    features, train_timeline, test_timeline = run_concurrently(
        spark,
        [
            partial(SurvivalFeatures.fit, train_df),
            partial(Timeline.of, train_df),
            partial(Timeline.of, test_df),
        ],
    )
    if not train_timeline.customers:
        raise ValueError("there are no complete subscribers to learn from")
    plan = EvaluationPlan.of(test_timeline, train_timeline)

    def fit_and_predict(name: str) -> DataFrame:
        predicted = MODELS[name](train_df, features, train_timeline).predict(
            split_df, plan.months
        )
        return materialize(
            predicted.select(
                lit(name).alias("model"), "is_test", "tenure", LABEL, "risk", "survival"
            )
        )

    predicted = union_all(
        run_concurrently(spark, [partial(fit_and_predict, name) for name in MODELS])
    )
    test_predictions = predicted.filter("is_test")
    c_indices, auc_scores = run_concurrently(
        spark,
        [
            partial(_train_and_test_concordance, predicted),
            partial(auc_over_time, test_predictions, plan, ["model"]),
        ],
    )
    brier_scores = (
        brier_over_time(test_predictions, plan, ["model"])
        .select("model", "integrated_brier")
        .distinct()
    )
    summary = c_indices.join(brier_scores, "model", "left").select(
        "model",
        lit(train_timeline.customers + test_timeline.customers)
        .cast("long")
        .alias("customers"),
        lit(test_timeline.customers).cast("long").alias("test_rows"),
        *c_indices.drop("model").columns,
        "integrated_brier",
        (
            row_number().over(global_window().orderBy(desc("test_c"), "model")) == 1
        ).alias("is_best"),
    )
    return summary, auc_scores
