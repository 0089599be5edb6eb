"""Parse the text artifacts of detector training runs into DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)

from marketloom.functions.text import parse_finite_number, strip_whitespace, split_lines
from marketloom.operators.common.ordering import top_n_per_group

METRICS_FILE = "training/results.csv"
CREDITS_FILE = "CREDITS.md"

# Columns to read from the metrics file, mapped to their display names.
METRIC_NAMES = {
    "metrics/precision(B)": "precision",
    "metrics/recall(B)": "recall",
    "metrics/mAP50(B)": "mAP50",
    "metrics/mAP50-95(B)": "mAP50-95",
    "train/box_loss": "train box loss",
    "val/box_loss": "validation box loss",
    "train/cls_loss": "train class loss",
    "val/cls_loss": "validation class loss",
}

# Evaluation metrics, mapped to their column names when pivoted to one row per epoch.
SCORE_COLUMNS = {
    "precision": "precision",
    "recall": "recall",
    "mAP50": "map50",
    "mAP50-95": "map50_95",
}


def _read_file_lines(files: DataFrame, file_name: str) -> DataFrame:
    return files.filter(col("file_name") == file_name).select(
        "run_id", split_lines("content").alias("lines")
    )


def parse_training_metrics(files: DataFrame) -> DataFrame:
    """Return one row per run, epoch and metric, skipping malformed lines and keeping the last line per epoch.

    Files are repartitioned by run while still compact text, so downstream per-run steps need no further shuffle.
    """
    header = transform(split(get("lines", 0), ","), lambda name: trim(name))
    column_indices = array(
        *(
            array_position("header", name).cast("int") - 1
            for name in ["epoch", *METRIC_NAMES]
        )
    )

    def get_cell(index: int) -> Column:
        return trim(get("cells", col("places")[index]))

    epoch = when(get_cell(0).rlike(r"^[+-]?[0-9]+\z"), get_cell(0).try_cast("int"))
    metric_values = array(
        *(
            parse_finite_number(get_cell(index))
            for index in range(1, len(METRIC_NAMES) + 1)
        )
    )
    return (
        _read_file_lines(files.repartition("run_id"), METRICS_FILE)
        .withColumn("header", header)
        .select(
            "run_id",
            "lines",
            size("header").alias("width"),
            column_indices.alias("places"),
        )
        .select(
            "run_id", "width", "places", posexplode("lines").alias("line_no", "line")
        )
        .withColumn("cells", split("line", ","))
        .filter((col("line_no") > 0) & (size("cells") == col("width")))
        .groupBy("run_id", epoch.alias("epoch"))
        .agg(max_by(metric_values, "line_no").alias("values"))
        .select(
            "run_id",
            "epoch",
            explode(map_from_arrays(lit(list(METRIC_NAMES.values())), "values")).alias(
                "metric", "value"
            ),
        )
        .dropna()
    )


def with_first_epoch_at_threshold(
    metrics: DataFrame, metric: str = "mAP50", threshold: float = 0.9
) -> DataFrame:
    """Add each run's first epoch at which ``metric`` reached ``threshold``, or null if it never did."""
    qualifying_epoch = when(
        (col("metric") == metric) & (col("value") >= threshold), col("epoch")
    )
    return metrics.withColumn(
        "reached_epoch", F.min(qualifying_epoch).over(Window.partitionBy("run_id"))
    )


def find_best_epochs(metrics: DataFrame, metric: str = "mAP50-95") -> DataFrame:
    """Return the epoch with the highest ``metric``, and its scores, per run that reports it. Ties go to the earliest."""

    def get_metric_value(name: str) -> Column:
        return F.max(when(col("metric") == name, col("value")))

    score_cols = (
        get_metric_value(name).alias(column) for name, column in SCORE_COLUMNS.items()
    )
    epochs = (
        metrics.groupBy("run_id", "epoch")
        .agg(get_metric_value(metric).alias("merit"), *score_cols)
        .dropna(subset="merit")
    )
    return top_n_per_group(epochs, ["run_id"], [desc("merit"), "epoch"], 1).drop(
        "merit", "rank"
    )


def parse_photo_credits(files: DataFrame) -> DataFrame:
    """Parse each run's Markdown table of photo credits. Data rows have four cells, the first in backticks."""
    cells = transform(
        split(btrim(strip_whitespace(col("line")), lit("|")), r"\|"),
        lambda cell: strip_whitespace(cell),
    )
    file, original, author, licence = (get("cells", index) for index in range(4))
    return (
        _read_file_lines(files, CREDITS_FILE)
        .select("run_id", posexplode("lines").alias("place", "line"))
        .withColumn("cells", cells)
        .filter((size("cells") == 4) & file.startswith("`"))
        .select(
            "run_id",
            (col("place") + 1).alias("line_no"),
            btrim(file, lit("`")).alias("file"),
            original.alias("original"),
            author.alias("author"),
            licence.alias("license"),
        )
    )
