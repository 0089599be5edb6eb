"""Match bounding boxes by intersection over union (IoU) and evaluate a detector against ground truth."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from marketloom.functions.boxes import centre, side_length, intersection_over_union
from marketloom.functions.numeric import rounded_sort_key, round_half_up, ratio_or_zero
from marketloom.operators.common.ordering import with_running_totals
from marketloom.operators.detection.boxes import (
    FINE_TUNED,
    HAND_DRAWN,
    extract_valid_boxes,
)
from marketloom.runtime import materialize

_SIZE_CLASS_RATIO = 4.0
_SUBPIXEL_SIZE_CLASSES = 8


def _meets_iou_threshold(iou: Column, threshold: float) -> Column:
    return rounded_sort_key(iou) >= round(threshold * 1e9)


def _size_class(length: Column) -> Column:
    return greatest(
        ceil(log(length) / math.log(_SIZE_CLASS_RATIO)), lit(-_SUBPIXEL_SIZE_CLASSES)
    )


def _grid_cell(coordinate: Column) -> Column:
    """Return the grid cell index for the row's ``size_class``. Cells are twice as wide as the class's largest box."""
    return floor(coordinate / (2 * F.pow(_SIZE_CLASS_RATIO, "size_class")))


def _select_nonempty_boxes(
    boxes: DataFrame, join_keys: Sequence[str], struct_name: str
) -> DataFrame:
    has_area = (side_length(col("box"), "x") > 0) & (side_length(col("box"), "y") > 0)
    return boxes.filter(has_area).select(
        *join_keys, "box", struct("position", "label", "box").alias(struct_name)
    )


def find_overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    iou_threshold: float = 0.5,
) -> DataFrame:
    """Return box pairs with equal ``join_keys`` and IoU >= ``iou_threshold``, as structs ``first`` and ``second``.

    Matching boxes have similar sizes and nearby centres, so this is a grid-based spatial join: right boxes
    are indexed by size class and grid cell, and each left box probes only the few cells that could hold a
    match. This spreads a photo with many boxes over many join keys and avoids a per-photo cross join.
    """
    if not 0 < iou_threshold <= 1:
        raise ValueError("bar must be above 0 and at most 1")
    box = col("box")
    relaxed_threshold = iou_threshold * (1 - 1e-6)
    size = greatest(side_length(box, "x"), side_length(box, "y"))
    candidate_classes = sequence(
        _size_class(size * relaxed_threshold), _size_class(size / relaxed_threshold)
    )
    probe_df = _select_nonempty_boxes(left, join_keys, "first").withColumn(
        "size_class", explode(candidate_classes)
    )
    indexed_df = _select_nonempty_boxes(right, join_keys, "second").withColumn(
        "size_class", _size_class(size)
    )
    for axis in "xy":
        midpoint = centre(box, axis)
        search_radius = (
            side_length(box, axis) * (1 - relaxed_threshold) / relaxed_threshold
        )
        nearby_cells = sequence(
            _grid_cell(midpoint - search_radius), _grid_cell(midpoint + search_radius)
        )
        probe_df = probe_df.withColumn(axis, explode(nearby_cells))
        indexed_df = indexed_df.withColumn(axis, _grid_cell(midpoint))
    return (
        probe_df.drop("box")
        .join(indexed_df.drop("box"), [*join_keys, "size_class", "x", "y"])
        .select(
            *join_keys,
            "first",
            "second",
            intersection_over_union(col("first.box"), col("second.box")).alias("iou"),
        )
        .filter(_meets_iou_threshold(col("iou"), iou_threshold))
    )


def _prepare_evaluation_boxes(photos: DataFrame) -> DataFrame:
    """Materialize deduplicated boxes, counted in ``copies``, for photos in both the fine-tuned and ground-truth sets."""

    def extract_model_boxes(model: str, other_model: str) -> DataFrame:
        other_photos = photos.filter(col("model") == other_model)
        return extract_valid_boxes(
            photos.filter(col("model") == model).join(
                other_photos, "image", "left_semi"
            )
        )

    return materialize(
        extract_model_boxes(FINE_TUNED, HAND_DRAWN)
        .union(extract_model_boxes(HAND_DRAWN, FINE_TUNED))
        .groupBy("model", "image", "label", "box", "confidence")
        .agg(F.min("position").alias("position"), count("*").alias("copies"))
    )


def _match_to_ground_truth(
    predictions: DataFrame, ground_truth: DataFrame, iou_threshold: float
) -> DataFrame:
    """Return the position and IoU of the best ground-truth match for each distinct predicted box meeting the threshold."""
    join_keys = ["image", "label"]
    distinct_boxes = (
        boxes.groupBy(*join_keys, "box").agg(F.min("position").alias("position"))
        for boxes in (predictions, ground_truth)
    )
    match_order = struct(-rounded_sort_key(col("iou")), "second.position")
    return (
        find_overlapping_pairs(*distinct_boxes, join_keys, iou_threshold)
        .groupBy(*join_keys, "first.box")
        .agg(
            min_by("second.position", match_order).alias("aim"),
            F.max("iou").alias("iou"),
        )
    )


def _count_true_positives_by_confidence(
    predictions: DataFrame, ground_truth: DataFrame, iou_threshold_pcts: Sequence[int]
) -> DataFrame:
    """Count predictions (``boxes``) and true positives (``hits_<pct>``) per distinct confidence.

    A prediction is a true positive at every IoU threshold that it meets and that no higher-confidence
    prediction matched to the same ground-truth box meets, so a single sort covers all thresholds.
    """
    # Unmatched predictions do not compete for a ground-truth box, so each gets its own window partition.
    match_window = Window.partitionBy("image", coalesce("aim", -col("position")))
    preceding_window = match_window.orderBy(desc("confidence"), "position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    true_positive_counts = (
        count_if(
            _meets_iou_threshold(col("iou"), pct / 100)
            & ~_meets_iou_threshold(col("rival_iou"), pct / 100)
        ).alias(f"hits_{pct}")
        for pct in iou_threshold_pcts
    )
    return (
        predictions.join(
            _match_to_ground_truth(
                predictions, ground_truth, min(iou_threshold_pcts) / 100
            ),
            ["image", "label", "box"],
            "left",
        )
        .withColumn("rival_iou", zeroifnull(F.max("iou").over(preceding_window)))
        .groupBy("confidence")
        .agg(F.sum("copies").alias("boxes"), *true_positive_counts)
    )


def evaluate_detector(
    photos: DataFrame, iou_threshold_pcts: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute the fine-tuned model's TP, FP and FN counts, precision, recall and average precision per IoU threshold.

    Predictions match the same-label ground-truth box with the highest IoU, which yields at most one true positive.
    """
    boxes = _prepare_evaluation_boxes(photos)
    predictions = boxes.filter(col("model") == FINE_TUNED)
    ground_truth = boxes.filter(col("model") == HAND_DRAWN)
    ground_truth_count = lit(ground_truth.agg(zeroifnull(F.sum("copies"))).first()[0])

    def compute_metrics(pct: int) -> Column:
        true_positives = zeroifnull(F.sum(f"hits_{pct}"))
        prediction_count = zeroifnull(F.sum("boxes"))
        precision_sum = F.sum(
            col(f"hits_{pct}_so_far") / col("boxes_so_far") * col(f"hits_{pct}")
        )
        return struct(
            lit(pct).alias("bar_pct"),
            true_positives.alias("hits"),
            (prediction_count - true_positives).alias("false_alarms"),
            (ground_truth_count - true_positives).alias("missed"),
            ratio_or_zero(true_positives, prediction_count).alias("precision"),
            ratio_or_zero(true_positives, ground_truth_count).alias("recall"),
            ratio_or_zero(precision_sum, ground_truth_count).alias("average_precision"),
        )

    counts = _count_true_positives_by_confidence(
        predictions, ground_truth, iou_threshold_pcts
    )
    cumulative_counts = with_running_totals(
        counts, [desc("confidence")], counts.drop("confidence").columns
    )
    return cumulative_counts.agg(
        array(*map(compute_metrics, iou_threshold_pcts)).alias("grades")
    ).select(inline("grades"))


def counts_per_100() -> list[Column]:
    """Express ``precision`` as TP and FP per 100 predictions, and ``recall`` as TP and FN per 100 ground-truth boxes."""
    precision_pct, recall_pct = (
        round_half_up(100 * col(name), 0).try_cast("int")
        for name in ("precision", "recall")
    )
    return [
        precision_pct.alias("right_per_100"),
        (100 - precision_pct).alias("false_per_100"),
        recall_pct.alias("found_per_100"),
        (100 - recall_pct).alias("missed_per_100"),
    ]
