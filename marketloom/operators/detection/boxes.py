"""Explode each photo's detections into one row per bounding box and summarize them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from marketloom.functions.boxes import CORNERS, centre, side_length
from marketloom.functions.labels import first_match, map_lookup

PRETRAINED = "pretrained"
FINE_TUNED = "fine_tuned"
HAND_DRAWN = "hand_drawn"

# Display name overrides for raw labels.
DISPLAY_LABELS = {"spaghetti_bolo": "spaghetti bolognese"}


def display_label(label: Column) -> Column:
    return map_lookup(label, DISPLAY_LABELS, label)


def box_rejection_reason(detection: Column) -> Column:
    """Return the reason a detection fails validation, or null if it is valid."""
    has_corners = (size(detection.box) == len(CORNERS)) & (
        size(array_compact(detection.box)) == len(CORNERS)
    )
    return first_match(
        [
            (detection.label.isNull(), "no label"),
            (detection.confidence.isNull(), "no confidence"),
            (has_corners, None),
        ],
        "not four coordinates",
    )


def _entries(photos: DataFrame) -> DataFrame:
    return photos.select(
        "model",
        "image",
        "width",
        "height",
        posexplode("detections").alias("place", "entry"),
    )


def extract_valid_boxes(photos: DataFrame) -> DataFrame:
    """Return one row per valid box. ``position`` is its 1-based index in the unfiltered detections array."""
    detection = col("entry")
    box = struct(
        *(get(detection.box, index).alias(name) for index, name in enumerate(CORNERS))
    )
    return (
        _entries(photos)
        .filter(box_rejection_reason(detection).isNull())
        .select(
            "model",
            "image",
            "width",
            "height",
            (col("place") + 1).alias("position"),
            "entry.class_id",
            "entry.label",
            "entry.confidence",
            box.alias("box"),
        )
    )


def rejected_entries(photos: DataFrame) -> DataFrame:
    """Count invalid detections by rejection reason."""
    return (
        _entries(photos)
        .groupBy(box_rejection_reason(col("entry")).alias("reason"))
        .agg(count("*").alias("entries"))
        .dropna()
    )


def get_processed_photos(photos: DataFrame, folder: str | None = None) -> DataFrame:
    """Return the photos each model processed, with or without detections, optionally filtered to ``folder``."""
    processed = photos.select("model", "image")
    return (
        processed
        if folder is None
        else processed.filter(col("image").startswith(f"{folder}/"))
    )


def summarize_labels(
    boxes: DataFrame, threshold_pcts: Sequence[int] = (10, 25, 50, 75)
) -> DataFrame:
    """Count boxes and photos per model and label at each confidence threshold, including zero counts."""
    confidence = col("confidence")
    per_photo = boxes.groupBy(
        "model", display_label(col("label")).alias("label"), "image"
    ).agg(
        F.max(confidence).alias("confidence"),
        *(
            count_if(confidence >= pct / 100).alias(f"from_{pct}")
            for pct in threshold_pcts
        ),
    )
    threshold_stats = (
        struct(
            lit(pct).alias("threshold_pct"),
            F.sum(f"from_{pct}").alias("boxes"),
            count_if(confidence >= pct / 100).alias("photos"),
            F.max(when(confidence >= pct / 100, confidence)).alias("best_confidence"),
        )
        for pct in threshold_pcts
    )
    return (
        per_photo.groupBy("model", "label")
        .agg(array(*threshold_stats).alias("levels"))
        .select("model", "label", inline("levels"))
    )


def build_training_labels(boxes: DataFrame) -> DataFrame:
    """Normalize box coordinates by image size and format each box as a YOLO label line."""
    box = col("box")
    normalized_coords = {
        "x_centre": centre(box, "x") / col("width"),
        "y_centre": centre(box, "y") / col("height"),
        "box_width": side_length(box, "x") / col("width"),
        "box_height": side_length(box, "y") / col("height"),
    }
    return (
        boxes.filter((col("width") > 0) & (col("height") > 0))
        .withColumns({"class_id": zeroifnull("class_id"), **normalized_coords})
        .select(
            "model",
            "image",
            "position",
            "class_id",
            *normalized_coords,
            format_string(
                "%d %.4f %.4f %.4f %.4f", "class_id", *normalized_coords
            ).alias("line"),
        )
    )


def format_label_lines(labels: DataFrame) -> DataFrame:
    """Format tab-separated image names and label lines per model, keeping each photo's lines contiguous."""
    sorted_labels = labels.repartition("model", "image").sortWithinPartitions(
        "model", "image", "position"
    )
    return sorted_labels.select(
        concat_ws("\t", "image", "line").alias("value"), "model"
    )
