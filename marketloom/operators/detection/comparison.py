"""Compare a model's detections on photos of a new dish before and after fine-tuning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    format_string,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from marketloom.operators.detection.boxes import (
    FINE_TUNED,
    PRETRAINED,
    box_rejection_reason,
    display_label,
)

DEFAULT_FOLDER = "spaghetti"
DEFAULT_CONFIDENCE = 0.25
NO_DETECTIONS_TEXT = "—"


def collect_confident_boxes(
    photos: DataFrame,
    folder: str = DEFAULT_FOLDER,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Return confident ``before`` and ``after`` boxes per photo the fine-tuned model processed, by descending confidence."""

    def box_if_confident(detection: Column, index: Column) -> Column:
        box = struct(
            -detection.confidence,
            index,
            display_label(detection.label).alias("label"),
            detection.confidence.alias("confidence"),
        )
        return when(
            box_rejection_reason(detection).isNull()
            & (detection.confidence >= min_confidence),
            box,
        )

    def select_detections(model: str, col_name: str) -> DataFrame:
        return photos.filter(
            (col("model") == model) & col("image").startswith(f"{folder}/")
        ).select("image", col("detections").alias(col_name))

    def filter_and_sort(col_name: str) -> Column:
        return sort_array(
            array_compact(transform(coalesce(col_name, array()), box_if_confident))
        ).alias(col_name)

    joined = select_detections(FINE_TUNED, "after").join(
        select_detections(PRETRAINED, "before"), "image", "left"
    )
    return joined.select("image", filter_and_sort("before"), filter_and_sort("after"))


def _format_boxes(boxes_col: str) -> Column:
    def format_box(box: Column) -> Column:
        # Round before scaling to avoid floating-point error, so 0.285 becomes 29%.
        return format_string(
            "%s (%d%%)",
            box.label,
            F.round(F.round(box.confidence, 2) * 100).cast("long"),
        )

    return when(
        size(boxes_col) > 0, array_join(transform(boxes_col, format_box), ", ")
    ).otherwise(NO_DETECTIONS_TEXT)


def format_comparison(confident_boxes: DataFrame) -> DataFrame:
    """Format the output of :func:`collect_confident_boxes` as text, such as ``bowl (60%), fork (29%)``."""
    file_stem = regexp_replace(substring_index("image", "/", -1), r"\.[^.]*\z", "")
    return confident_boxes.select(
        "image",
        translate(file_stem, "_", " ").alias("photo"),
        _format_boxes("before").alias("pretrained_sees"),
        _format_boxes("after").alias("fine_tuned_sees"),
        array_distinct("before.label").alias("pretrained_labels"),
    )


def summarize_substitute_labels(
    confident_boxes: DataFrame, new_label: str = DEFAULT_FOLDER, top_n: int = 3
) -> DataFrame:
    """Count the photos where each model detects ``new_label`` and list the pretrained model's most frequent labels."""
    top_labels = (
        confident_boxes.select(explode("before.label").alias("label"))
        .groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(top_n)
    )
    return confident_boxes.agg(
        count("*").alias("photos"),
        *(
            count_if(exists(col_name, lambda box: box.label.contains(new_label))).alias(
                f"named_{col_name}"
            )
            for col_name in ("before", "after")
        ),
        lit([label for label, _ in top_labels])
        .cast("array<string>")
        .alias("substitutes"),
        lit([box_count for _, box_count in top_labels])
        .cast("array<long>")
        .alias("substitute_boxes"),
    )
