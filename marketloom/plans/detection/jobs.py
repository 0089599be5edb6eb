"""Object detection jobs over ``photo_detections`` and ``detector_files``.

A valid bounding box has a label, a confidence score and exactly four coordinates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from marketloom.operators.detection import boxes, comparison, matching, run_files
from marketloom.operators.detection.boxes import FINE_TUNED, PRETRAINED, display_label
from marketloom.operators.detection.comparison import DEFAULT_CONFIDENCE, DEFAULT_FOLDER
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.detector_exports import read_exports
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table


def _read_photo_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_detections")


def detections_load(
    spark: SparkSession,
    exports: str,
    out_dir: str | None = None,
    one_document_per_file: bool = False,
) -> DataFrame:
    """Flatten a detector's nested JSON exports into a table of bounding boxes.

    One row per valid box, published as ``boxes`` and partitioned by model. Also publishes the ``photos`` each
    model processed and the ``rejected_entries`` counts by reason.
    """
    outputs = JobOutputs(spark, out_dir)
    photos = materialize(read_exports(spark, exports, one_document_per_file))
    valid_boxes = boxes.extract_valid_boxes(photos).select(
        "model",
        "image",
        "position",
        display_label(col("label")).alias("label"),
        "confidence",
        "box.*",
    )
    published_boxes, _ = run_concurrently(
        spark,
        [
            lambda: outputs.publish("boxes", valid_boxes, partition_by=["model"]),
            lambda: outputs.publish_all(
                photos=boxes.get_processed_photos(photos),
                rejected_entries=boxes.rejected_entries(photos),
            ),
        ],
    )
    return published_boxes


def detection_before_after(
    spark: SparkSession,
    data_dir: str,
    folder: str = DEFAULT_FOLDER,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Build a text comparison of each photo's detections before and after fine-tuning.

    One row per photo in ``folder`` processed by the fine-tuned model, listing both models' detections at or
    above ``min_confidence``.
    """
    return comparison.format_comparison(
        comparison.collect_confident_boxes(
            _read_photo_detections(spark, data_dir), folder, min_confidence
        )
    )


def detection_substitute_labels(
    spark: SparkSession,
    data_dir: str,
    dish: str = DEFAULT_FOLDER,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Summarize how often each model detects ``dish`` and which labels the pretrained model predicts instead.

    Returns a single row aggregated over the photos in the dish's folder.
    """
    return comparison.summarize_substitute_labels(
        comparison.collect_confident_boxes(
            _read_photo_detections(spark, data_dir), dish, min_confidence
        ),
        dish,
    )


def detection_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections at four confidence thresholds to support threshold selection.

    One row per model, label and threshold.
    """
    return boxes.summarize_labels(
        boxes.extract_valid_boxes(_read_photo_detections(spark, data_dir))
    )


def detection_label_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export boxes as training labels, with centre and size normalized by the image dimensions.

    One row per box. The labels are also published in text format as ``label_lines``.
    """
    labels = boxes.build_training_labels(
        boxes.extract_valid_boxes(_read_photo_detections(spark, data_dir))
    )
    JobOutputs(spark, out_dir).publish(
        "label_lines",
        boxes.format_label_lines(labels),
        partition_by=["model"],
        file_format="text",
    )
    return labels


def detection_box_overlaps(
    spark: SparkSession, data_dir: str, bar: float = 0.5
) -> DataFrame:
    """Find overlapping pairs of pretrained and fine-tuned boxes, regardless of label.

    One row per pair whose intersection over union (IoU) is at or above the threshold ``bar``.
    """
    valid_boxes = boxes.extract_valid_boxes(_read_photo_detections(spark, data_dir))
    box_cols = {PRETRAINED: col("first"), FINE_TUNED: col("second")}
    pretrained_boxes, fine_tuned_boxes = (
        valid_boxes.filter(col("model") == model) for model in box_cols
    )
    return matching.find_overlapping_pairs(
        pretrained_boxes, fine_tuned_boxes, ["image"], bar
    ).select(
        "image",
        *(
            box_col.position.alias(f"{model}_position")
            for model, box_col in box_cols.items()
        ),
        *(
            display_label(box_col.label).alias(f"{model}_label")
            for model, box_col in box_cols.items()
        ),
        "iou",
    )


def detection_precision_recall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the fine-tuned detector against hand-labelled ground truth boxes.

    One row per IoU threshold from 50% to 95%. Publishes ``mean_average_precision`` and ``grades_per_100``, which
    expresses precision and recall as counts per 100 boxes.
    """
    metrics = materialize(
        matching.evaluate_detector(_read_photo_detections(spark, data_dir))
    )
    JobOutputs(spark, out_dir).publish_all(
        mean_average_precision=metrics.agg(
            avg("average_precision").alias("mean_average_precision")
        ),
        grades_per_100=metrics.select("bar_pct", *matching.counts_per_100()),
    )
    return metrics


def _read_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_files.parse_training_metrics(
        read_table(spark, data_dir, "detector_files")
    )


def detector_training_metrics(
    spark: SparkSession, data_dir: str, metric: str = "mAP50", level: float = 0.9
) -> DataFrame:
    """Parse the logs of all training runs into a long-format metrics table for plotting.

    One row per run, epoch and metric; malformed lines are skipped. ``reached_epoch`` is the run's first epoch
    with ``metric`` at or above ``level``.
    """
    return run_files.with_first_epoch_at_threshold(
        _read_training_metrics(spark, data_dir), metric, level
    )


def detector_best_epochs(
    spark: SparkSession, data_dir: str, metric: str = "mAP50-95"
) -> DataFrame:
    """Select each training run's best epoch by ``metric``; this is not necessarily the last epoch.

    One row per run that reports ``metric``, with that epoch's metrics and the equivalent counts per 100 boxes.
    """
    return run_files.find_best_epochs(
        _read_training_metrics(spark, data_dir), metric
    ).select("*", *matching.counts_per_100())


def photo_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source, author and licence of each training photo from the runs' Markdown tables.

    One row per run and credit line.
    """
    return run_files.parse_photo_credits(read_table(spark, data_dir, "detector_files"))
