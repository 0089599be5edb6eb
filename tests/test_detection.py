from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import explode

from marketloom.functions.boxes import CORNERS
from marketloom.operators.detection.boxes import get_processed_photos
from marketloom.operators.detection.matching import find_overlapping_pairs
from marketloom.plans.detection import jobs, sql
from marketloom.sources.detector_exports import write_exports
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    get_job_test_id,
    table,
)

SQL_PARITY_CASES = [
    (jobs.detection_before_after, sql.BEFORE_AND_AFTER),
    (jobs.detection_substitute_labels, sql.SUBSTITUTE_LABELS),
    (jobs.detection_label_summary, sql.LABEL_SUMMARY),
    (jobs.detection_box_overlaps, sql.BOX_OVERLAPS),
    (jobs.detection_precision_recall, sql.DETECTOR_PRECISION_RECALL),
    (jobs.detector_training_metrics, sql.TRAINING_METRICS),
    (jobs.photo_credits, sql.PHOTO_CREDITS),
]


def make_detection(label, confidence, box):
    return {"class_id": 0, "label": label, "confidence": confidence, "box": box}


@pytest.fixture
def one_photo(tmp_path):
    plate_box = [50, 25, 150, 75]
    disjoint_box = [0, 0, 10, 10]
    detections_by_model = {
        "pretrained": [
            make_detection("fork", 0.285, disjoint_box),
            make_detection("bowl", 0.6, plate_box),
            make_detection("cup", 0.1, plate_box),
        ],
        "fine_tuned": [
            make_detection("spaghetti_bolo", 0.95, plate_box),
            make_detection("spaghetti_bolo", 0.2, disjoint_box),
        ],
        "hand_drawn": [make_detection("spaghetti_bolo", 1.0, [50, 25, 130, 75])],
    }
    rows = [
        ("spaghetti/big_plate.v2.jpg", model, 200, 100, detections)
        for model, detections in detections_by_model.items()
    ]
    return write_input_tables(tmp_path / "data", photo_detections=rows)


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_json_load_reconciles_detections_and_photos(spark, odd_data, tmp_path):
    photos_df = read_table(spark, odd_data, "photo_detections")
    outputs = JobOutputs(spark, str(tmp_path / "out"))
    write_exports(photos_df, str(tmp_path / "exports"))
    boxes_df = jobs.detections_load(spark, str(tmp_path / "exports"), outputs.folder)
    assert_matches_sql(boxes_df, sql.VALID_BOXES, odd_data)
    rejected_count = outputs.read("rejected_entries").toPandas().entries.sum()
    assert (
        boxes_df.count() + rejected_count
        == photos_df.select(explode("detections")).count()
    )
    assert_rows(outputs.read("photos"), as_tuples(photos_df.select("model", "image")))
    assert 0 < get_processed_photos(photos_df, "everyday").count() < photos_df.count()


def test_label_lines_have_four_decimals_and_are_grouped_by_photo(
    spark, odd_data, tmp_path
):
    labels = jobs.detection_label_export(spark, odd_data, str(tmp_path)).toArrow()
    assert_matches_sql(labels.drop_columns("line"), sql.TRAINING_LABELS, odd_data)
    for *_, class_id, x, y, width, height, line in as_tuples(labels):
        assert line == f"{class_id} {x:.4f} {y:.4f} {width:.4f} {height:.4f}"
    exported_rows = [
        (row.model, *row.value.split("\t"))
        for row in JobOutputs(spark, str(tmp_path)).read("label_lines").collect()
    ]
    assert_rows(labels.select(["model", "image", "line"]), exported_rows)
    photo_keys = [key for key, _ in groupby(row[:2] for row in exported_rows)]
    assert len(photo_keys) == len(set(photo_keys))


def test_before_after_report_formats_detections_as_text(spark, one_photo):
    assert_rows(
        jobs.detection_before_after(spark, one_photo).drop("image"),
        [
            (
                "big plate.v2",
                "bowl (60%), fork (29%)",
                "spaghetti bolognese (95%)",
                ["bowl", "fork"],
            )
        ],
    )
    assert_rows(
        jobs.detection_before_after(spark, one_photo, min_confidence=0.99).drop(
            "image", "photo"
        ),
        [("—", "—", [])],
    )


def test_detection_is_true_positive_when_iou_meets_threshold(
    spark, one_photo, tmp_path
):
    outputs = JobOutputs(spark, str(tmp_path))
    metrics_pdf = jobs.detection_precision_recall(
        spark, one_photo, outputs.folder
    ).toPandas()
    assert set(metrics_pdf.bar_pct[metrics_pdf.hits == 1]) == set(range(50, 85, 5))
    assert_rows(outputs.read("mean_average_precision"), [(0.7,)])
    assert_rows(
        outputs.read("grades_per_100").where("bar_pct = 50"), [(50, 50, 50, 100, 0)]
    )


@pytest.mark.parametrize("bar", [0.2, 0.5])
def test_spatial_grid_join_matches_brute_force_for_dense_multiscale_boxes(spark, bar):
    rng = np.random.default_rng(0)
    scales = 10 ** rng.uniform(-1, 2.5, (2, 200, 1))
    corners = rng.uniform(-1, 1, (2, 200, 2)) * scales
    box_sets = np.concatenate(
        [corners, corners + rng.uniform(0.3, 2, (2, 200, 2)) * scales], axis=2
    )

    expected = []
    for (index_a, box_a), (index_b, box_b) in product(*map(enumerate, box_sets)):
        intersection = np.prod(
            (np.minimum(box_a, box_b)[2:] - np.maximum(box_a, box_b)[:2]).clip(min=0)
        )
        iou = intersection / (
            np.prod(box_a[2:] - box_a[:2])
            + np.prod(box_b[2:] - box_b[:2])
            - intersection
        )
        expected += [(index_a, index_b, iou)] * bool(iou >= bar)
    schema = f"image string, label string, position int, box struct<{', '.join(f'{name}: double' for name in CORNERS)}>"
    box_dfs = (
        table(
            spark,
            schema,
            [
                ("crowd", "x", position, tuple(box))
                for position, box in enumerate(boxes)
            ],
        )
        for boxes in box_sets
    )
    assert len(expected) > 30
    assert_rows(
        find_overlapping_pairs(*box_dfs, ["image"], bar).select(
            "first.position", "second.position", "iou"
        ),
        expected,
    )


def test_best_epochs_match_sql(spark, small_data):
    assert_matches_sql(
        jobs.detector_best_epochs(spark, small_data), sql.BEST_EPOCHS, small_data
    )


def test_best_epoch_ignores_superseded_rows_and_runs_missing_the_metric(
    spark, odd_data
):
    assert_rows(
        jobs.detector_best_epochs(spark, odd_data, "mAP50").select(
            "run_id", "epoch", "map50"
        ),
        [(1, 3, 0.9)],
    )
