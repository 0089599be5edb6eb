"""Bounding box geometry. Boxes are structs of ``x1``, ``y1``, ``x2`` and ``y2`` in pixels from the top left."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, try_divide, when

CORNERS = ("x1", "y1", "x2", "y2")


def side_length(box: Column, axis: str) -> Column:
    """Return the width (axis ``x``) or height (axis ``y``), which is negative if the corners are swapped."""
    return box[f"{axis}2"] - box[f"{axis}1"]


def centre(box: Column, axis: str) -> Column:
    return (box[f"{axis}1"] + box[f"{axis}2"]) / 2


def area(box: Column) -> Column:
    return side_length(box, "x") * side_length(box, "y")


def intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two boxes, or 0 if the union area is not positive."""

    def overlap(axis: str) -> Column:
        low, high = f"{axis}1", f"{axis}2"
        return greatest(
            least(box_a[high], box_b[high]) - greatest(box_a[low], box_b[low]), lit(0.0)
        )

    intersection = overlap("x") * overlap("y")
    union = area(box_a) + area(box_b) - intersection
    return when(union > 0, try_divide(intersection, union)).otherwise(0.0)
