"""Read and write object detection results as JSON documents nested by model, image and detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, struct

from marketloom.sources.schemas import DETECTION_LIST_TYPE

_PHOTO_TYPE = f"struct<width: int, height: int, detections: {DETECTION_LIST_TYPE}>"
EXPORT_SCHEMA = f"models map<string, struct<images: map<string, {_PHOTO_TYPE}>>>"


def read_exports(
    spark: SparkSession, path: str, one_document_per_file: bool = False
) -> DataFrame:
    """Read JSON Lines or multiline JSON exports and flatten them to one row per model and photo."""
    documents = spark.read.json(
        path, schema=EXPORT_SCHEMA, multiLine=one_document_per_file, mode="FAILFAST"
    )
    return (
        documents.select(explode("models").alias("model", "results"))
        .select("model", explode("results.images").alias("image", "photo"))
        .select("image", "model", "photo.*")
    )


def write_exports(photos: DataFrame, path: str) -> None:
    """Write one JSON document per model and photo, so document size does not grow with the table."""
    images = create_map("image", struct("width", "height", "detections"))
    photos.select(
        create_map("model", struct(images.alias("images"))).alias("models")
    ).write.json(path)
