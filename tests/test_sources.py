import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from marketloom.errors import SchemaError
from marketloom.sources import csv_files, generated, stored
from marketloom.sources.detector_exports import read_exports
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import as_tuples, assert_rows, inject_task_failure, table


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "\\N",
        "null",
        '"',
        '""',
        "\r",
        "a\rb",
        "\n",
        "\ufeffmark",
        "tab\t",
        "x" * 50_000,
    ]
    rows = [
        (text, i, 0.1 * i, datetime(2024, 3, 31, 2, 30, 0, i), date(2024, 2, 29), text)
        for i, text in enumerate(texts)
    ]
    rows.append((None,) * 6)
    df = table(
        spark,
        "first string, n long, x double, at timestamp_ntz, day date, last string",
        rows,
    ).coalesce(2)
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_rows(csv_files.read_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_csv_columns_are_resolved_by_name_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "stores.csv").write_bytes(
        b"store_size,note,store,store_type\r\n10,x,1,A\r\n,y,2,\r\n"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "stores"), [(1, "A", 10), (2, None, None)]
    )


def test_csv_with_missing_column_is_rejected(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store,store_size\n1,10\n")
    with pytest.raises(SchemaError, match="missing columns: store_type"):
        read_table(spark, str(tmp_path), "stores")


def test_csv_validation_reports_mistyped_columns(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "store,store_type,store_size\nfirst,A,10\n2,B,1.5\n"
    )
    with pytest.raises(SchemaError, match="mistyped columns: store, store_size"):
        csv_files.read_validated_csv(
            spark, str(tmp_path / "stores.csv"), get_table_schema("stores")
        )


def test_parquet_with_missing_or_mistyped_columns_is_rejected(spark, tmp_path):
    table(spark, "store string, store_size long", [("1", 10)]).write.parquet(
        str(tmp_path / "stores.parquet")
    )
    with pytest.raises(
        SchemaError, match="missing columns: store_type; mistyped columns: store$"
    ):
        read_table(spark, str(tmp_path), "stores")


def test_reads_multiple_models_and_images_from_one_export(spark, tmp_path):
    cup = {"class_id": 4, "label": "cup", "confidence": 0.9, "box": [1, 2, 3, 4]}
    images = {
        "a.jpg": {"width": 20, "height": 10, "detections": [cup]},
        "b.jpg": {"width": 5, "height": 5, "detections": []},
    }
    document = {
        "note": "ignored",
        "models": {"old": {"images": images}, "new": {"images": {"a.jpg": {}}}},
    }
    (tmp_path / "export.json").write_text(json.dumps(document, indent=2))
    exports_df = read_exports(spark, str(tmp_path), one_document_per_file=True)
    assert_rows(
        exports_df,
        [
            ("a.jpg", "old", 20, 10, [cup]),
            ("b.jpg", "old", 5, 5, []),
            ("a.jpg", "new", None, None, None),
        ],
    )


@pytest.fixture
def totals(spark, tmp_path):
    return JobOutputs(spark, str(tmp_path)).table(
        "totals", schema=StructType.fromDDL("key string, n int"), key=["key"]
    )


def test_changes_apply_in_order_and_once_per_label(spark, totals, tmp_path):
    assert not totals.exists() and as_tuples(totals.read()) == []
    totals.append(
        table(spark, totals.schema, [("a", 1), (None, 2), ("b", 3)]), "2024-01/first"
    )
    totals.upsert(table(spark, totals.schema, [(None, 20), ("c", 4)]), "second")
    totals.delete(table(spark, totals.schema, [("a", 0)]), "third")
    totals.append(table(spark, totals.schema, [("again", 0)]), "2024-01/first")
    for result_df in (totals.read(), JobOutputs(spark, str(tmp_path)).read("totals")):
        assert_rows(result_df, [(None, 20), ("b", 3), ("c", 4)])


def test_upsert_requires_a_key(spark, tmp_path):
    with pytest.raises(ValueError, match="needs a table with a key"):
        JobOutputs(spark, str(tmp_path)).table("numbers").upsert(
            spark.range(1), "first"
        )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, totals):
    totals.replace(table(spark, totals.schema, [("a", 1)]))
    updates_df = table(spark, totals.schema, [("a", 2)])
    with pytest.raises(Exception, match="stopped for the test"):
        totals.upsert(inject_task_failure(updates_df), "change")
    assert not totals.has("change") and as_tuples(totals.read()) == [("a", 1)]
    totals.upsert(updates_df, "change")
    assert as_tuples(totals.read()) == [("a", 2)]


def test_compaction_writes_new_snapshot_and_preserves_applied_labels(
    spark, totals, monkeypatch
):
    monkeypatch.setattr(stored, "CHANGES_BEFORE_REWRITE", 2)
    for batch_id in (0, 1, 2, 0):
        totals.upsert(
            table(spark, totals.schema, [("a", batch_id), (str(batch_id), 0)]),
            f"batch{batch_id}",
        )
    assert all("-full-" in path for path in totals.read().inputFiles())
    assert_rows(totals.read(), [("a", 2), ("0", 0), ("1", 0), ("2", 0)])


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, totals, tmp_path
):
    totals.replace(
        spark.range(30_000).select(
            col("id").cast("string").alias("key"), F.hash("id").alias("n")
        )
    )
    expected = dict(as_tuples(totals.read()))
    for batch_id in range(40):
        key = str(batch_id % 23)
        (totals.upsert if batch_id % 3 else totals.delete)(
            table(spark, totals.schema, [(key, batch_id)]), f"batch{batch_id}"
        )
        expected[key] = batch_id if batch_id % 3 else None
    commit_types = [path.name.split("-")[1] for path in (tmp_path / "totals").iterdir()]
    assert (commit_types.count("full"), commit_types.count("folded")) == (
        1,
        2,
    ) and totals.has("batch0")
    for result_df in (totals.read(), JobOutputs(spark, str(tmp_path)).read("totals")):
        assert_rows(result_df, [row for row in expected.items() if row[1] is not None])


def test_append_only_table_is_never_rewritten(spark, totals, monkeypatch):
    monkeypatch.setattr(stored, "CHANGES_BEFORE_REWRITE", 2)
    for batch_id in range(5):
        totals.append(
            table(spark, totals.schema, [("a", batch_id)]), f"batch{batch_id}"
        )
    assert (
        all("-append-" in path for path in totals.read().inputFiles())
        and totals.read().count() == 5
    )


def test_republishing_replaces_table_without_deleting_files(spark, tmp_path):
    outputs = JobOutputs(spark, str(tmp_path))
    outputs.publish("numbers", spark.range(3))
    original_files = set(tmp_path.rglob("*"))
    outputs.publish("numbers", spark.range(1))
    assert as_tuples(outputs.read("numbers")) == [(0,)]
    assert original_files < set(tmp_path.rglob("*"))
    with pytest.raises(FileNotFoundError):
        outputs.read("other")


def test_generated_tables_have_expected_schemas_and_distributions(spark):
    uniform_pdf = generated.generate_uniform_table(spark, 50, 4).toPandas()
    assert (
        list(uniform_pdf) == ["col1", "col2", "col3", "col4"]
        and uniform_pdf.stack().between(0, 1, "left").all()
    )
    sales_df = generated.generate_sales(spark, 500)
    assert sales_df.schema.simpleString() == get_table_schema("ledger").simpleString()
    assert tuple(
        sales_df.agg(
            F.min("quantity"), F.max("quantity"), count_distinct("region")
        ).first()
    ) == (1, 20, 4)
    subscribers_df = generated.generate_subscribers(spark, 3000)
    assert (
        subscribers_df.schema.simpleString()
        == get_table_schema("subscribers").simpleString()
    )
    assert subscribers_df.corr("support_calls", "churn") > 0.2


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    path = str(tmp_path / "numbers.csv")
    csv_files.write_csv(df, path)
    result_df = csv_files.read_csv(spark, path, df.schema)
    assert len(result_df.inputFiles()) == 2
    assert result_df.agg(count("*"), F.sum("id")).first() == (
        600_000,
        sum(range(600_000)),
    )
