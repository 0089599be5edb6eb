import numpy as np
import pyarrow.parquet as pq
import pytest
from marketloom.sources.stored import JobOutputs, StoredTable
from marketloom.sources.tables import read_table
from marketloom.streaming import jobs, sql
from tests.support import assert_matches_sql

STREAMING_CASES = {
    "ledger": (jobs.stream_ledger_region_totals, sql.REGION_TOTALS),
    "invoice_lines": (jobs.stream_customer_rfm, sql.CUSTOMER_RFM),
    "dept_weeks": (jobs.stream_store_week_sales, sql.STORE_WEEK_SALES),
    "basket_lines": (jobs.stream_basket_item_support, sql.ITEM_SUPPORT),
}


def write_input_splits(data_dir, table_name, input_dir, *split_ids):
    """Split a table three ways and write the requested splits to the stream's input directory.

    Rows are assigned at random, so many arrive late and groups span multiple files.
    """
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_split_ids = np.random.default_rng(0).integers(3, size=len(rows))
    input_dir.mkdir(exist_ok=True)
    for split_id in split_ids:
        pq.write_table(
            rows.filter(row_split_ids == split_id), input_dir / f"{split_id}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_resumed_stream_matches_batch_totals(spark, odd_data, tmp_path, name):
    (job, expected), out_dir = STREAMING_CASES[name], str(tmp_path / "out")
    job(spark, write_input_splits(odd_data, name, tmp_path / "inbox", 0), out_dir)
    totals_df = job(
        spark,
        write_input_splits(odd_data, name, tmp_path / "inbox", 1, 2),
        out_dir,
        files_per_batch=1,
    )
    assert_matches_sql(totals_df, expected, odd_data)


@pytest.mark.parametrize(
    "stored_first", [False, True], ids=["before storing", "after storing"]
)
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, odd_data, tmp_path, monkeypatch, stored_first
):
    input_dir = write_input_splits(odd_data, "ledger", tmp_path / "inbox", 0, 1, 2)
    out_dir = str(tmp_path)
    original_upsert = StoredTable.upsert

    def fail_on_second_batch(table, df, label):
        if stored_first or label != "batch1":
            original_upsert(table, df, label)
        if label == "batch1":
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "upsert", fail_on_second_batch)
        jobs.stream_ledger_region_totals(spark, input_dir, out_dir, files_per_batch=1)
    assert_matches_sql(
        jobs.stream_ledger_region_totals(spark, input_dir, out_dir),
        sql.REGION_TOTALS,
        odd_data,
    )
    assert_matches_sql(
        JobOutputs(spark, out_dir).read("region_totals"), sql.REGION_TOTALS, odd_data
    )
