from datetime import datetime

import pytest

from marketloom.operators.ledger.guarded_sql import run_read_only
from marketloom.operators.ledger.maintenance import Ledger
from marketloom.operators.ledger.reports import build_region_report
from marketloom.plans.ledger import jobs, sql
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.stored import JobOutputs
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    inject_task_failure,
    get_job_test_id,
    table,
)

SQL_PARITY_CASES = [
    (jobs.ledger_region_report, sql.REGION_REPORT),
    (jobs.ledger_big_sales, sql.BIG_SALES),
    (jobs.ledger_column_profile, sql.COLUMN_PROFILE),
]


def make_sale(sale_id, product="Widget", region="North", amount=10.0, day=1):
    return sale_id, product, region, 1, amount, datetime(2025, 1, day)


def sales(spark, rows):
    return table(spark, get_table_schema("ledger"), rows)


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, request, data, job, expected):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), expected, data_dir)


@pytest.mark.parametrize(
    ("north", "south", "verdict"),
    [
        ([100] * 4, [300], "more"),
        ([400], [100, 200], "bigger"),
        ([300, 300], [100], "both"),
        ([100], [100], "neither"),
        ([100], [None], None),
    ],
)
def test_region_report_identifies_revenue_driver_of_top_region(
    spark, north, south, verdict
):
    rows = [
        make_sale(0, region=region, amount=amount)
        for region, amounts in [("North", north), ("South", south)]
        for amount in amounts
    ]
    assert_rows(
        build_region_report(sales(spark, rows)).select("region", "rank", "verdict"),
        [("North", 1, verdict), ("South", 2, None)],
    )


def test_rollback_and_append_is_idempotent_after_failure(
    spark, tmp_path, many_partitions
):
    outputs = JobOutputs(spark, str(tmp_path))
    initial_df = sales(spark, [make_sale(sale_id, "old") for sale_id in (1, 4, 5, 9)])
    batch_df = sales(
        spark,
        [make_sale(7, "third", day=2), make_sale(8, "second"), make_sale(2, "first")],
    )
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.rollback_and_append(
            outputs,
            inject_task_failure(batch_df),
            "january",
            undo=2,
            opening_rows=initial_df,
        )
    assert_rows(Ledger(outputs).read().select("id"), [(1,), (4,)])

    for _ in range(2):
        ledger_df = jobs.rollback_and_append(
            outputs, batch_df, "january", undo=2, opening_rows=initial_df
        )
        assert_rows(
            ledger_df.select("id", "product"),
            [(1, "old"), (4, "old"), (5, "first"), (6, "second"), (7, "third")],
        )
        assert_rows(outputs.read("ledger_change"), [(2, 3, 5)])
    assert_rows(outputs.read("ledger"), as_tuples(ledger_df))


def test_append_creates_missing_ledger_with_ids_starting_at_one(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, ledger=[make_sale(70), make_sale(80)])
    assert_rows(
        jobs.ledger_append(spark, data_dir, str(tmp_path / "out"), "first", undo=50),
        [make_sale(1), make_sale(2)],
    )


def test_guarded_sql_returns_results_in_order_and_continues_after_errors(
    spark, tmp_path
):
    expected_by_statement = {
        "sElEcT * FROM ledger;": ("ok", 2),
        "SELECT * FROM nowhere": ("error", None),
        "SELECT amount / 0 FROM ledger": ("error", None),
        "SELECT 1; DROP VIEW ledger": ("refused", None),
        "SELECT 1; SELECT 2": ("error", None),
        "SELECT * FROM ledger ORDER BY amount": ("ok", 2),
        "SELECT * FROM ledger WHERE false": ("ok", 0),
        "SELEKT": ("error", None),
        " ; ": ("empty", None),
        "DROP VIEW ledger": ("refused", None),
        "/* delete */ with r as (select 'drop; it' from ledger where id = 1) from r select * ; -- done": (
            "ok",
            1,
        ),
    }
    results = jobs.ledger_guarded_sql(
        spark,
        write_input_tables(tmp_path, ledger=[make_sale(1), make_sale(2)]),
        list(expected_by_statement),
    ).collect()
    assert [(row.status, row.row_count) for row in results] == list(
        expected_by_statement.values()
    )
    assert all(
        row.message.startswith("Error") == (row.status == "error") for row in results
    )
    assert not spark.catalog.tableExists("ledger")


# Synthetic test statements that attempt to bypass the read-only check.
@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM stored",
        "INSERT OVERWRITE stored SELECT 1",
        "WITH q AS (SELECT * FROM stored) INSERT INTO stored SELECT * FROM q",
        "FROM stored INSERT INTO stored SELECT id",
        "CREATE OR REPLACE TEMP VIEW stored AS SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "EXECUTE IMMEDIATE 'INSERT INTO stored SELECT 1'",
        "BEGIN INSERT INTO stored SELECT 1; END",
        "SELECT reflect('java.lang.Math', 'abs', -1)",
        "SELECT (SELECT try_reflect('java.lang.Math', 'abs', -1))",
        "SELECT TRANSFORM(id) USING 'cat' FROM stored",
    ],
)
def test_run_read_only_rejects_unsafe_statements(spark, tmp_path, statement):
    session = spark.newSession()
    session.range(3).write.parquet(str(tmp_path / "stored"))
    session.sql(
        f"CREATE TEMP VIEW stored USING parquet OPTIONS (path '{tmp_path}/stored')"
    )
    assert run_read_only(session, statement).status == "refused"
    assert session.table("stored").count() == 3
