"""Reporting, maintenance and read-only SQL jobs for the sales ``ledger``."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.operators.common.joins import union_all
from marketloom.operators.ledger import reports
from marketloom.operators.ledger.guarded_sql import run_read_only
from marketloom.operators.ledger.maintenance import Ledger
from marketloom.runtime import create_local_dataframe
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table


def ledger_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total sales and compare the top region with the bottom one.

    One row per region; names are not normalized. The top region's ``verdict`` is ``more`` (higher sale count),
    ``bigger`` (higher average sale), ``both`` or ``neither``.
    """
    return reports.build_region_report(read_table(spark, data_dir, "ledger"))


def ledger_big_sales(
    spark: SparkSession, data_dir: str, region: str = "North", above: float = 250
) -> DataFrame:
    """List the ten largest sales overall and all sales in ``region`` whose amount exceeds ``above``.

    One row per list and ``rank``.
    """
    ledger = read_table(spark, data_dir, "ledger").drop("created_at")
    sales_by_list = {
        "top_ten": reports.get_top_sales(ledger),
        f"{region.lower()}_big": reports.get_sales_above(ledger, region, above),
    }
    return union_all(
        sales.select(
            lit(list_name).alias("list_name"), col("rank").cast("long"), *ledger.columns
        )
        for list_name, sales in sales_by_list.items()
    )


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger column: data type, null and distinct counts, and whether it is a candidate key.

    One row per column.
    """
    return reports.profile_columns(read_table(spark, data_dir, "ledger"))


def ledger_guarded_sql(
    spark: SparkSession, data_dir: str, statements: Sequence[str]
) -> DataFrame:
    """Run user-supplied SQL against the ``ledger`` table, allowing only read-only statements.

    One row per statement, reporting whether it succeeded, was rejected or failed. Statements run in an isolated
    session, so they cannot access the caller's temp views or leak views into the caller's session.
    """
    session = spark.newSession()
    read_table(session, data_dir, "ledger").createTempView("ledger")
    results = [
        (statement_no, *astuple(run_read_only(session, sql)))
        for statement_no, sql in enumerate(statements, 1)
    ]
    return create_local_dataframe(
        spark,
        results,
        "statement_no int, status string, row_count long, message string",
    )


def rollback_and_append(
    outputs: JobOutputs,
    sales: DataFrame,
    change: str,
    undo: int = 20,
    opening_rows: DataFrame | None = None,
) -> DataFrame:
    """Delete the stored ledger's latest ``undo`` rows, append ``sales``, publish row counts and return the table.

    Idempotent per ``change`` name: retrying an interrupted call completes it without repeating finished steps.
    """
    ledger = Ledger(outputs, opening_rows)
    deleted_count = ledger.delete_newest(undo, f"{change}_undo")
    appended_count = ledger.append(sales, f"{change}_append")
    counts = [(deleted_count, appended_count, ledger.read().count())]
    report = create_local_dataframe(
        outputs.spark, counts, "deleted long, appended long, final_count long"
    )
    outputs.publish("ledger_change", report)
    return ledger.read()


def ledger_append(
    spark: SparkSession, data_dir: str, out_dir: str, change: str, undo: int = 0
) -> DataFrame:
    """Append a batch of sales to the stored ledger after deleting its latest ``undo`` rows.

    New IDs continue from the highest remaining ID. Idempotent per ``change`` name. Returns the stored table and
    publishes the row counts as ``ledger_change``.
    """
    return rollback_and_append(
        JobOutputs(spark, out_dir), read_table(spark, data_dir, "ledger"), change, undo
    )
