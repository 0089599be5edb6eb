"""A persisted table of customer totals, updated incrementally from batches of invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, zeroifnull
from pyspark.sql.types import StructType

from marketloom.operators.common.joins import can_broadcast
from marketloom.operators.customers.transactions import filter_valid_lines
from marketloom.runtime import materialize
from marketloom.sources.stored import JobOutputs

_TOTALS_SCHEMA = (
    "first_date date, last_date date, orders bigint, line_count bigint, revenue double"
)


class CustomerTable:
    """Customer totals, plus an invoice history that prevents double-counting orders.

    A merge first appends the batch's per-invoice totals, then upserts the affected customers. Each
    step is atomic and tagged with the batch ID, so merges are idempotent: replaying a batch only
    applies the steps that have not been committed yet.
    """

    def __init__(self, outputs: JobOutputs) -> None:
        self.invoices = outputs.table(
            "delivered_invoices",
            schema=StructType.fromDDL(
                f"customer_id bigint, invoice string, {_TOTALS_SCHEMA}"
            ),
        )
        self.customers = outputs.table(
            "customers",
            schema=StructType.fromDDL(f"customer_id bigint, {_TOTALS_SCHEMA}"),
            key=["customer_id"],
        )

    def merge(self, lines_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of raw invoice lines, unless ``batch_id`` has already been applied."""
        if not self.invoices.has(batch_id):
            self.invoices.append(
                self._invoice_totals(filter_valid_lines(lines_df)), batch_id
            )
        self.customers.upsert(
            self._updated_customers(self.invoices.rows_of(batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per customer, as of the last completed merge."""
        tenure_days = datediff("last_date", "first_date").alias("tenure_days")
        return self.customers.read().select(
            "customer_id",
            "first_date",
            "last_date",
            tenure_days,
            "orders",
            "line_count",
            "revenue",
        )

    def _invoice_totals(self, valid_df: DataFrame) -> DataFrame:
        """Aggregate totals per invoice, setting ``orders`` to 1 only the first time an invoice is ingested.

        Only history files within the batch's invoice number range are read. For a small batch, a broadcast
        semi-join also filters the history to the batch's customers to avoid shuffling all of it.
        """
        batch_df = materialize(
            valid_df.groupBy("customer_id", "invoice").agg(
                F.min("day").alias("first_date"),
                F.max("day").alias("last_date"),
                count("*").alias("line_count"),
                F.sum("revenue").alias("revenue"),
            )
        )
        in_range = col("invoice").between(
            *batch_df.agg(F.min("invoice"), F.max("invoice")).first()
        )
        existing_df = (
            self.invoices.read()
            .filter(in_range & (col("orders") == 1))
            .select("customer_id", "invoice", "orders")
        )
        if can_broadcast(customer_ids_df := batch_df.select("customer_id")):
            existing_df = existing_df.join(
                broadcast(customer_ids_df), "customer_id", "left_semi"
            )
        joined_df = batch_df.join(existing_df, ["customer_id", "invoice"], "left")
        return joined_df.withColumn("orders", 1 - zeroifnull("orders"))

    def _updated_customers(self, invoices_df: DataFrame) -> DataFrame:
        increments_df = _aggregate_by_customer(invoices_df)
        return _aggregate_by_customer(
            self.customers.read()
            .join(increments_df, "customer_id", "left_semi")
            .unionByName(increments_df)
        )


def _aggregate_by_customer(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in ("orders", "line_count", "revenue")),
    )
