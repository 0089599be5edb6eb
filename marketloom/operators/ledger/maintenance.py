"""Append sales to the persisted ledger and delete the most recent ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from marketloom.operators.common.ordering import with_row_numbers
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.stored import JobOutputs


class Ledger:
    """The persisted ledger. Writes are idempotent: replaying a committed change id only returns its row count."""

    def __init__(
        self, outputs: JobOutputs, opening_rows: DataFrame | None = None
    ) -> None:
        """Open the table. If it is missing, create it empty or seed it with ``opening_rows``, preserving their ids."""
        self.table = outputs.table(
            "ledger", schema=get_table_schema("ledger"), key=["id"]
        )
        if not self.table.exists():
            self.table.replace(
                self.table.read()
                if opening_rows is None
                else opening_rows.to(self.table.schema)
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def delete_newest(self, num_rows: int, change_id: str) -> int:
        """Delete up to ``num_rows`` rows with the highest ids and return the number deleted."""
        self.table.delete(self.read().orderBy(desc("id")).limit(num_rows), change_id)
        return self.table.rows_of(change_id).count()

    def append(self, sales: DataFrame, change_id: str) -> int:
        """Append sales ordered by ``created_at`` and source id, assigning sequential ids after the current maximum."""
        if not self.table.has(change_id):
            max_id = self.read().agg(F.max("id")).first()[0] or 0
            numbered_sales = with_row_numbers(
                sales, ["created_at", "id"], "new_id", start=max_id + 1
            )
            self.table.append(
                numbered_sales.withColumn("id", col("new_id")).to(self.table.schema),
                change_id,
            )
        return self.table.rows_of(change_id).count()
