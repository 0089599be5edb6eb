"""Read file streams and run streaming queries with exactly-once results across restarts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketloom.sources.schemas import get_table_schema
from marketloom.sources.stored import JobOutputs


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files and its trigger settings.

    Without an ``interval`` (such as ``"1 minute"``), the query processes all available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream using the declared schema of ``table_name``."""
        return (
            spark.readStream.schema(get_table_schema(table_name))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def run(self, writer: DataStreamWriter, outputs: JobOutputs, name: str) -> None:
        """Run a streaming query, resuming from the checkpoint stored alongside its output."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{outputs.folder}/{name}_progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, aggregated_df: DataFrame, outputs: JobOutputs, name: str, key: list[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's updated rows in each micro-batch and return the stored table."""
        table = outputs.table(name, schema=aggregated_df.schema, key=key)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(f"batch{batch_id}"):
                # Already committed before a restart. Spark must still execute the batch to update its state store.
                batch_df.write.save(format="noop", mode="append")
            else:
                table.upsert(batch_df, f"batch{batch_id}")

        self.run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            outputs,
            name,
        )
        return table.read()
