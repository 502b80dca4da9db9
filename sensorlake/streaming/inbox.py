"""Stream files from a landing folder in micro-batches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.store import TableFolder


@dataclass(frozen=True)
class Inbox:
    """A streaming file source: a landing folder with its trigger and rate limit settings.

    If ``every`` sets a trigger interval, such as "5 minutes", the query runs until it is stopped.
    Otherwise it processes the available files and terminates. Files are read oldest first, at most
    ``files_per_batch`` per micro-batch.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(
        self,
        spark: SparkSession,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the landing folder as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **(options or {})
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder, file_format)

    def follow(
        self,
        stream_df: DataFrame,
        target: TableFolder,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint.

        An interrupted batch is replayed with the same rows and ID. The checkpoint is stored under
        ``name`` alongside the target's tables, since neither is usable without the other.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{target.path}/stream_progress/{name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
