"""Snapshots: read-only folders with one Parquet dataset per table, named ``<table>.parquet``.

A snapshot archives the store together with one day's inputs. Reports read it directly. To replay a
job, the archived inputs are written back unchanged as landing files, and the job runs against its
own store in the shared scratch space.
"""

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorlake.model import (
    CAPITALS_SCHEMA,
    FACT_BATCH_SCHEMA,
    INDICATORS_SCHEMA,
    READINGS_SCHEMA,
    STORED_TABLES,
    Tables,
)
from sensorlake.session import scratch_folder, run_concurrently
from sensorlake.sources import files
from sensorlake.sources.responses import FEEDS, Feed, parse_responses
from sensorlake.sources.station_lists import split_entries, tracked_stations
from sensorlake.sources.store import Store, TableFolder

SCHEMAS = {
    **{name: spec.schema for name, spec in STORED_TABLES.items()},
    **{feed.table: feed.envelope for feed in FEEDS},
    "capitals": CAPITALS_SCHEMA,
    "station_lists": "list_id bigint, line string",
    "aqi_batch": FACT_BATCH_SCHEMA,
    "readings": READINGS_SCHEMA,
    "country_indicators": INDICATORS_SCHEMA,
}

BYTES_PER_SPLIT = 128 * 1024**2
COMPRESSED_BYTES_PER_TASK = 256 * 1024


class Snapshot:
    """A snapshot and the scratch space used to replay jobs against it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._dataset(name))

    def tables(self) -> Tables:
        """Read the five stored tables."""
        return Tables(**{name: self.read(name) for name in STORED_TABLES})

    def responses(self, feed: Feed) -> DataFrame:
        """Read and parse a feed's archived responses."""
        return parse_responses(self._spread(feed.table), feed)

    def tracked(self) -> DataFrame:
        """Return the distinct stations in the archived station lists."""
        return tracked_stations(split_entries(self.read("station_lists")))

    @cached_property
    def scratch(self) -> str:
        """The scratch folder for the inputs and outputs of replayed jobs."""
        return scratch_folder(self.spark)

    def output(self) -> TableFolder:
        """Return the output folder for a replayed job's reports."""
        return TableFolder(self.spark, f"{self.scratch}/output")

    def start_store(self, path: str | None = None, period: str = "day") -> Store:
        """Create a store from the stored tables present in the snapshot, without copying data."""
        dataset_names = files.list_names(self.spark, self.path)
        store = Store(self.spark, path or f"{self.scratch}/store", period)
        for name in STORED_TABLES:
            if f"{name}.parquet" in dataset_names:
                store.table(name).adopt(self._dataset(name))
        return store

    def land(self, *names: str) -> list[str]:
        """Write archived inputs in their source format and return each one's landing folder."""
        write_tasks = (partial(self._land, name, self._spread(name)) for name in names)
        return run_concurrently(self.spark, *write_tasks)

    def land_numbered_lists(self) -> str:
        """Write the station lists partitioned by ``list_id`` and return the landing folder."""
        folder = f"{self.scratch}/landed/numbered_lists"
        self._lists_by_core().write.partitionBy("list_id").text(folder)
        return folder

    def deliveries(
        self, name: str, order_col: str, num_batches: int = 3
    ) -> Iterator[str]:
        """Land an input in batches by ascending ``order_col``, yielding its folder after each."""
        df = self.read(name)
        min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
        for batch_number in range(1, num_batches if min_value is not None else 1):
            cutoff = min_value + (max_value - min_value) * batch_number // num_batches
            in_batch = col(order_col) <= lit(str(cutoff)).cast(
                df.schema[order_col].dataType
            )
            yield self._land(name, df.filter(in_batch))
            df = df.filter(~in_batch)
        yield self._land(name, df)

    def _dataset(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it has too few input splits to use the cluster.

        Text compresses so well that a few splits can hold enough work for every core.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = files.size_in_bytes(self.spark, self._dataset(name))
        num_tasks = min(parallelism, size_bytes // COMPRESSED_BYTES_PER_TASK)
        df = self.read(name)
        has_few_splits = size_bytes < parallelism * BYTES_PER_SPLIT
        return (
            df.repartition(num_tasks, df.columns[0])
            if has_few_splits and num_tasks > 1
            else df
        )

    def _lists_by_core(self) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        return self.read("station_lists").repartition(parallelism, "list_id")

    def _land(self, name: str, df: DataFrame) -> str:
        folder = f"{self.scratch}/landed/{name}"
        if name == "station_lists":
            self._lists_by_core().select("line").write.option(
                "maxRecordsPerFile", 1
            ).text(folder)
        elif "body" in df.columns:
            writer = df.write.option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
            )
            writer.json(folder, mode="append")
        else:
            df.write.parquet(folder, mode="append")
        return folder
