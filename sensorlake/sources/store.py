"""Table access for the store and for the output folders that jobs publish to."""

import uuid
from dataclasses import replace
from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, to_date

from sensorlake.model import FACT_COLUMNS, FACTS, STORED_TABLES, Tables
from sensorlake.sources import files
from sensorlake.sources.parquet import PARTITION_COLUMN, ParquetTable

# Partition granularities for daily data. Coarser ones avoid tiny files for small sensor networks.
PARTITION_EXPRESSIONS = {
    "day": "date(datetime)",
    "month": "trunc(date(datetime), 'month')",
    "year": "trunc(date(datetime), 'year')",
}

# Lineage columns stored alongside a fact's public columns: the unit conversion that produced it
# and the streamed response it came from.
FACT_LINEAGE_FIELDS = (
    "converted boolean, source_pollutant_id bigint, seq bigint, position int"
)

_LOG_ENTRY_SCHEMA = "schema string, notes struct<run string, attempt string>"


class TableFolder:
    """A folder with one subfolder per table or log. A log has a small table for each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> ParquetTable:
        """Open the latest version of a table."""
        return ParquetTable(self.spark, f"{self.path}/{name}", schema, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the result."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def log(self, name: str, run_id: str, df: DataFrame) -> DataFrame:
        """Write a run's rows to a log, replacing those from earlier attempts of the same run."""
        table = self.table(_run_table(name, run_id))
        tags = {"run": run_id, "attempt": uuid.uuid4().hex}
        table.overwrite(
            df.withColumns({key: lit(value) for key, value in tags.items()}), tags
        )
        return table.read().drop("attempt")

    def is_logged(self, name: str, run_id: str) -> bool:
        """Return whether the log contains the given run."""
        return self.table(_run_table(name, run_id)).exists

    def read_log(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read a log for one run or all runs. For all runs, the executors scan the commit logs."""
        if run_id is not None:
            return self.read(_run_table(name, run_id)).drop("attempt")

        def scan(file_format: str, schema: str) -> DataFrame:
            options = {
                "recursiveFileLookup": True,
                "pathGlobFilter": f"*.{file_format}",
            }
            return self.spark.read.load(folder, file_format, schema, **options)

        folder = f"{self.path}/{name}"
        commits_df = (
            scan("json", _LOG_ENTRY_SCHEMA)
            if files.exists(self.spark, folder)
            else None
        )
        if commits_df is None or not (commit := commits_df.first()):
            raise FileNotFoundError(f"no run is logged in {folder}")
        latest_attempt = max_by("notes.attempt", "_metadata.file_name").alias("attempt")
        latest_df = commits_df.groupBy("notes.run").agg(latest_attempt)
        return (
            scan("parquet", commit.schema)
            .join(latest_df, "attempt", "semi")
            .drop("attempt")
        )

    def quarantine(self, run_id: str, *rejected_dfs: DataFrame) -> DataFrame:
        """Log a run's rejected rows, with columns ``table``, ``reasons``, ``seq`` and ``record``."""
        return self.log(
            "quarantine", run_id, reduce(DataFrame.unionByName, rejected_dfs)
        )


class Store(TableFolder):
    """The five stored tables and the logs of the jobs that write to them.

    A table that has never been written reads as empty, so the first load creates the store.
    ``period`` sets the partition granularity of a new store's fact table.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        super().__init__(spark, path)
        self._partition_by = PARTITION_EXPRESSIONS[period]

    def table(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> ParquetTable:
        """Open the latest version of a table. The five stored tables use their predefined layout."""
        if name == FACTS.name:
            schema = f"{FACTS.schema}, {FACT_LINEAGE_FIELDS}"
            partition_by = self._partition_by
        elif name in STORED_TABLES:
            schema = STORED_TABLES[name].schema
        return super().table(name, schema, partition_by)

    def facts(self, since: date | None = None) -> DataFrame:
        """Read the facts, optionally from ``since`` onward, pruning older partitions."""
        return self.dated_facts(since).drop("day")

    def dated_facts(
        self, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read facts from ``since`` through ``until``, with the partition start date as ``day``.

        Both the date bounds and any later filter on ``day`` prune partitions.
        """
        table = self.table(FACTS.name)
        period_start = since and {
            PARTITION_EXPRESSIONS["day"]: since,
            PARTITION_EXPRESSIONS["month"]: since.replace(day=1),
            PARTITION_EXPRESSIONS["year"]: since.replace(month=1, day=1),
        }.get(table.partition_by)
        df = table.read_between(
            *(day and day.isoformat() for day in (period_start, until))
        )
        if since:
            df = df.filter(to_date("datetime") >= since)
        if until:
            df = df.filter(to_date("datetime") <= until)
        return df.select("id", *FACT_COLUMNS, col(PARTITION_COLUMN).alias("day"))

    def latest_date(self) -> date | None:
        """Return the latest fact date from the newest partition, or None if the store is empty."""
        table = self.table(FACTS.name)
        latest_df = table.read_between(max(table.written_partitions, default=None))
        return latest_df.agg(to_date(F.max("datetime"))).first()[0]

    def tables(self, since: date | None = None) -> Tables:
        """Read all five tables, optionally limiting the facts to ``since`` onward."""
        tables = self.dated_tables(since)
        return replace(tables, aqi=tables.aqi.drop("day"))

    def dated_tables(
        self, since: date | None = None, until: date | None = None
    ) -> Tables:
        """Read all five tables, using ``dated_facts`` for the fact table.

        Facts are opened before dimensions so that a concurrent load can't cause orphaned facts.
        """
        facts_df = self.dated_facts(since, until)
        dimensions = {
            name: self.read(name) for name in STORED_TABLES if name != FACTS.name
        }
        return Tables(aqi=facts_df, **dimensions)


def _run_table(log_name: str, run_id: str) -> str:
    return f"{log_name}/run-{quote(run_id, safe='')}"
