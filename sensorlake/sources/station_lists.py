"""Station lists: headerless CSV files with a single row of tracked station IDs.

Reads and writes both use the comma as the record separator, so a row of any length is split across
tasks and never loaded into memory in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, regexp_extract, split, when

from sensorlake.sources.parquet import CommitLog

_TRIM_PATTERN = r"(?Us)\S(?:.*\S)?"
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_LIST_FOLDER_PATTERN = r"/list_id=(-?[0-9]+)/[^/]*\z"


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty entries of a list file, a folder of lists, or a list saved by a job.

    ``location_id`` is null if ``entry`` is not a valid ID. ``list_id`` comes from a partition
    folder such as ``list_id=3``, if there is one. ``file`` always holds the source file path.
    """
    if last_commit := CommitLog(spark, path).last:
        path = f"{path}/{last_commit['folder']}"
    raw_df = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
    file_path = col("_metadata.file_path")
    return _parse_entries(
        raw_df.select(
            regexp_extract(file_path, _LIST_FOLDER_PATTERN, 1)
            .try_cast("bigint")
            .alias("list_id"),
            file_path.alias("file"),
            col("value").alias("entry"),
        )
    )


def split_entries(lists_df: DataFrame) -> DataFrame:
    """Explode archived lists (``list_id``, ``line``) into one row per non-empty entry."""
    return _parse_entries(
        lists_df.select("list_id", explode(split("line", ",")).alias("entry"))
    )


def tracked_stations(entries_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``location_id`` values."""
    return entries_df.select("location_id").dropna().distinct()


def count_listings(entries_df: DataFrame) -> DataFrame:
    """Return the entry count and lowest ``list_id`` for each ``location_id``."""
    return (
        entries_df.dropna(subset="location_id")
        .groupBy("location_id")
        .agg(count("*").alias("times_listed"), F.min("list_id").alias("first_list_id"))
    )


def save_station_list(stations_df: DataFrame, path: str) -> None:
    """Replace the list at ``path`` with the ``location_id`` of every row, one file per task."""
    commit_log = CommitLog(stations_df.sparkSession, path)
    folder = commit_log.new_folder_name()
    stations_df.select("location_id").write.csv(f"{path}/{folder}", lineSep=",")
    commit_log.add({"folder": folder})


def _parse_entries(raw_df: DataFrame) -> DataFrame:
    entry = col("entry")
    return (
        raw_df.withColumn("entry", regexp_extract(entry, _TRIM_PATTERN, 0))
        .filter(entry != "")
        .withColumn(
            "location_id", when(entry.rlike(_ID_PATTERN), entry.try_cast("bigint"))
        )
    )
