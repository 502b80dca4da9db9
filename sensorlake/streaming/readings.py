"""Streaming jobs over raw readings. Each job updates a table and returns its current contents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from sensorlake.functions.exact import finite_or_null
from sensorlake.functions.pollution import pm25_severity
from sensorlake.functions.times import next_midnight, elapsed_seconds, interval_literal
from sensorlake.model import PM25_ID, READINGS_SCHEMA
from sensorlake.operators.merge import matching, get_unmatched_rows
from sensorlake.operators.runs import merge_sessions
from sensorlake.plans.rollup import combine_summaries, daily_summaries
from sensorlake.session import checkpoint, checkpoint_and_count
from sensorlake.sources.store import PARTITION_EXPRESSIONS, TableFolder
from sensorlake.streaming.inbox import Inbox

ALLOWED_LATENESS = timedelta(days=1)
SESSION_GAP = timedelta(hours=3)

SESSIONS_SCHEMA = "sensor_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_readings bigint"


def maintain_daily_summaries(
    inbox: Inbox, output: TableFolder, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Update ``daily_summaries`` with readings received within ``lateness`` of their day's end.

    Lateness is evaluated per row, in the station's local time. A watermark is global to the
    stream, so one station whose clock runs ahead would cause other stations' readings to be
    dropped. Each micro-batch is aggregated and merged with the stored summaries of the affected
    days.
    """
    table_name = "daily_summaries"
    on_time_df = inbox.read(output.spark, READINGS_SCHEMA).filter(
        col("received_at") <= next_midnight("ts") + interval_literal(lateness)
    )
    table = output.table(
        table_name,
        daily_summaries(on_time_df).schema.toDDL(),
        PARTITION_EXPRESSIONS["day"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes.get("batch") == batch_id:
            return
        summaries_df = checkpoint(daily_summaries(batch_df))
        affected_partitions = table.count_by_partition(summaries_df)
        merged_df = combine_summaries(table.read(affected_partitions), summaries_df)
        table.replace(affected_partitions, merged_df, {"batch": batch_id})

    inbox.follow(on_time_df, output, table_name, process_batch)
    return table.read()


def keep_station_status(inbox: Inbox, output: TableFolder) -> DataFrame:
    """Update ``station_status`` with each station's latest valid PM2.5 reading and its severity.

    The streaming state holds one reading per station, and only changed rows are upserted.
    """
    table_name = "station_status"
    status_df = (
        inbox.read(output.spark, READINGS_SCHEMA)
        .dropna(subset=["location_id", "ts"])
        .filter((col("pollutant_id") == PM25_ID) & (finite_or_null("value") >= 0))
        .groupBy("location_id")
        .agg(F.max(struct("ts", "seq", "sensor_id", "value")).alias("latest"))
        .select("location_id", "latest.sensor_id", "latest.ts", "latest.value")
        .withColumn("severity", pm25_severity(col("value")))
    )
    table = output.table(table_name, status_df.schema.toDDL())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(checkpoint(batch_df), ["location_id"])

    inbox.follow(status_df, output, table_name, process_batch)
    return table.read()


def keep_sensor_spells(
    inbox: Inbox, output: TableFolder, longest_pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Update ``sensor_spells`` with per-sensor sessions, split at gaps over ``longest_pause``.

    Late readings are always counted and may merge two sessions. ``seen_readings``, partitioned by
    day, tracks processed timestamps for deduplication. It is written after the sessions, so a
    batch that fails between the two writes finds the same new readings on retry. Only sensors in
    the batch are merged, and only partitions with a superseded session are rewritten.
    """
    table_name = "sensor_spells"
    key_columns = ["sensor_id", "ts"]
    sessions_table = output.table(table_name, SESSIONS_SCHEMA, "date(ended_at)")
    seen_table = output.table(
        "seen_readings", "sensor_id bigint, ts timestamp_ntz", "date(ts)"
    )

    def update_sessions(
        new_readings_df: DataFrame, min_date: date, batch_id: int
    ) -> None:
        candidate_partitions = [
            day
            for day in sessions_table.written_partitions
            if min_date - date.fromisoformat(day) <= longest_pause + timedelta(days=1)
        ]
        partial_df, partial_count = checkpoint_and_count(
            _preaggregate_sessions(new_readings_df, longest_pause)
        )
        existing_df = checkpoint(
            matching(
                sessions_table.read(candidate_partitions),
                partial_df,
                ["sensor_id"],
                partial_count,
            )
        )
        merged_df = merge_sessions(
            existing_df.unionByName(partial_df),
            ["sensor_id"],
            interval_literal(longest_pause),
        )
        superseded_df = checkpoint(
            existing_df.join(merged_df, existing_df.columns, "anti")
        )
        affected_partitions = sessions_table.count_by_partition(superseded_df)
        unchanged_df = get_unmatched_rows(
            sessions_table.read(affected_partitions),
            superseded_df,
            superseded_df.columns,
            sum(affected_partitions.values()),
        )
        inserts_df = sessions_table.arranged(
            merged_df.join(existing_df, existing_df.columns, "anti")
        )
        sessions_table.replace(
            affected_partitions,
            unchanged_df.unionByName(inserts_df),
            {"batch": batch_id},
            arranged=True,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_partitions := seen_table.count_by_partition(batch_df):
            new_readings_df = checkpoint(
                batch_df.distinct().join(
                    seen_table.read(batch_partitions), key_columns, "anti"
                )
            )
            if sessions_table.notes.get("batch") != batch_id:
                update_sessions(
                    new_readings_df, date.fromisoformat(min(batch_partitions)), batch_id
                )
            seen_table.append(new_readings_df)

    readings_df = (
        inbox.read(output.spark, READINGS_SCHEMA).select(*key_columns).dropna()
    )
    inbox.follow(readings_df, output, table_name, process_batch)
    return sessions_table.read()


def _preaggregate_sessions(
    readings_df: DataFrame, longest_pause: timedelta
) -> DataFrame:
    """Aggregate readings into one partial session per sensor and time bucket.

    A bucket of width ``longest_pause`` cannot contain a gap that splits a session, so even a
    high-frequency sensor reduces to a few rows.
    """
    time_bucket = floor(elapsed_seconds("ts") / int(longest_pause.total_seconds()))
    return (
        readings_df.groupBy("sensor_id", time_bucket.alias("slot"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_readings"),
        )
        .drop("slot")
    )
