"""Test streaming query results with out-of-order files and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlake.plans.rollup import DAILY_COLUMNS
from sensorlake.queries import sql
from sensorlake.sources.store import TableFolder
from sensorlake.streaming import facts, readings
from sensorlake.streaming.inbox import Inbox
from tests.builders import (
    fact,
    make_df,
    land,
    measurement_response,
    make_store,
    reading,
    summary,
    tables,
)
from tests.support import assert_same_rows, parse_timestamp, collect_rows


def load_responses(inbox, store, snapshot):
    facts.load_responses(inbox, snapshot.tracked(), store)
    return store.facts().drop("id")


def keep_country_means(inbox, output, snapshot):
    means_df = facts.maintain_country_means(inbox, snapshot.tables(), output)
    return means_df.select("datetime", "country", "pollutant", "avg_value", "n_facts")


# Query name -> (input table, table to inject a write failure into, job runner).
STREAMS = {
    "stream_load": ("measurement_payloads", "aqi", load_responses),
    "stream_country_means": ("aqi_batch", "counted_facts", keep_country_means),
    "stream_dedup": (
        "aqi_batch",
        "first_facts",
        lambda inbox, store, _: facts.append_deduplicated_facts(inbox, store),
    ),
    "stream_daily_rollup": (
        "readings",
        "daily_summaries",
        lambda inbox, store, _: readings.maintain_daily_summaries(inbox, store).select(
            DAILY_COLUMNS
        ),
    ),
    "stream_station_status": (
        "readings",
        "station_status",
        lambda inbox, store, _: readings.keep_station_status(inbox, store),
    ),
    "stream_sensor_uptime": (
        "readings",
        "seen_readings",
        lambda inbox, store, _: readings.keep_sensor_spells(inbox, store),
    ),
}


class FailAfterWriteInbox(Inbox):
    """Inbox that fails after the second micro-batch is written but before it is committed."""

    def follow(self, stream, target, name, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated stop")

        super().follow(stream, target, name, apply_then_fail)


@pytest.fixture
def output(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "output"))


def test_late_arriving_response_does_not_overwrite_newer_fact(spark, tmp_path):
    store = make_store(spark, tmp_path, aqi=[fact(5, "2025-04-01", 1.0)])
    newer = measurement_response(9, 100, 10, summary("2025-04-01", 9.0))
    older = measurement_response(
        3, 101, 10, summary("2025-04-01", 3.0), summary("soon", 3.0)
    )
    failed = (4, 100, 10, parse_timestamp("2025-04-07"), None)
    folder = land(tmp_path / "inbox", "measurement_payloads", [newer], [older, failed])
    facts.load_responses(
        Inbox(folder, 1), make_df(spark, "location_id bigint", [(10,)]), store
    )
    assert collect_rows(store.facts()) == [fact(5, "2025-04-01", 9.0)]
    assert collect_rows(store.read_log("quarantine"), "seq", "reasons") == [
        (3, "missing_datetime"),
        (4, "failed"),
    ]


def test_future_timestamp_does_not_drop_other_readings(tmp_path, output):
    folder = land(
        tmp_path / "inbox",
        "readings",
        [
            reading(1, "2025-04-01 10:00", 1.0),
            reading(2, "2030-01-01", 5.0, sensor=200),
        ],
        [reading(3, "2025-04-01 11:00", 2.0, received="2025-04-02")],
        [
            reading(4, "2025-04-01 12:00", 3.0, received="2025-04-03"),
            reading(5, "2025-04-01 13:00", 99.0, received="2025-04-03 00:00:01"),
        ],
    )
    summaries_df = readings.maintain_daily_summaries(Inbox(folder, 1), output)
    assert_same_rows(
        collect_rows(
            summaries_df, "sensor_id", "datetime", "value", "sd", "n_readings"
        ),
        [
            (100, parse_timestamp("2025-04-02"), 2.0, 1.0, 3),
            (200, parse_timestamp("2030-01-02"), 5.0, None, 1),
        ],
    )


def test_uptime_sessions_update_each_batch_and_merge_on_late_reading(tmp_path, output):
    def ingest_and_get_sessions(*timestamps):
        folder = land(
            tmp_path / "inbox", "readings", [reading(1, ts, None) for ts in timestamps]
        )
        return collect_rows(
            readings.keep_sensor_spells(Inbox(folder), output).drop("sensor_id")
        )

    evening = "2025-04-01 22:00"
    night = "2025-04-02 01:00"
    morning = "2025-04-02 04:00"
    later = "2025-05-01"
    assert ingest_and_get_sessions(evening, morning, later) == [
        (parse_timestamp(t), parse_timestamp(t), 1) for t in (evening, morning, later)
    ]
    assert ingest_and_get_sessions(night, morning) == [
        (parse_timestamp(evening), parse_timestamp(morning), 3),
        (parse_timestamp(later), parse_timestamp(later), 1),
    ]


def test_late_reading_does_not_rewrite_unaffected_files(tmp_path, output):
    days = ("2025-04-01", "2025-04-03", "2025-04-05")
    initial_readings = [
        reading(n, days[n % 3], 1.0, sensor=n, station=n) for n in range(30)
    ]
    folder = land(tmp_path / "inbox", "readings", initial_readings)
    jobs = readings.keep_sensor_spells, readings.keep_station_status
    files_before = [set(job(Inbox(folder), output).inputFiles()) for job in jobs]
    land(
        tmp_path / "inbox",
        "readings",
        [reading(99, "2025-04-01 02:00", 9.0, sensor=0, station=0)],
    )
    sessions_df, status_df = (job(Inbox(folder), output) for job in jobs)
    replaced_files = files_before[0] - set(sessions_df.inputFiles())
    assert [path.split("/")[-2] for path in replaced_files] == [f"part={days[0]}"]
    assert files_before[1] < set(status_df.inputFiles())
    assert collect_rows(sessions_df, "n_readings") == [(1,)] * 29 + [(2,)]
    assert collect_rows(status_df, "value") == [(1.0,)] * 29 + [(9.0,)]


def test_latest_revision_is_upserted_into_counted_facts(spark, tmp_path, output):
    stored_tables = tables(
        spark, aqi=[fact(1, "2025-01-01", 1.0), fact(2, "2025-03-01", 2.0)]
    )
    folder = land(tmp_path / "inbox", "aqi_batch", [fact(5, "2025-03-01", 3.0)])
    files_before = facts.maintain_country_means(
        Inbox(folder), stored_tables, output
    ).inputFiles()
    land(
        tmp_path / "inbox",
        "aqi_batch",
        [fact(7, "2025-03-01", 4.0)],
        [fact(6, "2025-03-01", 5.0)],
    )
    means_df = facts.maintain_country_means(Inbox(folder, 1), stored_tables, output)
    counted_facts_df = output.read("counted_facts")
    assert (
        collect_rows(means_df, "avg_value")
        == collect_rows(counted_facts_df, "value")
        == [(1.0,), (4.0,)]
    )
    unchanged_files = [path for path in files_before if path in means_df.inputFiles()]
    assert [path.split("/")[-2] for path in unchanged_files] == ["part=2025-01-01"]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    folder = land(tmp_path / "inbox", "readings")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            readings.keep_station_status, Inbox(folder, every="1 second"), output
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for seq, value in enumerate([5.0, 60.0]):
                land(
                    tmp_path / "ready", "readings", [reading(seq, "2025-04-01", value)]
                )
                (tmp_path / "ready").rename(tmp_path / "inbox" / str(seq))
                query.processAllAvailable()
                assert collect_rows(output.read("station_status"), "value") == [
                    (value,)
                ]
        finally:
            query.stop()
    assert collect_rows(future.result(), "severity") == [("Unhealthy",)]
