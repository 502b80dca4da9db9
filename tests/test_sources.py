"""Tests for reading and writing tables, logs, landed responses, station lists and databases."""

import os
import re
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from sensorlake.session import scratch_folder, shared_folder
from sensorlake.sources import parquet, station_lists
from sensorlake.sources.parquet import (
    MAX_FOLDERS_PER_PARTITION,
    CommitLog,
    ParquetTable,
)
from sensorlake.sources.responses import COUNTRY_FEED, read_responses
from sensorlake.sources.store import Store, TableFolder
from tests.builders import FETCHED_AT, fact, make_df, land, responses, table, tables
from tests.support import (
    parse_timestamp,
    physical_plan,
    collect_rows,
    stopped_before_commit,
)

SCHEMA = "day string, n int"
MON, TUE, WED, THU = (f"2025-03-0{day}" for day in range(3, 7))


@pytest.fixture
def days(spark, tmp_path):
    """Return a factory that opens a new handle to the same date-partitioned table."""
    return lambda: ParquetTable(spark, str(tmp_path / "a table"), SCHEMA, "date(day)")


def test_replace_does_not_rewrite_other_partitions(spark, days):
    days().overwrite(make_df(spark, SCHEMA, [(MON, 1), (TUE, 2), (WED, 3)]))
    original_files = days().read([MON]).inputFiles()
    days().replace([TUE, WED], make_df(spark, SCHEMA, [(TUE, 4), (THU, 5)]))
    days().append(make_df(spark, SCHEMA, [(THU, 6)]))
    assert collect_rows(days().read()) == [(MON, 1), (TUE, 4), (THU, 5), (THU, 6)]
    assert collect_rows(days().read_between(WED), "day", "n") == [(THU, 5), (THU, 6)]
    assert (
        days().read([MON]).inputFiles() == original_files and len(original_files) == 1
    )
    assert [path.rpartition("=")[2] for path in days().superseded_folders()] == [
        TUE,
        WED,
    ]


def test_append_compacts_partition_when_folder_limit_is_exceeded(spark, days):
    rows = [(MON, n) for n in range(MAX_FOLDERS_PER_PARTITION + 1)]
    for row in rows:
        days().append(make_df(spark, SCHEMA, [row]))
    assert collect_rows(days().read()) == rows and len(days().current_folders()) == 1


def test_small_upserts_are_stored_as_patches_until_threshold_or_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "MOST_PATCHES", 3)
    schema = f"{SCHEMA}, value int"
    table = ParquetTable(spark, str(tmp_path), schema, "date(day)")
    expected = {(day, n): 0 for day in (MON, TUE, WED) for n in range(20)}
    table.overwrite(make_df(spark, schema, [(*key, 0) for key in expected]))

    def apply_and_get_rewritten_partitions(*rows):
        folders_before = set(table.current_folders())
        (
            table.upsert(make_df(spark, schema, rows), ["day", "n"])
            if rows
            else table.compact()
        )
        expected.update({row[:2]: row[2] for row in rows})
        assert collect_rows(table.read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
        assert table.read([MON]).count() == sum(day == MON for day, _ in expected)
        return re.findall(
            r"part=(\S+)",
            " ".join(sorted(set(table.current_folders()) - folders_before)),
        )

    assert (
        apply_and_get_rewritten_partitions((MON, 1, 1), (MON, 20, 1), (TUE, 1, 1)) == []
    )
    assert (
        apply_and_get_rewritten_partitions((MON, 1, 2), (MON, 3, 2), (TUE, 1, 2)) == []
    )
    assert apply_and_get_rewritten_partitions(
        (MON, 1, 3), (MON, 2, 3), (WED, 1, 3), (THU, 1, 3)
    ) == [MON, THU]
    assert apply_and_get_rewritten_partitions((WED, 2, 4)) == [TUE, WED]
    assert apply_and_get_rewritten_partitions((TUE, 1, 5)) == []
    assert (
        apply_and_get_rewritten_partitions() == [TUE]
        and len(table.current_folders()) == 4
    )


def test_commit_log_finds_latest_entry_at_every_length(spark, tmp_path):
    for num_commits in range(10):
        commit_log = CommitLog(spark, str(tmp_path))
        assert (commit_log.length, commit_log.last.get("number", 0)) == (
            num_commits,
            num_commits,
        )
        commit_log.add({"number": num_commits + 1})


def test_opening_table_with_legacy_layout_raises(spark, tmp_path):
    (tmp_path / "_journal").mkdir()
    with pytest.raises(ValueError, match="earlier layout"):
        ParquetTable(spark, str(tmp_path), SCHEMA)


def test_writes_are_atomic_and_readers_have_snapshot_isolation(spark, days):
    days().overwrite(make_df(spark, SCHEMA, [(MON, 1)]))
    snapshot_df = days().read()
    with pytest.raises(Exception, match="stopped"):
        days().overwrite(
            snapshot_df.selectExpr("day", "int(raise_error('stopped')) AS n")
        )
    assert collect_rows(days().read()) == [(MON, 1)]
    days().overwrite(snapshot_df.selectExpr("day", "n + 1 AS n"))
    assert (collect_rows(snapshot_df), collect_rows(days().read())) == (
        [(MON, 1)],
        [(MON, 2)],
    )


def test_conflicting_concurrent_write_is_rejected(spark, days):
    first_writer, second_writer = days(), days()
    first_writer.append(make_df(spark, SCHEMA, [(MON, 1)]))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(spark, SCHEMA, [(MON, 2)]))
    assert collect_rows(days().read()) == [(MON, 1)]


def test_replace_supersedes_adopted_data_without_modifying_source(
    spark, days, tmp_path
):
    source_path = str(tmp_path / "source")
    make_df(spark, SCHEMA, [(MON, 1), (TUE, 2)]).write.parquet(source_path)
    days().adopt(source_path)
    days().replace([TUE], make_df(spark, SCHEMA, [(TUE, 3)]))
    days().append(make_df(spark, SCHEMA, [(MON, 4)]))
    assert collect_rows(days().read()) == [(MON, 1), (MON, 4), (TUE, 3)]
    assert collect_rows(days().read([TUE])) == [(TUE, 3)]
    assert collect_rows(days().read([])) == []
    assert collect_rows(spark.read.parquet(source_path)) == [(MON, 1), (TUE, 2)]
    with pytest.raises(FileExistsError):
        days().adopt(source_path)


def test_log_keeps_latest_committed_attempt_per_run(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    for run_id, value in [("_in/a*b", 1), ("..", 2), ("_in/a*b", 3)]:
        folder.log("events", run_id, make_df(spark, "n int", [(value,)]))
    with stopped_before_commit("events"):
        folder.log("events", "..", make_df(spark, "n int", [(4,)]))
    assert collect_rows(folder.read_log("events")) == [(2, ".."), (3, "_in/a*b")]
    assert collect_rows(folder.read_log("events", "..")) == [(2, "..")]
    with pytest.raises(FileNotFoundError):
        folder.read_log("events", "other")


@pytest.mark.parametrize("period", ["day", "month", "year"])
def test_date_filters_prune_fact_partitions(spark, tmp_path, period):
    facts = [
        fact(1, "2025-02-10", 1.0),
        fact(2, "2025-03-10", 2.0),
        fact(3, "2025-03-20", 3.0),
    ]
    Store(spark, str(tmp_path), period).table("aqi").append(table(spark, "aqi", facts))
    store = Store(spark, str(tmp_path))
    recent_df = store.facts(since=date(2025, 3, 20))
    assert collect_rows(recent_df) == facts[2:] and len(recent_df.inputFiles()) == 1
    assert store.latest_date() == date(2025, 3, 20)
    assert (
        collect_rows(store.dated_facts(until=date(2025, 3, 10)).drop("day"))
        == facts[:2]
    )
    single_day_df = store.dated_facts().filter("day = '2025-03-10'")
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-03-10", physical_plan(single_day_df)
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_response_body_must_be_single_valid_json_object(spark):
    # The malformed bodies are synthetic test data.
    valid_body = '{"results":[{"id":1}]}'
    expected_statuses = {
        None: "failed",
        f" {valid_body}\n": "ok",
        '{"_damaged":"x","ended":false,"results":[{}]}': "ok",
        **dict.fromkeys(["{}", '{"results":null}', '{"results":[]}'], "empty"),
        **dict.fromkeys(
            ["", " ", "null", "1", '"a"', "{'a':1}", '{"a":NaN}', "<html>"], "corrupt"
        ),
        **dict.fromkeys(
            [f"[{valid_body}]", valid_body[:-1], valid_body[:-3]], "corrupt"
        ),
        **{
            valid_body + suffix: "corrupt"
            for suffix in ('],"x":[1', '],"ended":true} junk', ",{}]}")
        },
        **{
            valid_body + suffix: "corrupt"
            for suffix in (" x", "}", "]}", valid_body, f",{valid_body}", ",")
        },
    }
    parsed_df = responses(
        spark,
        COUNTRY_FEED,
        [(n, FETCHED_AT, body) for n, body in enumerate(expected_statuses)],
    )
    actual_statuses = [status for _, status in collect_rows(parsed_df, "seq", "status")]
    assert dict(zip(expected_statuses, actual_statuses)) == expected_statuses
    assert parsed_df.filter(
        "status = 'corrupt' AND (results IS NOT NULL OR body IS NULL)"
    ).isEmpty()


def test_truncated_file_corrupts_only_last_record(spark, tmp_path):
    folder = land(
        tmp_path / "day=1", "country_payloads", [(n, FETCHED_AT, "{}") for n in (1, 2)]
    )
    file_path = f"{folder}/delivery-0"
    os.truncate(file_path, os.path.getsize(file_path) - 4)
    assert collect_rows(
        read_responses(spark, str(tmp_path), COUNTRY_FEED), "status"
    ) == [
        ("corrupt",),
        ("empty",),
    ]


def test_reads_large_station_list_with_malformed_entries(spark, tmp_path):
    file_path = tmp_path / "my list.csv"
    file_path.write_bytes(
        (",".join(map(str, range(100_000))) + ', 007\t,,"8",n/a,9\r\n').encode()
    )
    entries_df = station_lists.read_entries(spark, str(file_path))
    assert collect_rows(entries_df.filter("location_id IS NULL"), "entry") == [
        ('"8"',),
        ("n/a",),
    ]
    counts_df = station_lists.count_listings(entries_df)
    assert counts_df.count() == 100_000
    assert collect_rows(counts_df.filter("times_listed > 1")) == [
        (7, 2, None),
        (9, 2, None),
    ]


@pytest.mark.parametrize("ids", [[5, 5, 3_000_000_000], []])
def test_save_station_list_overwrites_previous_list(spark, tmp_path, ids):
    for station_ids in ([1, 2], ids):
        station_lists.save_station_list(
            make_df(spark, "location_id bigint", zip(station_ids)), str(tmp_path)
        )
    entries_df = station_lists.read_entries(spark, str(tmp_path))
    assert collect_rows(entries_df, "location_id") == list(zip(ids))
