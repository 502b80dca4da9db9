"""Data quality audits that publish results and quarantine bad input without modifying the store."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from sensorlake.model import FACTS
from sensorlake.operators.constraints import find_duplicate_keys
from sensorlake.plans import feeds, geography, integrity
from sensorlake.plans.loading import validate_facts
from sensorlake.session import checkpoint, run_concurrently
from sensorlake.sources.responses import CORRUPT, Feed, read_responses
from sensorlake.sources.station_lists import (
    count_listings,
    read_entries,
    save_station_list,
)
from sensorlake.sources.store import TableFolder


def audit_station_lists(path: str, output: TableFolder) -> DataFrame:
    """Return the listing count per station and publish invalid IDs as ``junk_entries``."""
    entries = checkpoint(read_entries(output.spark, path))
    output.publish(
        "junk_entries", entries.filter("location_id IS NULL").drop("location_id")
    )
    return count_listings(entries)


def audit_responses(folders: Mapping[Feed, str], output: TableFolder) -> DataFrame:
    """Return counts of landed responses by status and publish ``corrupt_responses``."""

    def read_outcomes(feed: Feed) -> DataFrame:
        responses = read_responses(output.spark, folders[feed], feed)
        return checkpoint(feeds.fetch_outcomes(responses, feed))

    feed_outcomes = run_concurrently(
        output.spark, *(partial(read_outcomes, feed) for feed in folders)
    )
    outcomes = reduce(DataFrame.union, feed_outcomes)
    corrupt_df = outcomes.filter(outcomes.status == CORRUPT)
    output.publish("corrupt_responses", corrupt_df.select("feed", "seq", "body"))
    return feeds.status_counts(outcomes)


def save_retry_list(
    tracked_stations: DataFrame,
    location_responses: DataFrame,
    measurement_responses: DataFrame,
    path: str,
) -> DataFrame:
    """Save a list of stations whose latest fetch failed and return the failure reasons."""
    failed_df = checkpoint(
        feeds.failed_stations(
            tracked_stations, location_responses, measurement_responses
        )
    )
    save_station_list(failed_df, path)
    return failed_df


def validate_and_split_batch(
    batch: DataFrame, locations: DataFrame, pollutants: DataFrame, output: TableFolder
) -> DataFrame:
    """Split a batch into ``accepted_facts`` and ``rejected_facts``; return the validation results.

    Accepted rows have finite measures. Rejected rows keep their original values, plus ``reasons``.
    """
    with_original_df = batch.selectExpr("*", "struct(*) AS original")
    validated_df = validate_facts(with_original_df, locations, pollutants, FACTS)
    valid_df = validated_df.filter("reasons = ''").select(batch.columns)
    invalid_df = validated_df.filter("reasons != ''").select("original.*", "reasons")
    accepted_df, rejected_df = run_concurrently(
        output.spark,
        lambda: output.publish("accepted_facts", valid_df),
        lambda: output.publish("rejected_facts", invalid_df),
    )
    return accepted_df.selectExpr("seq", "true AS accepted", "'' AS reasons").union(
        rejected_df.selectExpr("seq", "false", "reasons")
    )


def audit_keys(facts: DataFrame, batch: DataFrame, output: TableFolder) -> DataFrame:
    """Publish ``duplicate_keys`` and the store's ``repeated_ids``; return the duplicate keys."""
    duplicates, _ = run_concurrently(
        output.spark,
        lambda: output.publish(
            "duplicate_keys", integrity.duplicate_keys(facts, batch)
        ),
        lambda: output.publish("repeated_ids", find_duplicate_keys(facts, ["id"])),
    )
    return duplicates


def clean_coordinates(locations: DataFrame, output: TableFolder) -> DataFrame:
    """Publish ``placed_stations`` (valid numeric coordinates) and ``unplaced_stations`` (raw text).

    Returns every station's parsed coordinates and status.
    """
    parsed_df = checkpoint(geography.parse_coordinates(locations))
    valid_df = parsed_df.filter("status = 'ok'").drop(
        "status", "latitude_text", "longitude_text"
    )
    invalid_df = parsed_df.filter("status != 'ok'").drop("latitude", "longitude")
    run_concurrently(
        output.spark,
        lambda: output.publish("placed_stations", valid_df),
        lambda: output.publish("unplaced_stations", invalid_df),
    )
    return parsed_df.select("location_id", "latitude", "longitude", "status")
