"""Streaming jobs for daily facts.

Updates and duplicates can arrive arbitrarily late, so no watermark could bound a state store here.
The target tables serve as the state instead, and a micro-batch reads only the affected partitions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sensorlake.jobs.writes import validate_against_store, upsert_facts
from sensorlake.model import FACT_BATCH_SCHEMA, FACT_KEY, FACTS, WRITE_ORDER, Tables
from sensorlake.operators.constraints import get_valid_rows, get_rejected_rows
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.merge import (
    get_new_rows,
    first_per_key,
    last_per_key,
    matching,
)
from sensorlake.plans import running_means
from sensorlake.plans.ingest import flatten_measurements
from sensorlake.plans.loading import validate_facts, nullify_non_finite_measures
from sensorlake.session import cached, checkpoint, run_concurrently
from sensorlake.sources.parquet import ParquetTable
from sensorlake.sources.responses import (
    JSON_OPTIONS,
    MEASUREMENT_FEED,
    parse_lines,
    unreadable_responses,
)
from sensorlake.sources.store import PARTITION_EXPRESSIONS, Store, TableFolder
from sensorlake.streaming.inbox import Inbox

MIN_SEQ = -(2**63)


def load_responses(inbox: Inbox, stations_df: DataFrame, store: Store) -> None:
    """Upsert the tracked stations' measurement responses into the fact table as they land.

    The result is independent of file arrival order and micro-batch boundaries.
    """
    feed = MEASUREMENT_FEED

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df, feed)) as parsed_df:
            tracked_df = join_lookup(parsed_df, stations_df, ["location_id"], "semi")
            validated_df = validate_against_store(
                flatten_measurements(tracked_df), store
            )
            latest_df = last_per_key(
                get_valid_rows(validated_df), FACT_KEY, WRITE_ORDER
            )
            rejected_dfs = get_rejected_rows(
                validated_df, FACTS.name
            ), unreadable_responses(parsed_df, feed)
            run_concurrently(
                store.spark,
                lambda: upsert_facts(store, latest_df, streamed=True),
                lambda: store.quarantine(f"stream-load-{batch_id}", *rejected_dfs),
            )

    stream_df = inbox.read(store.spark, feed.file_schema, "json", JSON_OPTIONS)
    inbox.follow(stream_df, store, feed.table, process_batch)


def maintain_country_means(
    inbox: Inbox, tables: Tables, output: TableFolder, period: str = "day"
) -> DataFrame:
    """Incrementally update ``live_country_means`` as streamed rows insert and update facts.

    The first run seeds the ledger table ``counted_facts`` with the stored facts. Each micro-batch
    then looks up the entries it supersedes, applies the delta to the running sums, and upserts
    those entries. The highest ``seq`` per key is used regardless of arrival order. The means have
    few rows per day for any network size, so they are partitioned by month. Returns the means
    table once the stream ends.
    """
    name = "live_country_means"
    ledger = output.table("counted_facts", partition_by=PARTITION_EXPRESSIONS[period])
    if not ledger.exists:
        facts_df = tables.aqi.withColumn("seq", lit(MIN_SEQ))
        ledger.append(running_means.build_ledger_entries(replace(tables, aqi=facts_df)))
    means = output.table(name, partition_by=PARTITION_EXPRESSIONS["month"])
    if not means.exists:
        weighted_df = ledger.read().withColumn("weight", lit(1))
        means.append(
            running_means.aggregate_partial_sums(
                running_means.compute_sum_terms(weighted_df)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_facts(batch_df, tables.locations, tables.pollutants)
        latest_df = last_per_key(get_valid_rows(validated_df), FACT_KEY, ["seq"])
        updates_df = checkpoint(
            running_means.build_ledger_entries(replace(tables, aqi=latest_df))
        )
        run_concurrently(
            output.spark,
            lambda: _apply_batch_to_means(means, ledger, updates_df, batch_id),
            lambda: output.quarantine(
                f"{name}-{batch_id}", get_rejected_rows(validated_df, FACTS.name)
            ),
        )

    inbox.follow(
        inbox.read(output.spark, FACT_BATCH_SCHEMA), output, name, process_batch
    )
    return means.read()


def append_deduplicated_facts(
    inbox: Inbox, output: TableFolder, period: str = "day"
) -> DataFrame:
    """Append the first row for each fact key to ``first_facts`` and return that table.

    Files must land in ``seq`` order, since an appended row is never retracted.
    """
    name = "first_facts"
    table = output.table(name, FACT_BATCH_SCHEMA, PARTITION_EXPRESSIONS[period])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        keyed_df = batch_df.dropna(subset=FACT_KEY)
        partition_counts = table.count_by_partition(keyed_df)
        deduped_df = first_per_key(keyed_df, FACT_KEY, ["seq"])
        new_df = get_new_rows(
            deduped_df,
            table.read(partition_counts),
            FACT_KEY,
            sum(partition_counts.values()),
        )
        table.append(nullify_non_finite_measures(new_df))

    inbox.follow(
        inbox.read(output.spark, FACT_BATCH_SCHEMA), output, name, process_batch
    )
    return table.read()


def _apply_batch_to_means(
    means: ParquetTable, ledger: ParquetTable, updates_df: DataFrame, batch_id: int
) -> None:
    """Update the sums and ledger. Committing the batch ID with the sums makes replays idempotent."""
    partition_counts = ledger.count_by_partition(updates_df)
    existing_df = matching(
        ledger.read(partition_counts),
        updates_df,
        FACT_KEY,
        sum(partition_counts.values()),
    )
    corrections_df = checkpoint(running_means.corrections(updates_df, existing_df))
    if means.notes.get("batch") != batch_id:
        affected_partitions = means.count_by_partition(corrections_df)
        sums_df = running_means.aggregate_partial_sums(
            means.read(affected_partitions),
            running_means.compute_sum_terms(corrections_df),
        )
        means.replace(affected_partitions, sums_df, {"batch": batch_id})
    ledger.upsert(corrections_df.filter("weight = 1").drop("weight"), FACT_KEY)
