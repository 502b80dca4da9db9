"""Write helpers shared by all loads for merging validated rows into the store's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sensorlake.model import FACT_COLUMNS, FACT_KEY, FACTS, STORED_TABLES, WRITE_ORDER
from sensorlake.operators.constraints import (
    get_valid_rows,
    cast_to_schema,
    validate_rows,
    get_rejected_rows,
)
from sensorlake.operators.ids import reserve_ids, find_unused_id_range, with_ids
from sensorlake.operators.merge import get_new_rows, last_per_key, matching, upsert
from sensorlake.plans.loading import validate_facts, detect_fact_changes
from sensorlake.session import (
    cached,
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
)
from sensorlake.sources.parquet import CommitMetadata, ParquetTable
from sensorlake.sources.store import Store


def validate_against_store(df: DataFrame, store: Store) -> DataFrame:
    """Validate incoming facts against the store's dimensions, adding rejection ``reasons``."""
    return validate_facts(df, store.read("locations"), store.read("pollutants"))


def upsert_facts(
    store: Store,
    batch: DataFrame,
    streamed: bool = False,
    metadata: CommitMetadata = None,
) -> DataFrame:
    """Upsert facts, which must be unique by key, and return their keys with an ``is_new`` flag.

    The batch is compared with the existing facts first, and only new or changed rows are written.
    Existing facts keep their ID and new ones get an unused ID. A ``streamed`` batch includes its
    write order and never overwrites data from a later response, so responses may arrive out of
    order.
    """
    table = store.table(FACTS.name)

    def detect_changes() -> DataFrame:
        with cached(_to_storage_schema(batch, streamed)) as incoming_df:
            partition_counts = table.count_by_partition(incoming_df)
            existing_df = matching(
                table.read(partition_counts),
                incoming_df,
                FACT_KEY,
                sum(partition_counts.values()),
            )
            return checkpoint(detect_fact_changes(incoming_df, existing_df))

    compared_df, unused_ids = run_concurrently(
        store.spark, detect_changes, lambda: _get_unused_id_range(table)
    )
    changed_df = compared_df.filter("changes").drop("changes")
    new_df = changed_df.filter("id IS NULL").drop("id")
    reserved_ids, remaining_ids = reserve_ids(unused_ids, new_df.count())
    upsert_df = changed_df.filter("id IS NOT NULL").unionByName(
        with_ids(new_df, FACT_KEY, reserved_ids)
    )
    table.upsert(
        upsert_df,
        FACT_KEY,
        {**_build_id_range_metadata(remaining_ids), **(metadata or {})},
    )
    return compared_df.selectExpr(*FACT_KEY, "id IS NULL AS is_new")


def insert_new_facts(store: Store, batch: DataFrame) -> None:
    """Insert facts whose keys are not yet in the store. The batch must be unique by key."""
    table = store.table(FACTS.name)
    with cached(_to_storage_schema(batch, streamed=False)) as incoming_df:
        partition_counts = table.count_by_partition(incoming_df)
        new_df, new_count = checkpoint_and_count(
            get_new_rows(
                incoming_df,
                table.read(partition_counts),
                FACT_KEY,
                sum(partition_counts.values()),
            )
        )
    reserved_ids, remaining_ids = reserve_ids(_get_unused_id_range(table), new_count)
    table.upsert(
        with_ids(new_df, FACT_KEY, reserved_ids),
        FACT_KEY,
        _build_id_range_metadata(remaining_ids),
    )


def upsert_dimension(
    store: Store,
    table_name: str,
    df: DataFrame,
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the latest valid row per ID, by write order, into a dimension; return rejected rows.

    For existing rows, only ``update_cols`` are updated (by default, the input's columns).
    """
    spec = STORED_TABLES[table_name]
    table = store.table(table_name)
    parent_tables = {parent: store.read(parent) for parent in spec.parents.values()}
    existing_df = table.read()
    validated_df = validate_rows(
        cast_to_schema(df, spec), spec, {**parent_tables, table_name: existing_df}
    )
    latest_df = last_per_key(get_valid_rows(validated_df), ["id"], WRITE_ORDER).drop(
        *WRITE_ORDER
    )
    table.overwrite(upsert(existing_df, latest_df, ["id"], update_cols))
    return get_rejected_rows(validated_df, table_name)


def upsert_dimensions(
    store: Store, rows_by_table: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Upsert all four dimensions, parent tables first, and return their rejected rows."""

    def upsert_in_order(*table_names: str) -> list[DataFrame]:
        return [
            upsert_dimension(store, name, rows_by_table[name]) for name in table_names
        ]

    geo_rejects, pollutant_rejects = run_concurrently(
        store.spark,
        lambda: upsert_in_order("countries", "locations"),
        lambda: upsert_in_order("pollutants"),
    )
    return [*geo_rejects, *pollutant_rejects, *upsert_in_order("sensors")]


def _to_storage_schema(batch: DataFrame, streamed: bool) -> DataFrame:
    conversion_cols = ["false AS converted", "bigint(NULL) AS source_pollutant_id"]
    order_cols = (
        WRITE_ORDER if streamed else ["bigint(NULL) AS seq", "int(NULL) AS position"]
    )
    return batch.selectExpr(*FACT_COLUMNS, *conversion_cols, *order_cols)


def _get_unused_id_range(table: ParquetTable) -> range:
    saved_bounds = table.notes.get("unused_ids")
    return range(*saved_bounds) if saved_bounds else find_unused_id_range(table.read())


def _build_id_range_metadata(unused_ids: range) -> dict[str, list[int]]:
    """Build commit metadata with the unused ID range so the next load avoids a full ID scan."""
    return {"unused_ids": [unused_ids.start, unused_ids.stop]}
