"""Constraint violation reports for stored tables and incoming data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, split

from sensorlake.model import (
    COUNTRIES,
    FACT_COLUMNS,
    FACT_KEY,
    FACTS,
    LOCATIONS,
    POLLUTANTS,
    SENSORS,
    STORED_TABLES,
    Tables,
    TableSpec,
)
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.operators.skew import estimate_num_partitions
from sensorlake.plans.ingest import DISPLAY_NAME_SQL
from sensorlake.plans.loading import nullify_non_finite_measures

# Station document field path -> (source expression, target table spec, target column).
_STATION_FIELDS = {
    "id": ("station.id", LOCATIONS, "id"),
    "coordinates.latitude": ("station.coordinates.latitude", LOCATIONS, "latitude"),
    "coordinates.longitude": ("station.coordinates.longitude", LOCATIONS, "longitude"),
    "locality": ("station.locality", LOCATIONS, "locality"),
    "country.id": ("station.country.id", COUNTRIES, "id"),
    "country.name": ("station.country.name", COUNTRIES, "country_name"),
}
_SENSOR_FIELDS = {
    "sensors.id": ("sensor.id", SENSORS, "id"),
    "sensors.parameter.id": ("sensor.parameter.id", POLLUTANTS, "id"),
    "sensors.parameter.name": ("sensor.parameter.name", POLLUTANTS, "name"),
    "sensors.parameter.units": ("sensor.parameter.units", POLLUTANTS, "units"),
    "sensors.parameter.display_name": (DISPLAY_NAME_SQL, POLLUTANTS, "display_name"),
}


def find_document_errors(documents: DataFrame) -> DataFrame:
    """Return one row per document ``field`` that violates a constraint, with the ``reason``.

    ``position`` is the sensor's 1-based index in the document, or 0 for station-level fields.
    """
    field_checks = [
        f"'{path}', IF({condition}, {_rejection_reason_sql(*mapping)}, NULL)"
        for condition, fields in [
            ("position = 0", _STATION_FIELDS),
            ("position > 0", _SENSOR_FIELDS),
        ]
        for path, mapping in fields.items()
    ]
    station_and_sensors = "concat(array(NULL), coalesce(station.sensors, array()))"
    return (
        documents.selectExpr(
            "*", f"posexplode({station_and_sensors}) AS (position, sensor)"
        )
        .selectExpr(
            "seq",
            "location_id",
            "position",
            f"stack({len(field_checks)}, {', '.join(field_checks)}) AS (field, reason)",
        )
        .dropna(subset="reason")
    )


def orphan_rows(tables: Tables, batch: DataFrame) -> DataFrame:
    """Find orphaned foreign keys in the store and a fact batch, with ``n_rows`` for each."""
    dfs_by_name = {**tables.by_name(), "aqi_batch": batch}
    specs = {**STORED_TABLES, "aqi_batch": FACTS}
    foreign_keys = [
        dfs_by_name[child].selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            f"'{parent}' AS parent",
            f"{column} AS id",
        )
        for child, spec in specs.items()
        for column, parent in spec.parents.items()
    ]
    parents = sorted(
        {parent for spec in specs.values() for parent in spec.parents.values()}
    )
    parent_keys = [
        dfs_by_name[parent].selectExpr(f"'{parent}' AS parent", "id")
        for parent in parents
    ]
    return (
        reduce(DataFrame.union, foreign_keys)
        .dropna(subset="id")
        .groupBy("child_table", "child_column", "parent", "id")
        .agg(count("*").alias("n_rows"))
        .join(reduce(DataFrame.union, parent_keys), ["parent", "id"], "anti")
        .selectExpr("child_table", "child_column", "id AS missing_id", "n_rows")
    )


def duplicate_keys(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Find keys that would be duplicated after the append; ``n_versions`` above 1 is a conflict.

    Duplicates within the batch are pre-aggregated, and the stored facts are shuffled only once.
    """
    aggregations = [
        *(F.sum(name).alias(name) for name in ("n_stored", "n_batch")),
        count("*").alias("n_versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]
    incoming = nullify_non_finite_measures(batch).selectExpr(
        *FACT_COLUMNS,
        "0 AS n_stored",
        "1 AS n_batch",
        "seq AS first_seq",
        "seq AS last_seq",
    )
    return (
        facts.selectExpr(*FACT_COLUMNS, "1 AS n_stored", "0 AS n_batch")
        .unionByName(
            incoming.groupBy(*FACT_COLUMNS).agg(*aggregations), allowMissingColumns=True
        )
        .dropna(subset=FACT_KEY)
        .repartition(estimate_num_partitions(facts, batch), *FACT_KEY)
        .groupBy(*FACT_COLUMNS)
        .agg(*aggregations)
        .groupBy(*FACT_KEY)
        .agg(*aggregations)
        .filter("n_stored + n_batch > 1")
    )


def reject_samples(validated_facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows by ``seq`` for each rejection ``reason``, with its ``n_rejected``."""
    failures = validated_facts.filter("reasons != ''").select(
        explode(split("reasons", ",")).alias("reason"), "seq", *FACT_KEY
    )
    counts = failures.groupBy("reason").agg(count("*").alias("n_rejected"))
    return (
        top_n_per_group(failures, ["reason"], ["seq"], limit)
        .join(counts, "reason")
        .select("reason", "position", "n_rejected", "seq", *FACT_KEY)
    )


def _rejection_reason_sql(value_sql: str, spec: TableSpec, column: str) -> str:
    """Build SQL that returns the reason a value violates the column's constraints, or null."""
    conditions = {}
    if column in spec.required:
        conditions["missing"] = f"{value_sql} IS NULL"
    if column in spec.max_ids:
        conditions["out_of_range"] = (
            f"{value_sql} NOT BETWEEN 0 AND {spec.max_ids[column]}"
        )
    if column in spec.max_lengths:
        conditions["too_long"] = f"length({value_sql}) > {spec.max_lengths[column]}"
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return f"CASE {cases} END"
