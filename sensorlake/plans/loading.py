"""Incremental load planning: date windows, result filtering and change detection."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from sensorlake.functions.exact import finite_or_null
from sensorlake.functions.times import day_interval
from sensorlake.model import (
    FACT_KEY,
    FACTS,
    MEASURES,
    SERIES_KEY,
    WRITE_ORDER,
    TableSpec,
)
from sensorlake.operators.constraints import cast_to_schema, validate_rows
from sensorlake.operators.ids import reserve_ids, find_unused_id_range, with_ids
from sensorlake.operators.joins import join_lookup
from sensorlake.plans.ingest import (
    DAYS_PER_REQUEST,
    flatten_measurements,
    result_fields,
)
from sensorlake.session import checkpoint_and_count
from sensorlake.sources.responses import is_unreadable

# Loads only check that a foreign key exists; its range was validated when the parent was written.
LOADED_FACTS_SPEC = replace(FACTS, max_ids={})


@dataclass(frozen=True)
class LoadWindow:
    """The date range of a load, from ``date_from`` (inclusive) to ``date_to`` (exclusive).

    Facts are timestamped at the end of their day, so their dates fall one day later. Without a
    ``date_from`` the window has no lower bound.
    """

    date_from: date | None
    date_to: date

    @classmethod
    def after(
        cls, latest: date | None, today: date, overlap_days: int = 1
    ) -> "LoadWindow":
        """Create the next incremental window, reloading the last ``overlap_days`` days."""
        return cls(latest - timedelta(days=overlap_days) if latest else None, today)

    @property
    def name(self) -> str:
        """The window's label, used in run names."""
        return f"{self.date_from or 'start'}-to-{self.date_to}"

    @property
    def columns(self) -> list[Column]:
        """``date_from`` and ``date_to`` as literal columns for reports."""
        return [lit(day).cast("date").alias(name) for name, day in vars(self).items()]

    def has_passed(self, time_col: Column | str = "datetime") -> Column:
        """Return whether a fact falls before the window."""
        return to_date(time_col) <= self.date_from if self.date_from else lit(False)

    def lies_ahead(self, time_col: Column | str = "datetime") -> Column:
        """Return whether a fact falls after the window."""
        return to_date(time_col) > self.date_to

    def contains(self, time_col: Column | str = "datetime") -> Column:
        """Return whether a fact falls within the window, or null if its timestamp is null."""
        return ~(self.has_passed(time_col) | self.lies_ahead(time_col))


def incremental_window(
    facts: DataFrame, today: date, overlap_days: int = 1
) -> DataFrame:
    """Return one row with the high-water mark (``latest``) and the next load's date range."""
    return facts.agg(F.max("datetime").alias("latest")).select(
        "latest",
        date_sub(to_date("latest"), overlap_days).alias("date_from"),
        lit(today).alias("date_to"),
    )


def latest_dates(facts: DataFrame) -> DataFrame:
    """Return the ``latest`` fact date for each series."""
    return facts.groupBy(*SERIES_KEY).agg(to_date(F.max("datetime")).alias("latest"))


def build_fetch_plan(
    tracked_stations: DataFrame,
    sensors: DataFrame,
    facts: DataFrame,
    today: date,
    overlap_days: int = 1,
    history_from: date | None = None,
) -> DataFrame:
    """Plan the requests that bring each stored sensor of a tracked station up to ``today``.

    A single global window never backfills a lagging series, so each series resumes from its own
    latest fact, with one request per ``page``. The catch-up load ingests the responses.
    A series without facts starts at ``history_from``, or has a null ``date_from`` if that is unset.
    """
    start = coalesce(date_sub("latest", overlap_days), lit(history_from))
    page_starts = sequence(
        start, lit(today - timedelta(days=1)), day_interval(DAYS_PER_REQUEST)
    )
    return (
        sensors.join(tracked_stations, "location_id", "semi")
        .join(latest_dates(facts), SERIES_KEY, "left")
        .filter(start.isNull() | (start < today))
        .select(
            "location_id",
            "id",
            posexplode_outer(page_starts).alias("index", "date_from"),
        )
        .withColumn(
            "date_to", least(date_add("date_from", DAYS_PER_REQUEST), lit(today))
        )
        .withColumn("page", coalesce("index", lit(0)) + 1)
        .selectExpr("location_id", "id AS sensor_id", "page", "date_from", "date_to")
    )


def listed_sensors(documents: DataFrame) -> DataFrame:
    """Return the distinct ``(location_id, sensor_id)`` pairs in the station documents."""
    sensor_id = explode("station.sensors.id").alias("sensor_id")
    return documents.select("location_id", sensor_id).distinct()


def tracked_measurements(
    documents: DataFrame, measurement_responses: DataFrame
) -> DataFrame:
    """Return the measurements of the sensors listed in the given station documents."""
    sensors = listed_sensors(documents)
    return flatten_measurements(
        join_lookup(measurement_responses, sensors, sensors.columns, "semi")
    )


def prepare_responses(
    measurement_responses: DataFrame,
    documents: DataFrame,
    window: LoadWindow,
    series_starts: DataFrame | None = None,
) -> DataFrame:
    """Flatten and filter the responses for a load in a single pass.

    ``results`` becomes the flattened in-window measurements of listed sensors, and ``n_outside``
    counts their out-of-window ones. Pass ``latest_dates`` as ``series_starts`` to give each series
    its own start date. Results without a timestamp and unreadable responses are kept so that they
    can be reported.
    """
    sensors = listed_sensors(documents)
    join_keys, start_dates = sensors.columns, lit(None).cast("map<bigint, date>")
    if series_starts is not None:
        starts_by_pollutant = map_from_entries(
            collect_list(struct("pollutant_id", "latest"))
        )
        station_starts = series_starts.groupBy("location_id").agg(
            starts_by_pollutant.alias("starts")
        )
        sensors, start_dates = sensors.join(station_starts, "location_id", "left"), col(
            "starts"
        )

    def should_keep(result: Column) -> Column:
        is_stale = to_date(result.datetime) < try_element_at(
            start_dates, result.pollutant_id
        )
        return coalesce(window.contains(result.datetime) & ~is_stale, lit(True))

    flattened = transform(
        "results", lambda result, index: struct(*result_fields(result, index))
    )
    measurements = when(
        col("listed"), F.filter(flattened, lambda result: result.value >= 0)
    )
    flagged_responses = join_lookup(
        measurement_responses,
        sensors.withColumn("listed", lit(True)),
        join_keys,
        "left",
    )
    return (
        # The generator blocks predicate pushdown, so each result is flattened only once.
        flagged_responses.withColumn("measured", explode(array(measurements)))
        .withColumn("results", F.filter("measured", should_keep))
        .withColumn("n_outside", array_size("measured") - array_size("results"))
        .filter(is_unreadable() | (array_size("measured") > 0))
        .select(*measurement_responses.columns, "n_outside")
    )


def nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the measure columns with null."""
    return df.withColumns({measure: finite_or_null(measure) for measure in MEASURES})


def validate_facts(
    df: DataFrame,
    locations: DataFrame,
    pollutants: DataFrame,
    spec: TableSpec = LOADED_FACTS_SPEC,
) -> DataFrame:
    """Cast rows to the fact schema, nullify non-finite measures and add rejection ``reasons``."""
    parents = {"locations": locations, "pollutants": pollutants}
    return validate_rows(cast_to_schema(df, spec), spec, parents)


def station_summary(
    tracked_stations: DataFrame,
    measurements: DataFrame,
    facts: DataFrame,
    window: LoadWindow,
) -> DataFrame:
    """Count each tracked station's in-window results and the facts they would insert or update."""
    is_incomplete = expr("pollutant_id IS NULL OR min_val IS NULL OR max_val IS NULL")
    key_counts = (
        measurements.filter(window.contains())
        .groupBy(*FACT_KEY)
        .agg(count("*").alias("results"), count_if(is_incomplete).alias("incomplete"))
    )
    existing_keys = facts.filter(window.contains()).selectExpr(
        *FACT_KEY, "true AS stored"
    )
    station_counts = (
        key_counts.join(existing_keys, FACT_KEY, "left")
        .groupBy("location_id")
        .agg(
            F.sum("results").alias("n_results"),
            F.sum("incomplete").alias("n_incomplete"),
            expr("count_if(results > incomplete AND stored IS NULL) AS n_new"),
            expr("count_if(results > incomplete AND stored) AS n_updated"),
        )
    )
    return tracked_stations.join(station_counts, "location_id", "left").fillna(0)


def detect_fact_changes(batch: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Add the existing ``id``, if any, and a ``changes`` flag to a batch that is unique by key.

    A row with a write order is outdated if the stored fact has a later one. Any other row counts
    as a change unless it is identical to the stored fact.
    """
    value_cols = [column for column in batch.columns if column not in FACT_KEY]
    existing = stored_facts.withColumn("converted", expr("converted IS TRUE"))
    new_order, old_order = (
        struct(*(col(prefix + name) for name in WRITE_ORDER)) for prefix in ("", "old.")
    )
    is_outdated = isnotnull("seq") & (new_order < old_order)
    return (
        batch.join(
            existing.select(*FACT_KEY, "id", struct(*value_cols).alias("old")),
            FACT_KEY,
            "left",
        )
        .withColumn(
            "changes", ~struct(*value_cols).eqNullSafe(col("old")) & ~is_outdated
        )
        .drop("old")
    )


def classify_revisions(
    batch: DataFrame, facts: DataFrame, window: LoadWindow
) -> DataFrame:
    """Add each row's upsert ``outcome`` and old and new values to a batch that is unique by key."""
    existing = facts.selectExpr(
        *FACT_KEY, *(f"{measure} AS old_{measure}" for measure in MEASURES)
    )
    is_unchanged = expr(
        " AND ".join(f"{measure} <=> old_{measure}" for measure in MEASURES)
    )
    outcome = (
        when(window.has_passed(), "too_late")
        .when(window.lies_ahead(), "too_early")
        .when(col("old_value").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("revised")
    )
    return (
        batch.join(existing, FACT_KEY, "left")
        .select(*batch.columns, outcome.alias("outcome"), "old_value")
        .withColumn("applied", col("outcome").isin("inserted", "revised"))
        .withColumn("new_value", expr("IF(applied, value, old_value)"))
    )


def assign_ids(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Map every stored or incoming key to a surrogate ``id``, allocating unused ids to new keys."""
    batch_keys = batch.select(*FACT_KEY).dropna().distinct()
    new_keys, num_new_keys = checkpoint_and_count(
        batch_keys.join(facts, FACT_KEY, "anti")
    )
    ids, _ = reserve_ids(find_unused_id_range(facts), num_new_keys)
    return facts.selectExpr(*FACT_KEY, "id AS stored_id", "id").unionByName(
        with_ids(new_keys, FACT_KEY, ids), allowMissingColumns=True
    )
