"""Data quality checks on the measurements: missing days, stuck sensors and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, to_date

from sensorlake.functions.exact import MILLION, exact_mean, to_millionths
from sensorlake.functions.times import day_interval
from sensorlake.model import FACT_KEY, PM10_ID, PM25_ID, SERIES_KEY, STATION_DAY
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.medians import with_median_deviation
from sensorlake.operators.runs import find_equal_value_runs
from sensorlake.operators.skew import estimate_num_partitions, with_time_slices
from sensorlake.plans.rollup import deduplicate_readings
from sensorlake.plans.stored import high_water_mark


def reporting_dates(facts: DataFrame) -> DataFrame:
    """Return each series' distinct fact dates, which bounds its size to one row per day."""
    return facts.select(*SERIES_KEY, to_date("datetime").alias("date")).distinct()


def series_completeness(sensors: DataFrame, facts: DataFrame) -> DataFrame:
    """For each series with a sensor, compute its lag and share of days reported since it began."""
    sensor_counts = sensors.groupBy(*SERIES_KEY).agg(count("*").alias("n_sensors"))
    reporting_stats = (
        reporting_dates(facts)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
        )
    )
    return (
        sensor_counts.join(reporting_stats, SERIES_KEY, "left")
        .withColumn("latest", to_date(high_water_mark(facts)))
        .selectExpr(
            *sensor_counts.columns,
            "first_date",
            "last_date",
            "coalesce(n_days, 0) AS n_days",
            "n_days / (datediff(latest, first_date) + 1) AS completeness",
            "datediff(latest, last_date) AS days_behind",
        )
    )


def find_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each series' consecutive reporting dates."""
    previous_date = lag("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    return (
        reporting_dates(facts)
        .withColumn("previous", previous_date)
        .selectExpr(
            *SERIES_KEY,
            "date_add(previous, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, previous) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values from a sensor."""
    timestamped = readings.select("sensor_id", "ts", "seq", "value").dropna(
        subset=["sensor_id", "ts"]
    )
    sliced = with_time_slices(timestamped, ["sensor_id"], "ts")
    num_partitions = estimate_num_partitions(readings)
    deduplicated = deduplicate_readings(
        sliced.repartition(num_partitions, "sensor_id", "slice"), ["slice"]
    )
    return find_equal_value_runs(
        deduplicated, ["sensor_id"], "ts", "value", min_readings, num_partitions
    ).selectExpr(
        "sensor_id",
        "first AS started_at",
        "last AS ended_at",
        "value",
        "length AS n_readings",
    )


def reconciliation(facts: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile each fact with the deduplicated raw readings of the preceding 24 hours, if any.

    ``n_hours`` counts the period's hours that have a reading, ``raw_mean`` is the readings' exact
    mean, and ``n_outside`` counts those outside the fact's min/max range. A period spans at most
    two dates, so an equi-join on series and date replaces a range join.
    """
    min_ts, max_ts = (
        readings.agg(agg_func("ts")).scalar() for agg_func in (F.min, F.max)
    )
    dates_sql = "sequence(date(start), date(datetime - INTERVAL 1 MICROSECOND))"
    periods = (
        facts.filter(
            (col("datetime") > min_ts) & (col("datetime") <= max_ts + day_interval(1))
        )
        .withColumn("start", col("datetime") - day_interval(1))
        .selectExpr(
            "id",
            *FACT_KEY,
            "value",
            "min_val",
            "max_val",
            "start",
            f"explode({dates_sql}) AS date",
        )
    )
    raw_readings = deduplicate_readings(readings).selectExpr(
        *SERIES_KEY, "date(ts) AS date", "ts", "value AS raw"
    )
    return (
        join_lookup(raw_readings, periods, [*SERIES_KEY, "date"])
        .filter("ts >= start AND ts < datetime")
        .groupBy("id", *FACT_KEY, "value")
        .agg(
            count("*").alias("n_readings"),
            expr(
                "bit_count(bit_or(1 << int((ts - start) DIV INTERVAL 1 HOUR))) AS n_hours"
            ),
            exact_mean("raw").alias("raw_mean"),
            expr("count_if(raw < min_val OR raw > max_val) AS n_outside"),
        )
        .drop("id")
    )


def find_inconsistent_facts(facts: DataFrame) -> DataFrame:
    """Return one row per fact and violated consistency rule, named in ``reason``.

    A daily mean must lie between its min and max, and its standard deviation between 0 and their
    difference. PM2.5 is a subset of PM10, so it can't exceed PM10 at the same station and time.
    """
    rules_sql = """stack(
        2,
        'mean_outside_extremes', value NOT BETWEEN min_val AND max_val,
        'impossible_spread', sd NOT BETWEEN 0 AND abs(max_val - min_val)
    ) AS (reason, broken)"""
    row_violations = (
        facts.selectExpr(*FACT_KEY, "value", rules_sql).filter("broken").drop("broken")
    )

    pm10 = facts.filter(f"pollutant_id = {PM10_ID} AND value >= 0")
    cross_pollutant_violations = (
        facts.filter(col("pollutant_id") == PM25_ID)
        .join(pm10.selectExpr(*STATION_DAY, "value AS pm10"), STATION_DAY)
        .filter("value > pm10")
        .selectExpr(*FACT_KEY, "value", "'pm25_above_pm10' AS reason")
    )
    return row_violations.unionByName(cross_pollutant_violations)


def find_outliers(
    facts: DataFrame, threshold: int = 10, min_facts: int = 10
) -> DataFrame:
    """Find facts more than ``threshold`` median absolute deviations from their series' median.

    Short or mostly constant series have no reliable baseline and are excluded.
    """
    scaled_facts = facts.select(
        *FACT_KEY, "value", to_millionths("value").alias("exact")
    )
    return (
        with_median_deviation(scaled_facts, SERIES_KEY, "exact")
        .filter(
            f"n_rows >= {min_facts:d} AND mad > 0 AND deviation > {threshold} * mad"
        )
        .selectExpr(
            *FACT_KEY,
            "value",
            f"median / {MILLION} AS median_value",
            f"mad / {MILLION} AS mad",
        )
    )
