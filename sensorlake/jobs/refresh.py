"""End-to-end daily job: discover stations, load their data and refresh the dashboard."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from sensorlake.jobs.daily_load import load_parsed
from sensorlake.jobs.dashboard import refresh_dashboard
from sensorlake.jobs.discovery import discover_stations, station_list_path
from sensorlake.session import checkpoint
from sensorlake.sources.parquet import CommitLog
from sensorlake.sources.responses import (
    COUNTRY_FEED,
    LOCATION_FEED,
    MEASUREMENT_FEED,
    Folders,
    read_responses,
)
from sensorlake.sources.store import Store, TableFolder


def run_refresh(
    country_folder: str,
    location_folder: str,
    measurement_folders: Folders,
    capitals: DataFrame,
    store: Store,
    output: TableFolder,
    run_date: date,
) -> list[str]:
    """Run the three steps, each on the previous step's output; return the executed step names.

    An interrupted refresh resumes at its first incomplete step. A completed refresh reruns from
    the start, which picks up newly landed data and is otherwise idempotent.
    """
    spark = store.spark

    @cache
    def read_locations() -> DataFrame:
        return checkpoint(read_responses(spark, location_folder, LOCATION_FEED))

    def discover() -> None:
        countries = read_responses(spark, country_folder, COUNTRY_FEED)
        discover_stations(countries, read_locations(), capitals, output)

    def load() -> None:
        measurements = read_responses(spark, measurement_folders, MEASUREMENT_FEED)
        load_parsed(
            store, station_list_path(output), read_locations(), measurements, run_date
        )

    steps = {
        "discovery": discover,
        "load": load,
        "dashboard": lambda: refresh_dashboard(store.tables(), output),
    }
    run_key = [
        run_date.isoformat(),
        store.path,
        country_folder,
        location_folder,
        measurement_folders,
    ]
    progress_log = CommitLog(spark, f"{output.path}/refresh_progress")
    remaining_steps = (
        progress_log.last["remaining"]
        if progress_log.last.get("run") == run_key
        else []
    )
    steps_to_run = remaining_steps or list(steps)
    for num_completed, name in enumerate(steps_to_run, start=1):
        steps[name]()
        progress_log.add({"run": run_key, "remaining": steps_to_run[num_completed:]})
    return steps_to_run
