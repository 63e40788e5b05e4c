"""Refresh everything the dashboard draws, from raw tables or in a full nightly run.

``dashboard_refresh`` writes every output as Parquet to a folder of its own
under a new run folder. ``nightly_refresh`` also curates the raw tables, and
replaces the whole tree of a former run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.joins import size_checked
from fleetpulse.operators import cells, quality, ride_stats
from fleetpulse.operators import technicians as tech
from fleetpulse.sources import FleetTables, storage


def dashboard_outputs(
    rides: DataFrame,
    actions: DataFrame,
    vehicles: DataFrame,
    metric: str = cells.MEAN_DAILY_REVENUE,
    log_scale: bool = False,
    cell_size_mdeg: int = 2,
    hours=(0, 24),
    exclude_low_contributors: bool = True,
    bin_width: float = 1.0,
) -> dict[str, DataFrame]:
    """What the dashboard draws for one parameter set, as lazy DataFrames.

    The ranks and scores behind the map and the scorecard are jobs of their own.
    """
    types = size_checked(ride_stats.vehicle_type_pairs(vehicles))
    metrics = tech.technician_metrics(rides, actions, exclude_low_contributors, cell_size_mdeg=cell_size_mdeg, hours=hours)
    table = tech.technician_table(rides, actions, exclude_low_contributors, cell_size_mdeg=cell_size_mdeg, hours=hours)
    points = ride_stats.price_points(rides, types)
    return {
        "map_center": cells.map_center(rides),
        "map_layer": cells.map_layer(rides, actions, metric, log_scale, cell_size_mdeg, hours),
        "technician_metrics": metrics,
        "technician_table": tech.sort_table_by_column(table),
        "price_points": points,
        "price_trend": ride_stats.price_trend(ride_stats.agg_price_fit(points)),
        "ride_histograms": ride_stats.ride_histograms(rides, types, bin_width),
    }


def dashboard_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Write every dashboard output to its own folder; list ``(output, path, rows)``."""
    target = storage.run_dir(spark, "dashboard", output_dir)
    t = FleetTables(spark, tables_dir)
    written = []
    for name, df in dashboard_outputs(t.rides, t.technician_actions, t.vehicles, **params).items():
        path = f"{target}/{name}"
        storage.write_new(df, path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "output string, path string, rows bigint")


CURATION = {
    "rides": quality.curate_rides,
    "technician_actions": quality.curate_actions,
    "vehicles": quality.curate_vehicles,
    "customers": quality.curate_customers,
    "work_orders": quality.curate_work_orders,
}
PARTITIONS = {"rides": ["start_date"]}


def nightly_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curate all raw tables, set rejected rows aside and rebuild the dashboard from the curated rows.

    ``output_dir`` (by default a new folder in the shared location) gets
    ``curated``, ``quarantine`` and ``dashboard`` tables; returns each table's
    folder below it and its rows. Everything is written beside ``output_dir``
    first and takes its place when complete, so readers never see parts of a
    run, and an interrupted run leaves the former tree as it was. That tree is
    kept under a new name beside the current one.
    """
    target = output_dir.rstrip("/") if output_dir else storage.run_dir(spark, "nightly")
    with storage.replacing(spark, target) as folder:
        raw, written = FleetTables(spark, tables_dir), []

        def write(df: DataFrame, name: str, **layout) -> DataFrame:
            storage.write_new(df, f"{folder}/{name}", **layout)
            stored = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            written.append((name, stored.count()))
            return stored

        curated = {}
        for name, curate in CURATION.items():
            good, rejected = curate(raw.table(name))
            curated[name] = write(good, f"curated/{name}", partition_by=PARTITIONS.get(name), laid_out_already=True)
            write(rejected.distinct(), f"quarantine/{name}")
        write(quality.dictionary_table(raw.data_dictionary), "curated/data_dictionary")
        outputs = dashboard_outputs(curated["rides"], curated["technician_actions"].drop("completed_date"), curated["vehicles"])
        for name, df in outputs.items():
            write(df, f"dashboard/{name}")
    return spark.createDataFrame(written, "folder string, rows bigint")
