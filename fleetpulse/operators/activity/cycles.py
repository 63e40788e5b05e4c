"""How scooters pass their time: idle between rides, and in use between battery swaps.

Both walk through one vehicle's events in time order with window functions, so
no ride is ever compared with another pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql, centre_sql
from fleetpulse.functions.money import micro_sql
from fleetpulse.functions.times import wall_micros_sql
from fleetpulse.operators.prepare import ACTION_COMPLETED, RIDE_START, completed_of_type, distinct_rides, within_distance


def idle_spells(rides: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """Each time a vehicle stood unused between two rides, with the start cell of the ride that ended it.

    A ride that ends before it starts, or has no end, takes up only its start
    instant. A running maximum of end times merges rides that overlap or lie
    within each other: only a start after every earlier end closes a spell.
    """
    kept = distinct_rides(
        rides,
        ["vehicle_id", RIDE_START, "ride_ended_at_local_time", "ride_start_latitude", "ride_start_longitude"],
    ).selectExpr(
        "vehicle_id",
        "ride_id",
        f"{RIDE_START} AS started",
        f"greatest({RIDE_START}, ride_ended_at_local_time) AS ended",
        *cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg),
    )
    before = Window.partitionBy("vehicle_id").orderBy("started", "ride_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        kept.withColumn("free_since", F.max("ended").over(before))
        .where("started > free_since")
        .selectExpr("vehicle_id", "lat_idx", "lon_idx", "free_since", "started AS taken_at")
    )


def cell_idle_time(rides: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """Idle spells per cell in which the next ride starts: count, vehicles, total, mean and longest hours."""
    spells = idle_spells(rides, cell_size_mdeg).withColumn(
        "micros", F.expr(f"{wall_micros_sql('taken_at')} - {wall_micros_sql('free_since')}")
    )
    # One row for each cell and vehicle first, so that a busy cell's vehicles are counted without a set of them.
    of_vehicle = spells.groupBy("lat_idx", "lon_idx", "vehicle_id").agg(
        F.count("*").alias("spells"), F.sum("micros").alias("micros"), F.max("micros").alias("longest")
    )
    cells = of_vehicle.groupBy("lat_idx", "lon_idx").agg(
        F.sum("spells").alias("spells"),
        F.count("vehicle_id").alias("vehicles"),
        F.sum("micros").alias("micros"),
        F.max("longest").alias("longest"),
    )
    return cells.selectExpr(
        "lat_idx",
        "lon_idx",
        *centre_sql(cell_size_mdeg),
        "spells",
        "vehicles",
        "micros / 3.6e9D AS idle_hours",
        "micros / 3.6e9D / spells AS mean_idle_hours",
        "longest / 3.6e9D AS longest_idle_hours",
    )


def battery_swap_cycles(actions: DataFrame, rides: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Rides and miles of each vehicle between two neighbouring battery swaps.

    Swaps and rides are merged in time order, and every ride takes the next
    swap that completes at or after its start. Neither side is joined to the
    other's history.
    """
    swaps = (
        actions.where(completed_of_type("Battery Swap") & F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", F.col(ACTION_COMPLETED).alias("at"))
        .agg(F.expr("min(pct_vehicle_battery_remaining_at_pickup) AS battery_left"))
        .selectExpr("vehicle_id", "at", "true AS is_swap", "battery_left", "0L AS rides", "0L AS micro_miles")
    )
    # Rides that start at one instant travel as one row.
    taken = (
        distinct_rides(rides, ["vehicle_id", RIDE_START, "ride_distance_in_miles"], within_distance(max_miles))
        .where("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id", F.col(RIDE_START).alias("at"))
        .agg(F.count("*").alias("rides"), F.expr(f"sum({micro_sql('ride_distance_in_miles')}) AS micro_miles"))
        .selectExpr("vehicle_id", "at", "false AS is_swap", "CAST(NULL AS DOUBLE) AS battery_left", "rides", "micro_miles")
    )
    by_time = Window.partitionBy("vehicle_id").orderBy("at", "is_swap")
    events = swaps.unionByName(taken).withColumns(
        {
            "all_rides": F.sum("rides").over(by_time),
            "all_miles": F.sum("micro_miles").over(by_time),
        }
    )
    cycle = Window.partitionBy("vehicle_id").orderBy("at")
    ended = events.where("is_swap").withColumns(
        {
            "cycle_start": F.lag("at").over(cycle),
            "rides_before": F.lag("all_rides").over(cycle),
            "miles_before": F.lag("all_miles").over(cycle),
        }
    )
    return ended.where("cycle_start IS NOT NULL").selectExpr(
        "vehicle_id",
        "cycle_start",
        "at AS cycle_end",
        "all_rides - rides_before AS rides",
        "(all_miles - miles_before) / 1000000D AS miles",
        "battery_left",
    )
