"""How many scooters are in use at once: a sweep over the instants at which rides start and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql, centre_sql
from fleetpulse.operators.prepare import RIDE_START, distinct_rides

CELL = ["lat_idx", "lon_idx"]


def newly_covered(rides: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """Each ride with the time ``[covered_from, covered_to)`` that no earlier ride of its vehicle in its start cell covers.

    A ride with no end, or none after its start, covers its start instant alone.
    The pieces of one vehicle never overlap, so adding them up counts vehicles.
    """
    used = distinct_rides(
        rides,
        ["vehicle_id", RIDE_START, "ride_ended_at_local_time", "ride_start_latitude", "ride_start_longitude"],
    ).selectExpr(
        *cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg),
        "vehicle_id",
        "ride_id",
        f"{RIDE_START} AS started",
        # Times are whole microseconds, so one microsecond holds one instant.
        f"greatest({RIDE_START} + INTERVAL '0.000001' SECOND, ride_ended_at_local_time) AS covered_to",
    )
    before = Window.partitionBy(*CELL, "vehicle_id").orderBy("started", "ride_id").rowsBetween(Window.unboundedPreceding, -1)
    return used.withColumn("covered_from", F.greatest("started", F.max("covered_to").over(before)))


def peak_vehicles_in_use(rides: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """The most distinct vehicles in use at one instant, per start cell and date on which a ride starts there.

    Vehicles are counted within each day, and each day opens with those still
    out from the days before. So a busy cell is swept by as many tasks as it has
    days. Rides without a vehicle id count as one vehicle.
    """
    midnight = "CAST(to_date(started) AS TIMESTAMP_NTZ)"
    changes = newly_covered(rides, cell_size_mdeg).selectExpr(
        *CELL,
        f"""inline(filter(array(
            named_struct('at', {midnight}, 'change', 0L, 'rides', 1L),
            named_struct('at', covered_from, 'change', 1L, 'rides', 0L),
            named_struct('at', covered_to, 'change', -1L, 'rides', 0L)
        ), x -> x.change = 0 OR covered_from < covered_to))""",
    )
    instants = changes.groupBy(*CELL, F.to_date("at").alias("date"), "at").agg(
        F.sum("change").alias("change"), F.sum("rides").alias("rides")
    )
    so_far = Window.partitionBy(*CELL, "date").orderBy("at")
    days = (
        instants.withColumn("in_use", F.sum("change").over(so_far))
        .groupBy(*CELL, "date")
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("change").alias("change"),
            F.max("in_use").alias("most"),
            F.expr("min_by(at, struct(-in_use, at)) AS peak_at"),
        )
    )
    earlier = Window.partitionBy(*CELL).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("still_out", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
        .where("rides > 0")
        .selectExpr(*CELL, *centre_sql(cell_size_mdeg), "date", "rides", "still_out + most AS peak_vehicles", "peak_at")
    )
