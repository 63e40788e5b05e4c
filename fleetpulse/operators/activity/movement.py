"""Where scooters stand now, and which riders come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql, great_circle_km_sql
from fleetpulse.functions.money import micro_sql
from fleetpulse.operators.prepare import RIDE_START, distinct_rides

# Sightings by rising precedence at equal times: time and position columns.
RIDE_SIGHTINGS = {
    "ride_start": (RIDE_START, "ride_start_latitude", "ride_start_longitude"),
    "ride_stop": ("ride_ended_at_local_time", "ride_stop_latitude", "ride_stop_longitude"),
}
ACTION_SIGHTINGS = {
    "pickup": (
        "technician_action_created_at_local_time",
        "technician_pickup_latitude",
        "technician_pickup_longitude",
    ),
    "dropoff": (
        "technician_action_completed_at_local_time",
        "technician_dropoff_latitude",
        "technician_dropoff_longitude",
    ),
}
PRECEDENCE = ("ride_start", "pickup", "ride_stop", "dropoff")


def sightings(rides: DataFrame, actions: DataFrame) -> DataFrame:
    """Every time and usable position at which a vehicle was seen, ``kind`` being its place in ``PRECEDENCE``."""

    def seen_in(table: DataFrame, kinds: dict) -> DataFrame:
        rows = ", ".join(f"{PRECEDENCE.index(kind)}, {', '.join(columns)}" for kind, columns in kinds.items())
        return table.selectExpr("vehicle_id", f"stack({len(kinds)}, {rows}) AS (kind, seen_at, latitude, longitude)")

    return seen_in(rides, RIDE_SIGHTINGS).union(seen_in(actions, ACTION_SIGHTINGS)).where(
        "vehicle_id IS NOT NULL AND seen_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        " AND NOT (latitude = 0 AND longitude = 0)"
    )


def vehicle_last_position(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """Each vehicle's latest sighting with a usable position, from rides and field work.

    Copies change nothing, so neither table is de-duplicated: one aggregation
    by vehicle keeps the latest sighting of each task.
    """
    usable = sightings(rides, actions)
    latest = usable.groupBy("vehicle_id").agg(F.expr("max(struct(seen_at, kind, latitude, longitude)) AS last"))
    names = ", ".join(f"'{kind}'" for kind in PRECEDENCE)
    return latest.select("vehicle_id", "last.*").selectExpr(
        "vehicle_id",
        "seen_at",
        f"array({names})[kind] AS source",
        "latitude",
        "longitude",
        *cell_sql("latitude", "longitude", cell_size_mdeg),
    )


def unexplained_moves(rides: DataFrame, actions: DataFrame, min_km: float = 0.5) -> DataFrame:
    """Vehicles found over ``min_km`` from where a ride or a technician had left them.

    A find is a ride's start or a technician's pickup. It is judged only if the
    vehicle's latest earlier sighting is the end of a ride or a drop-off. One
    shuffle by vehicle serves both the merging of sightings at one instant and
    the look back in time.
    """
    found, left = (f"({', '.join(str(PRECEDENCE.index(k)) for k in kinds)})" for kinds in (("ride_start", "pickup"), ("ride_stop", "dropoff")))
    instants = (
        sightings(rides, actions)
        .repartition("vehicle_id")
        .groupBy("vehicle_id", "seen_at")
        .agg(
            F.expr("max(struct(kind, latitude, longitude)) AS last"),
            F.expr(f"max(struct(kind, latitude, longitude)) FILTER (WHERE kind IN {found}) AS find"),
        )
    )
    by_time = Window.partitionBy("vehicle_id").orderBy("seen_at")
    judged = instants.withColumns({"left": F.lag("last").over(by_time), "left_at": F.lag("seen_at").over(by_time)}).where(
        f"find IS NOT NULL AND left.kind IN {left}"
    )
    return judged.selectExpr(
        "vehicle_id",
        "left_at",
        "left.latitude AS left_latitude",
        "left.longitude AS left_longitude",
        "seen_at AS found_at",
        "find.latitude AS found_latitude",
        "find.longitude AS found_longitude",
        f"{great_circle_km_sql('left.latitude', 'left.longitude', 'find.latitude', 'find.longitude')} AS km",
    ).where(F.col("km") > float(min_km))


def rider_retention(rides: DataFrame) -> DataFrame:
    """Riders of each first week who rode again in every later week, with rides and revenue.

    Rides shrink to one row for each rider and week before a rider's weeks meet.
    """
    kept = distinct_rides(rides, ["customer_id", RIDE_START, "ride_charge_in_dollars"], F.col("customer_id").isNotNull())
    weeks = kept.groupBy("customer_id", F.expr(f"to_date(date_trunc('WEEK', {RIDE_START})) AS week")).agg(
        F.count("*").alias("rides"), F.expr(f"coalesce(sum({micro_sql('ride_charge_in_dollars')}), 0L) AS micro")
    )
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT) AS week_no")).agg(
        F.count("*").alias("active_riders"), F.sum("rides").alias("rides"), F.sum("micro").alias("micro")
    )
    first = F.max(F.expr("CASE WHEN week_no = 0 THEN active_riders END")).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_riders", first).selectExpr(
        "cohort_week",
        "week_no",
        "cohort_riders",
        "active_riders",
        "active_riders / cohort_riders AS retention",
        "rides",
        "micro / 1000000D AS revenue",
    )
