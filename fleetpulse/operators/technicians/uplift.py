"""Whether moved scooters get more rides than scooters left standing at the same place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql
from fleetpulse.operators.prepare import ACTION_COMPLETED, RIDE_START, distinct_rides
from fleetpulse.operators.technicians.scores import moves


def rebalance_uplift(actions: DataFrame, rides: DataFrame, cell_size_mdeg: int = 2, hours_after: int = 24) -> DataFrame:
    """Per technician: rides within ``hours_after`` hours of a move, beside those of vehicles that stayed.

    A vehicle stays when a ride ends and no move follows within those hours.
    Each move is compared with the mean of the stays in its pickup cell on its
    completion date. All events of a vehicle are merged in time order, and the
    rides after an event are the difference of two running counts, so no event
    is joined to the vehicle's rides.
    """
    span = f"INTERVAL {int(hours_after)} HOURS"
    moved = moves(actions).where("vehicle_id IS NOT NULL").selectExpr(
        "vehicle_id",
        "'move' AS kind",
        f"{ACTION_COMPLETED} AS at",
        *cell_sql("technician_pickup_latitude", "technician_pickup_longitude", cell_size_mdeg),
        "technician_id",
    )
    ridden = (
        distinct_rides(
            rides, ["vehicle_id", RIDE_START, "ride_ended_at_local_time", "ride_stop_latitude", "ride_stop_longitude"]
        )
        .selectExpr("*", *cell_sql("ride_stop_latitude", "ride_stop_longitude", cell_size_mdeg))
        .selectExpr(
            "vehicle_id",
            f"stack(2, 'ride', {RIDE_START}, NULL, NULL, 'stay', ride_ended_at_local_time, lat_idx, lon_idx)"
            " AS (kind, at, lat_idx, lon_idx)",
            f"{RIDE_START} AS started",
        )
        .where("at >= started")
        .selectExpr("vehicle_id", "kind", "at", "lat_idx", "lon_idx", "CAST(NULL AS STRING) AS technician_id")
    )
    later = Window.partitionBy("vehicle_id").orderBy(F.desc("at"), F.expr("kind = 'move'")).rowsBetween(Window.unboundedPreceding, 0)
    events = (
        moved.unionByName(ridden)
        .withColumn("next_move", F.min(F.expr("CASE WHEN kind = 'move' THEN at END")).over(later))
        .where(f"kind != 'stay' OR next_move IS NULL OR next_move > at + {span}")
    )
    # A move or stay reads the running count of rides at its own time and at the end of its span.
    reads = events.selectExpr(
        *("vehicle_id", "kind", "lat_idx", "lon_idx", "technician_id", "CAST(at AS DATE) AS date"),
        "inline(CASE WHEN kind = 'ride' THEN array(struct(at AS read_at, 0L AS sign))"
        f" ELSE array(struct(at AS read_at, -1L AS sign), struct(at + {span} AS read_at, 1L AS sign)) END)",
    ).withColumn("seen", F.count(F.expr("CASE WHEN kind = 'ride' THEN 1 END")).over(Window.partitionBy("vehicle_id").orderBy("read_at")))
    place = ["lat_idx", "lon_idx", "date"]
    summed = (
        reads.where("kind != 'ride'")
        .groupBy(*place, "kind", "technician_id")
        .agg(F.expr("sum(sign * seen) AS rides"), F.expr("count_if(sign = 1) AS events"))
    )
    here = Window.partitionBy(*place)
    stays = {c: F.sum(F.expr(f"CASE WHEN kind = 'stay' THEN {c} END")).over(here) for c in ("rides", "events")}
    compared = (
        summed.withColumn("expected", stays["rides"] / stays["events"])
        .withColumn("expected", F.expr("CASE WHEN lat_idx IS NOT NULL AND lon_idx IS NOT NULL THEN expected END"))
        .where("kind = 'move'")
    )
    return (
        compared.groupBy("technician_id")
        .agg(
            F.expr("sum(events) AS moves"),
            F.expr("coalesce(sum(events) FILTER (WHERE expected IS NOT NULL), 0L) AS compared"),
            F.expr("sum(rides) FILTER (WHERE expected IS NOT NULL) AS rides"),
            F.expr("sum(events * expected) AS expected"),
        )
        .selectExpr(
            "technician_id",
            "moves",
            "compared",
            "rides / nullif(compared, 0L) AS mean_rides_24h",
            "expected / nullif(compared, 0L) AS mean_expected",
            "(rides - expected) / nullif(compared, 0L) AS uplift",
        )
    )
