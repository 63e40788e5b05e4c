"""Ride flows that may be published: no group of rides with fewer than ``k`` riders is shown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql
from fleetpulse.functions.joins import size_checked
from fleetpulse.functions.money import micro_sql
from fleetpulse.operators.prepare import RIDE_START, distinct_rides, within_distance
from fleetpulse.sources.storage import materialize

FLOW_SIZES = (2, 4, 8, 16, 32, 64)
FLOW = ["start_lat_idx", "start_lon_idx", "stop_lat_idx", "stop_lon_idx", "hour"]
ENDS = ["ride_start_latitude", "ride_start_longitude", "ride_stop_latitude", "ride_stop_longitude"]


def release_flows(
    rides: DataFrame, k: int = 5, sizes: Sequence[int] = FLOW_SIZES, max_miles: float = 100.0
) -> tuple[DataFrame, int]:
    """Flows between cells by start hour with at least ``k`` known riders, and the number of rides held back.

    Cells grow from size to size, and each ride is released once, in the first
    group that is large enough. Riders are counted after one row is left for
    each rider and group, so no task collects the riders of a busy flow.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rest = materialize(
        distinct_rides(rides, ["customer_id", RIDE_START, "ride_distance_in_miles", *ENDS], within_distance(max_miles)).selectExpr(
            "customer_id", *ENDS, f"hour({RIDE_START}) AS hour", f"{micro_sql('ride_distance_in_miles')} AS micro_miles"
        )
    )
    columns = rest.columns
    released = []
    for size in sizes:
        placed = rest.selectExpr("*", *cell_sql(*ENDS[:2], size, "start_"), *cell_sql(*ENDS[2:], size, "stop_"))
        of_rider = (
            placed.dropna(subset=FLOW)
            .groupBy(*FLOW, "customer_id")
            .agg(F.count("*").alias("rides"), F.sum("micro_miles").alias("micro_miles"))
        )
        groups = of_rider.groupBy(*FLOW).agg(
            F.count("customer_id").alias("riders"), F.sum("rides").alias("rides"), F.sum("micro_miles").alias("micro_miles")
        )
        groups = size_checked(groups.where(F.col("riders") >= int(k)))
        released.append(
            groups.selectExpr(f"{int(size)} AS cell_size_mdeg", *FLOW, "rides", "micro_miles / 1000000D / rides AS mean_miles")
        )
        rest = materialize(placed.join(groups.select(*FLOW), FLOW, "left_anti").select(*columns))
    flows = released[0]
    for more in released[1:]:
        flows = flows.unionByName(more)
    return flows, rest.count()
