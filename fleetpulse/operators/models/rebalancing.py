"""Tomorrow's rebalancing: which scooters to move where, so that the fleet stands where rides are forecast.

Vehicles are shared out by largest remainder. Excess vehicles and lacking
places are then numbered from west to east, and equal numbers meet. All
numbering is distributed: no task holds a cell's vehicles, let alone the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import on_the_map
from fleetpulse.functions.joins import size_checked
from fleetpulse.functions.ranking import global_row_number

CELL = ["lat_idx", "lon_idx"]
# A forecast is a mean over at most ten days, so in these parts it is a whole number.
PARTS_OF_A_RIDE = 2520


def fair_shares(demand: DataFrame, vehicles: int) -> DataFrame:
    """Whole vehicles for each cell, in proportion to its forecast rides: ``(lat_idx, lon_idx, target)``.

    Shares are rounded down; vehicles left over go one each to the cells with
    the largest fractions, ties to the western, then the southern one.
    """
    parts = demand.selectExpr(*CELL, f"CAST(rint(rides_forecast * {PARTS_OF_A_RIDE}) AS DECIMAL(19, 0)) AS parts")
    total = parts.agg(F.sum("parts")).first()[0] or 0
    if not total:
        return demand.sparkSession.createDataFrame([], "lat_idx bigint, lon_idx bigint, target bigint")
    owed = f"CAST(parts * {vehicles} AS DECIMAL(38, 0))"
    whole = parts.selectExpr(*CELL, f"{owed} div {total}BD AS target", f"{owed} % {total}BD AS rest")
    ranked = global_row_number(whole, [F.desc("rest"), F.col("lon_idx"), F.col("lat_idx")], "place")
    left = vehicles - ranked.agg(F.sum("target")).first()[0]
    return ranked.selectExpr(*CELL, f"target + if(place <= {left}, 1L, 0L) AS target")


def rebalance_plan(positions: DataFrame, demand: DataFrame, cell_size_mdeg: int = 2) -> DataFrame:
    """One row per vehicle to move, with its cell and its destination.

    ``positions`` has ``vehicle_id, seen_at, lat_idx, lon_idx`` and ``demand``
    the ``rides_forecast`` of each cell. A cell above its fair share gives up
    the excess, longest unseen vehicles first. Without demand nothing moves.
    """
    by_cell = [F.col("lon_idx"), F.col("lat_idx")]
    standing = on_the_map(positions, cell_size_mdeg).select("vehicle_id", "seen_at", *CELL)
    standing = global_row_number(standing, [*by_cell, F.col("seen_at"), F.col("vehicle_id")], "place")
    targets = fair_shares(on_the_map(demand, cell_size_mdeg), standing.count())
    if targets.isEmpty():
        return standing.sparkSession.createDataFrame(
            [], "vehicle_id bigint, from_lat_idx bigint, from_lon_idx bigint, to_lat_idx bigint, to_lon_idx bigint"
        )
    stock = standing.groupBy(*CELL).agg(F.count("*").alias("stock"), F.min("place").alias("first_place"))
    cells = stock.join(targets, CELL, "full_outer").selectExpr(
        *CELL, "first_place", "coalesce(stock, 0L) - coalesce(target, 0L) AS excess"
    )
    cells = size_checked(cells)
    leaving = standing.join(cells.where("excess > 0"), CELL).where("place - first_place < excess")
    leaving = global_row_number(leaving.select("vehicle_id", *CELL, "place"), [F.col("place")], "nth")
    places = cells.where("excess < 0").selectExpr(*CELL, "explode(sequence(1L, -excess)) AS place")
    places = global_row_number(places, [*by_cell, F.col("place")], "nth")
    return (
        leaving.selectExpr("nth", "vehicle_id", "lat_idx AS from_lat_idx", "lon_idx AS from_lon_idx")
        .join(places.selectExpr("nth", "lat_idx AS to_lat_idx", "lon_idx AS to_lon_idx"), "nth")
        .drop("nth")
    )
