"""Where a questionable rebalance could have gone: the nearest cell that earns more.

The search goes down a pyramid of square blocks, each with the best value of
the cells in it. A block without a better cell is never opened, nor is one
that lies farther off than a better cell is sure to be. So no cell is compared
with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import on_the_map
from fleetpulse.functions.joins import size_checked
from fleetpulse.operators import cells
from fleetpulse.operators.technicians.scores import scored_moves
from fleetpulse.sources.storage import materialize

# A block has this many blocks of the next level on each side. At the top level
# four blocks around (0, 0) hold every cell on the globe.
FAN_OUT = 4
LEVELS = 9


def block_maxima(places: DataFrame) -> DataFrame:
    """``(level, lat_block, lon_block, best)`` for every block with a valued cell; level 0 is the cells."""
    side = f"CAST(pow({FAN_OUT}, level) AS BIGINT)"
    return (
        places.where("value IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {LEVELS})) AS level")
        .groupBy("level", F.expr(f"floor(lat_idx / {side})").alias("lat_block"), F.expr(f"floor(lon_idx / {side})").alias("lon_block"))
        .agg(F.max("value").alias("best"))
    )


def _offsets_sql(index: str, block: str, side: int) -> tuple[str, str]:
    """SQL for the least and the greatest distance from an index to the indexes in a block."""
    low, high = f"({block} * {side}L)", f"({block} * {side}L + {side - 1}L)"
    nearest = f"greatest({low} - {index}, {index} - {high}, 0L)"
    farthest = f"greatest(abs({low} - {index}), abs({high} - {index}))"
    return nearest, farthest


def nearest_better(places: DataFrame) -> DataFrame:
    """For each cell ``(lat_idx, lon_idx, value)``, the nearest one of greater value.

    Returns ``lat_idx, lon_idx, better_lat_idx, better_lon_idx, distance,
    better_value``. Distance is a straight line in index units; ties go to the
    greater value, then to the smaller ``lon_idx``, then ``lat_idx``. Cells
    without a value, or with no better cell anywhere, have no row.
    """
    blocks = size_checked(block_maxima(places))
    of_cell = Window.partitionBy("lat_idx", "lon_idx")
    top = blocks.where(f"level = {LEVELS}").selectExpr("lat_block AS up_lat", "lon_block AS up_lon")
    # Each cell starts with the top blocks: four at most.
    found = places.where("value IS NOT NULL").repartition("lat_idx", "lon_idx").selectExpr(
        "lat_idx", "lon_idx", "value", "explode(array(-1L, 0L)) AS up_lat"
    )
    found = found.selectExpr("*", "explode(array(-1L, 0L)) AS up_lon").join(top, ["up_lat", "up_lon"], "left_semi")
    for level in reversed(range(LEVELS)):
        side = FAN_OUT**level
        inner = blocks.where(f"level = {level}").selectExpr(
            f"floor(lat_block / {FAN_OUT}) AS up_lat", f"floor(lon_block / {FAN_OUT}) AS up_lon", "lat_block", "lon_block", "best"
        )
        lat_near, lat_far = _offsets_sql("lat_idx", "lat_block", side)
        lon_near, lon_far = _offsets_sql("lon_idx", "lon_block", side)
        found = (
            found.join(inner, ["up_lat", "up_lon"])
            .where("best > value")
            .selectExpr(
                "lat_idx",
                "lon_idx",
                "value",
                "lat_block AS up_lat",
                "lon_block AS up_lon",
                "best",
                f"{lat_near} * {lat_near} + {lon_near} * {lon_near} AS near",
                f"{lat_far} * {lat_far} + {lon_far} * {lon_far} AS far",
            )
            .withColumn("sure", F.min("far").over(of_cell))
            .where("near <= sure")
            .drop(*([] if level == 0 else ["best", "near"]), "far", "sure")
        )
    nearest = found.groupBy("lat_idx", "lon_idx").agg(
        F.expr("min(struct(near, -best AS worse, up_lon, up_lat)) AS to")
    )
    return nearest.selectExpr(
        "lat_idx",
        "lon_idx",
        "to.up_lat AS better_lat_idx",
        "to.up_lon AS better_lon_idx",
        "sqrt(to.near) AS distance",
        "-to.worse AS better_value",
    )


def nearest_better_cell(
    rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS
) -> DataFrame:
    """Every rebalance that gained nothing, with the nearest cell that earns more than its pickup cell.

    The last five columns are null where no cell earns more, or where the pickup
    cell is no place on the map.
    """
    values = materialize(cells.cell_values(rides, cell_size_mdeg, hours))
    questionable = scored_moves(rides, actions, cell_size_mdeg, hours, values).where("gain <= 0")
    better = size_checked(nearest_better(on_the_map(values, cell_size_mdeg))).withColumnsRenamed(
        {"lat_idx": "pickup_lat_idx", "lon_idx": "pickup_lon_idx"}
    )
    return questionable.join(better, ["pickup_lat_idx", "pickup_lon_idx"], "left").selectExpr(
        "technician_action_id",
        "technician_id",
        "pickup_lat_idx",
        "pickup_lon_idx",
        "pickup_value",
        "gain",
        "better_lat_idx",
        "better_lon_idx",
        "distance",
        "better_value",
        "better_value - pickup_value AS missed_gain",
    )
