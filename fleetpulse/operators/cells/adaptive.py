"""A map whose cells are small where rides are dense and large where they are sparse.

Rides are first summed on the finest grid. From there on the work grows with
the occupied places, not with the rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.grid import finite_sql
from fleetpulse.functions.money import micro_sql
from fleetpulse.operators.prepare import RIDE_START, distinct_rides, ride_filter
from fleetpulse.sources.storage import materialize

# Cell sides in thousandths of a degree, each twice the next.
SIDES = (64, 32, 16, 8, 4, 2, 1)


def _place_sql(side: int) -> list[str]:
    """SQL for the cell of ``side`` that holds a cell of the finest grid."""
    return [f"floor(i / {side})", f"floor(j / {side})"]


def crowded_sides(places: DataFrame, max_rides: int) -> DataFrame:
    """``(i, j, side_mdeg)``: the unsplit cell that each occupied place ends up in.

    ``places`` has ``i, j, rides`` for each cell of the finest grid. A cell holds
    at least as many rides as any cell inside it, so the unsplit cell is the
    largest one within the limit. A cell of the largest side has at most
    ``max(SIDES) ** 2`` places, which bounds every window, and all windows share
    one shuffle by that cell.
    """
    keys: list = []
    totals = {}
    for side in SIDES[:-1]:
        keys += [F.expr(sql) for sql in _place_sql(side)]
        totals[side] = F.sum("rides").over(Window.partitionBy(*keys))
    fits = [F.when(total <= max_rides, side) for side, total in totals.items()]
    return places.repartition(*keys[:2]).select("i", "j", F.coalesce(*fits, F.lit(SIDES[-1])).alias("side_mdeg"))


def adaptive_cells(rides: DataFrame, max_rides: int = 500, hours: tuple[int, int] = (0, 24)) -> DataFrame:
    """Rides and revenue per cell of a grid that splits cells of over ``max_rides`` rides into quarters.

    Rides without a finite start position form one row without a cell.
    Revenue is null where any ride of the cell lacks a charge.
    """
    lat, lon = "ride_start_latitude", "ride_start_longitude"
    located = f"{finite_sql(lat)} AND {finite_sql(lon)}"
    kept = distinct_rides(rides, [lat, lon, RIDE_START, "ride_charge_in_dollars"], ride_filter(hours=hours))
    days = materialize(
        kept.selectExpr(
            f"CASE WHEN {located} THEN floor({lat} / 0.001D) END AS i",
            f"CASE WHEN {located} THEN floor({lon} / 0.001D) END AS j",
            f"to_date({RIDE_START}) AS date",
            f"{micro_sql('ride_charge_in_dollars')} AS charge",
        )
        .groupBy("i", "j", "date")
        .agg(F.count("*").alias("rides"), F.count("charge").alias("charged"), F.sum("charge").alias("charges"))
    )
    places = days.where("i IS NOT NULL").groupBy("i", "j").agg(F.sum("rides").alias("rides"))
    cell = ["side_mdeg", "lat_idx", "lon_idx"]
    per_day = (
        days.join(crowded_sides(places, max_rides), ["i", "j"], "left")
        .selectExpr("side_mdeg", "floor(i / side_mdeg) AS lat_idx", "floor(j / side_mdeg) AS lon_idx", "date", "rides", "charged", "charges")
        .groupBy(*cell, "date")
        .agg(*[F.sum(c).alias(c) for c in ("rides", "charged", "charges")])
    )
    cells = per_day.groupBy(*cell).agg(
        F.count("*").alias("days"), *[F.sum(c).alias(c) for c in ("rides", "charged", "charges")]
    )
    return cells.withColumn("total_revenue", F.expr("CASE WHEN charged = rides THEN charges / 1000000D END")).selectExpr(
        *cell,
        "lat_idx * side_mdeg / 1000D AS south",
        "lon_idx * side_mdeg / 1000D AS west",
        "(lat_idx + 1) * side_mdeg / 1000D AS north",
        "(lon_idx + 1) * side_mdeg / 1000D AS east",
        "rides",
        "total_revenue",
        "total_revenue / days AS mean_daily_revenue",
    )
