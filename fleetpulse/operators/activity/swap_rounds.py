"""Tomorrow's battery swaps: which scooters are due, which crew visits them and in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.joins import size_checked
from fleetpulse.functions.money import micro_sql
from fleetpulse.functions.ranking import global_row_number
from fleetpulse.operators.activity.cycles import battery_swap_cycles
from fleetpulse.operators.activity.movement import vehicle_last_position
from fleetpulse.operators.prepare import ACTION_COMPLETED, RIDE_START, completed_of_type, distinct_rides, within_distance


def use_since_swap(rides: DataFrame, actions: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Each vehicle's latest swap with its rides and miles since; all its rides if it has no swap."""
    swaps = size_checked(
        actions.where(completed_of_type("Battery Swap") & F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max(ACTION_COMPLETED).alias("last_swap_at"))
    )
    since = (
        distinct_rides(rides, ["vehicle_id", RIDE_START, "ride_distance_in_miles"], within_distance(max_miles))
        .join(swaps, "vehicle_id", "left")
        .where(f"last_swap_at IS NULL OR {RIDE_START} > last_swap_at")
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("rides"), F.expr(f"sum({micro_sql('ride_distance_in_miles')}) AS micro_miles"))
    )
    return swaps.join(since, "vehicle_id", "full_outer").selectExpr(
        "vehicle_id", "last_swap_at", "coalesce(rides, 0L) AS rides", "coalesce(micro_miles, 0L) / 1000000D AS miles"
    )


def crew_rounds(stops: DataFrame, crews: int, order: list) -> DataFrame:
    """Add ``crew`` and ``stop``: ``stops`` in ``order``, cut into one run for each crew, longer runs first."""
    numbered = global_row_number(stops, order, "nth")
    size, longer = divmod(numbered.count(), crews)
    in_longer = longer * (size + 1)
    first = f"CASE WHEN nth <= {in_longer} THEN {{}} ELSE {{}} END"
    rest = f"(nth - 1 - {in_longer})"
    return numbered.selectExpr(
        *stops.columns,
        f"CAST({first.format(f'(nth - 1) div {size + 1} + 1', f'{rest} div {max(size, 1)} + {longer + 1}')} AS INT) AS crew",
        f"{first.format(f'(nth - 1) % {size + 1} + 1', f'{rest} % {max(size, 1)} + 1')} AS stop",
    )


def rounds_length(rounds: DataFrame) -> float:
    """Summed straight-line length from stop to stop, in degrees. Each stop meets the next by its number."""
    here = rounds.selectExpr("crew", "stop + 1 AS stop", "latitude AS from_latitude", "longitude AS from_longitude")
    leg = F.expr("sqrt(pow(latitude - from_latitude, 2) + pow(longitude - from_longitude, 2))")
    return rounds.join(here, ["crew", "stop"]).agg(F.sum(leg)).first()[0] or 0.0


def battery_swap_plan(rides: DataFrame, actions: DataFrame, crews: int = 5, cell_size_mdeg: int = 2) -> DataFrame:
    """Vehicles that ran further since their last swap than the mean of all swap cycles, shared out to ``crews``.

    Crews go through strips of the map from west to east. Two ways are
    measured and the shorter is taken: every strip from south to north, or
    turning at the end of each strip.
    """
    if crews < 1:
        raise ValueError(f"crews must be at least 1, got {crews}")
    mean_miles = battery_swap_cycles(actions, rides).agg(F.avg("miles")).first()[0]
    due = F.lit(False) if mean_miles is None else F.coalesce("miles", F.lit(0.0)) > mean_miles
    stops = (
        vehicle_last_position(rides, actions, cell_size_mdeg)
        .join(use_since_swap(rides, actions), "vehicle_id", "left")
        .where(due)
        .selectExpr(
            *("vehicle_id", "last_swap_at", "coalesce(rides, 0L) AS rides", "coalesce(miles, 0D) AS miles"),
            *("latitude", "longitude", "lon_idx"),
        )
    )
    northward = crew_rounds(stops, crews, [F.col("lon_idx"), F.col("latitude"), F.col("vehicle_id")])
    turn = F.expr("CASE WHEN lon_idx % 2 = 0 THEN latitude ELSE -latitude END")
    turning = crew_rounds(northward.drop("crew", "stop"), crews, [F.col("lon_idx"), turn, F.col("vehicle_id")])
    return min(northward, turning, key=rounds_length).drop("lon_idx")
