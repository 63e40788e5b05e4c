"""Technician scorecards: who moves scooters to better-earning places.

A move is a distinct completed action typed exactly ``Rebalance``. Its gain is
the mean daily revenue of the drop-off cell minus that of the pickup cell,
looked up in the cell value table (one row per cell, bounded by the grid, so
it is broadcast after a size check). A cell without qualifying rides has no
value, and then the gain is NULL: such moves count as work but not in scores.
A move with no drop-off position lands in the NULL cell, which matches the
NULL ride cell like any other cell.

Workload counts distinct completed actions of the three documented types per
technician, type and completion date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql, fan_out_sizes, snap_by_size_sql
from fleetpulse.functions.joins import size_checked
from fleetpulse.functions.money import exact_sum_or_zero
from fleetpulse.functions.ranking import global_row_number
from fleetpulse.operators import cells
from fleetpulse.operators.prepare import (
    ACTION_COMPLETED,
    ACTION_TYPE,
    ACTION_TYPES,
    RIDE_START,
    completed,
    completed_of_type,
    distinct_actions,
    distinct_rides,
)

MEAN_SCORE = "Mean Score"
TOTAL_SCORE = "Total Score"
TOTAL_QUESTIONABLE = "Total Questionable Rebalances"

# The nine scorecard metrics in display order; the position is the ordinal.
TECHNICIAN_METRICS = (
    MEAN_SCORE,
    TOTAL_SCORE,
    TOTAL_QUESTIONABLE,
    "Mean Daily Battery Swaps",
    "Mean Daily Maintenances",
    "Mean Daily Rebalances",
    "Total Battery Swaps",
    "Total Maintenances",
    "Total Rebalances",
)

# Wide scorecard columns, in the same order, with their types.
TABLE_COLUMNS = (
    ("mean_score", "double"),
    ("total_score", "double"),
    ("total_questionable_rebalances", "bigint"),
    ("mean_daily_battery_swaps", "double"),
    ("mean_daily_maintenances", "double"),
    ("mean_daily_rebalances", "double"),
    ("total_battery_swaps", "bigint"),
    ("total_maintenances", "bigint"),
    ("total_rebalances", "bigint"),
)

MIN_REBALANCES = 15

PICKUP = ("technician_pickup_latitude", "technician_pickup_longitude")
DROPOFF = ("technician_dropoff_latitude", "technician_dropoff_longitude")


# ---------------------------------------------------------------- moves and gains


def moves(actions: DataFrame) -> DataFrame:
    """Distinct completed rebalances."""
    return distinct_actions(actions, completed_of_type("Rebalance"))


def _lookup(values: DataFrame, prefix: str, keys: Iterable[str] = ()) -> DataFrame:
    return values.select(
        *keys,
        F.col("lat_idx").alias(f"{prefix}_key_lat"),
        F.col("lon_idx").alias(f"{prefix}_key_lon"),
        F.col("value").alias(f"{prefix}_value"),
    )


def _attach_values(snapped: DataFrame, values: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Left-join the cell value of the pickup and of the drop-off cell, null-safe."""
    keys = list(keys)
    out = snapped
    for prefix in ("pickup", "dropoff"):
        side = _lookup(values, prefix, [F.col(k).alias(f"{prefix}_{k}") for k in keys])
        cond = out[f"{prefix}_lat_idx"].eqNullSafe(side[f"{prefix}_key_lat"]) & out[f"{prefix}_lon_idx"].eqNullSafe(
            side[f"{prefix}_key_lon"]
        )
        for k in keys:
            cond = cond & (out[k] == side[f"{prefix}_{k}"])
        out = out.join(side, cond, "left").drop(f"{prefix}_key_lat", f"{prefix}_key_lon", *[f"{prefix}_{k}" for k in keys])
    return out.withColumn("gain", F.col("dropoff_value") - F.col("pickup_value"))


def scored_moves(
    rides: DataFrame,
    actions: DataFrame,
    cell_size_mdeg: int = cells.DEFAULT_SIZE,
    hours=cells.DEFAULT_HOURS,
    values: DataFrame | None = None,
) -> DataFrame:
    """Every move with its pickup and drop-off cells, their values and the gain.

    ``values`` are the cell values, if the caller has them already.
    """
    snapped = moves(actions).selectExpr(
        "technician_action_id",
        "technician_id",
        f"to_date({ACTION_COMPLETED}) AS date",
        *cell_sql(*PICKUP, cell_size_mdeg, "pickup_"),
        *cell_sql(*DROPOFF, cell_size_mdeg, "dropoff_"),
    )
    values = size_checked(cells.cell_values(rides, cell_size_mdeg, hours) if values is None else values)
    return _attach_values(snapped, values)


def rebalance_moves(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS) -> DataFrame:
    """Public columns of :func:`scored_moves`."""
    return scored_moves(rides, actions, cell_size_mdeg, hours).select(
        "technician_action_id",
        "technician_id",
        "pickup_lat_idx",
        "pickup_lon_idx",
        "dropoff_lat_idx",
        "dropoff_lon_idx",
        "pickup_value",
        "dropoff_value",
        "gain",
    )


def _score_aggregates() -> list[Column]:
    return [
        F.expr("avg(gain) AS mean_score"),
        F.expr("coalesce(sum(gain), 0D) AS total_score"),
        F.expr("count_if(gain <= 0) AS total_questionable_rebalances"),
    ]


def agg_technician_scores(scored: DataFrame, keys: Iterable[str] = ("technician_id",)) -> DataFrame:
    """Mean gain, total gain and count of gains <= 0, skipping NULL gains."""
    return scored.groupBy(*keys).agg(*_score_aggregates())


def technician_scores(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS) -> DataFrame:
    """One score row per technician with at least one move."""
    return agg_technician_scores(scored_moves(rides, actions, cell_size_mdeg, hours))


def technician_scores_min_moves(
    rides: DataFrame,
    actions: DataFrame,
    k: int = 3,
    cell_size_mdeg: int = cells.DEFAULT_SIZE,
    hours=cells.DEFAULT_HOURS,
) -> DataFrame:
    """Scores of technicians with at least ``k`` moves, scored or not."""
    scored = scored_moves(rides, actions, cell_size_mdeg, hours)
    agg = scored.groupBy("technician_id").agg(F.count(F.lit(1)).alias("moves"), *_score_aggregates())
    return agg.where(F.col("moves") >= F.lit(int(k))).select(
        "technician_id", "moves", "mean_score", "total_score", "total_questionable_rebalances"
    )


def technician_scores_by_size(
    rides: DataFrame, actions: DataFrame, sizes: Iterable[int] = range(1, 11), hours=cells.DEFAULT_HOURS
) -> DataFrame:
    """Technician scores at several cell sizes in one pass over each table."""
    sizes = list(sizes)
    snapped = fan_out_sizes(moves(actions), sizes).selectExpr(
        "cell_size_mdeg",
        "technician_id",
        *[
            f"{snap_by_size_sql(src)} AS {dst}"
            for src, dst in zip(PICKUP + DROPOFF, ("pickup_lat_idx", "pickup_lon_idx", "dropoff_lat_idx", "dropoff_lon_idx"))
        ],
    )
    values = size_checked(cells.cell_values_by_size(rides, sizes, hours))
    scored = _attach_values(snapped, values, ["cell_size_mdeg"])
    agg = agg_technician_scores(scored, ["cell_size_mdeg", "technician_id"])
    return agg.select(F.col("cell_size_mdeg").cast("int").alias("cell_size_mdeg"), *agg.columns[1:])


def technician_daily_scores(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS) -> DataFrame:
    """Per technician and completion date: moves, scored moves, total gain, questionable moves."""
    scored = scored_moves(rides, actions, cell_size_mdeg, hours)
    gain = F.col("gain")
    return scored.groupBy("technician_id", "date").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count(gain).alias("scored"),
        F.coalesce(F.sum(gain), F.lit(0.0)).alias("total_gain"),
        F.count(F.when(gain <= 0, F.lit(1))).alias("questionable"),
    )


def rebalance_flows(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS) -> DataFrame:
    """Moves between each pickup and drop-off cell pair, with technicians and mean gain."""
    scored = scored_moves(rides, actions, cell_size_mdeg, hours)
    return scored.groupBy("pickup_lat_idx", "pickup_lon_idx", "dropoff_lat_idx", "dropoff_lon_idx").agg(
        F.count(F.lit(1)).alias("moves"),
        F.countDistinct("technician_id").alias("technicians"),
        F.count("gain").alias("scored"),
        F.avg("gain").alias("mean_gain"),
    )


# ---------------------------------------------------------------- workload


def technician_day_actions(actions: DataFrame) -> DataFrame:
    """Distinct completed actions per type as written, technician and completion date."""
    return count_technician_days(distinct_actions(actions, completed()))


def count_technician_days(done: DataFrame) -> DataFrame:
    """Rows per type as written, technician and completion date, of completed actions without repeats."""
    return done.groupBy(ACTION_TYPE, "technician_id", F.to_date(ACTION_COMPLETED).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def technician_workload(actions: DataFrame) -> DataFrame:
    """Mean actions per active day, total actions and days worked, per technician and type."""
    types = ", ".join(f"'{t}'" for t in ACTION_TYPES)
    done = distinct_actions(actions, F.expr(f"{ACTION_COMPLETED} IS NOT NULL AND {ACTION_TYPE} IN ({types})"))
    days = done.groupBy("technician_id", ACTION_TYPE, F.expr(f"to_date({ACTION_COMPLETED}) AS date")).agg(
        F.expr("count(1) AS n")
    )
    agg = days.groupBy("technician_id", ACTION_TYPE).agg(F.expr("sum(n) AS total"), F.expr("count(1) AS days_worked"))
    return agg.selectExpr("technician_id", ACTION_TYPE, "total / days_worked AS mean_daily", "total", "days_worked")


def technician_workload_min_days(actions: DataFrame, k: int = 3) -> DataFrame:
    """Workload rows of technicians who did that type on at least ``k`` days."""
    return technician_workload(actions).where(F.col("days_worked") >= F.lit(int(k)))


def technician_metrics(
    rides: DataFrame,
    actions: DataFrame,
    exclude_low_contributors: bool = True,
    min_rebalances: int = MIN_REBALANCES,
    cell_size_mdeg: int = cells.DEFAULT_SIZE,
    hours=cells.DEFAULT_HOURS,
) -> DataFrame:
    """Long scorecard ``(technician_id, variable, ordinal, value)``.

    With ``exclude_low_contributors`` every row of a technician whose Total
    Rebalances exists and is below ``min_rebalances`` is dropped; technicians
    with no rebalances keep their rows. The test runs as a window over each
    technician's at most nine rows.
    """
    scores = technician_scores(rides, actions, cell_size_mdeg, hours)
    score_long = scores.selectExpr(
        "technician_id",
        f"stack(3, '{MEAN_SCORE}', mean_score, '{TOTAL_SCORE}', total_score, "
        f"'{TOTAL_QUESTIONABLE}', CAST(total_questionable_rebalances AS DOUBLE)) AS (variable, value)",
    )
    work_long = technician_workload(actions).selectExpr(
        "technician_id",
        f"stack(2, concat('Mean Daily ', {ACTION_TYPE}, 's'), CAST(mean_daily AS DOUBLE), "
        f"concat('Total ', {ACTION_TYPE}, 's'), CAST(total AS DOUBLE)) AS (variable, value)",
    )
    names = ", ".join(f"'{n}'" for n in TECHNICIAN_METRICS)
    long = score_long.unionByName(work_long).selectExpr(
        "*", f"CAST(nullif(array_position(array({names}), variable), 0) AS INT) AS ordinal"
    ).where("ordinal IS NOT NULL")
    if exclude_low_contributors:
        long = long.selectExpr(
            "*",
            "max(CASE WHEN variable = 'Total Rebalances' THEN value END) OVER (PARTITION BY technician_id) AS _rebalances",
        ).where(f"_rebalances IS NULL OR _rebalances >= {float(min_rebalances)!r}D")
    return long.select("technician_id", "variable", "ordinal", "value")


def header_label(variable: Column, separator: str = "<br>") -> Column:
    """Metric name with every space replaced by ``separator``, for narrow table headers."""
    return F.replace(variable, F.lit(" "), F.lit(separator))


def technician_scorecard(
    rides: DataFrame, actions: DataFrame, exclude_low_contributors: bool = True, separator: str = "<br>", **params
) -> DataFrame:
    """Long scorecard in display order, with wrapped headers.

    ``row_pos`` counts by technician id as text ('10' before '2', NULL last),
    then in metric order.
    """
    long = technician_metrics(rides, actions, exclude_low_contributors, **params)
    numbered = global_row_number(long, [F.asc_nulls_last("technician_id"), F.asc("ordinal")], "row_pos")
    header = header_label(F.col("variable"), separator).alias("header")
    return numbered.select("row_pos", "technician_id", "variable", "ordinal", header, "value")


def pivot_technician_metrics(long: DataFrame) -> DataFrame:
    """One row per technician with the nine metrics as fixed columns.

    The columns are listed explicitly, so the schema never depends on which
    metrics occur and no job runs to discover pivot values.
    """
    aggs = [
        F.expr(f"CAST(max(CASE WHEN variable = '{name}' THEN value END) AS {dtype}) AS {column}")
        for name, (column, dtype) in zip(TECHNICIAN_METRICS, TABLE_COLUMNS)
    ]
    return long.groupBy("technician_id").agg(*aggs)


def technician_table(rides: DataFrame, actions: DataFrame, exclude_low_contributors: bool = True, **params) -> DataFrame:
    """Wide scorecard, one row per technician."""
    return pivot_technician_metrics(technician_metrics(rides, actions, exclude_low_contributors, **params))


def sort_table_by_column(table: DataFrame, column: str = "total_score", descending: bool = True) -> DataFrame:
    """Add ``row_pos``: by ``column`` (NULLs last), then technician id as text."""
    allowed = ["technician_id", *[c for c, _ in TABLE_COLUMNS]]
    if column not in allowed:
        raise ValueError(f"cannot sort by {column!r}; choose one of {allowed}")
    first = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return global_row_number(table, [first, F.asc_nulls_last("technician_id")], "row_pos")


# ---------------------------------------------------------------- durations and follow-up rides


def action_duration(actions: DataFrame) -> DataFrame:
    """Minutes from opening to completion of each distinct completed action."""
    done = distinct_actions(actions, completed())
    micros = F.timestamp_diff("MICROSECOND", F.col("technician_action_created_at_local_time"), F.col(ACTION_COMPLETED))
    return done.select(
        "technician_action_id",
        "technician_id",
        ACTION_TYPE,
        (micros / F.lit(60_000_000.0)).alias("minutes"),
    )


def rebalance_followup_rides(actions: DataFrame, rides: DataFrame, hours_after: int = 24) -> DataFrame:
    """Rides each moved scooter took in the ``hours_after`` hours after its move.

    The time range becomes an equi-join on ``(vehicle_id, day)``: a move is
    copied to each calendar day its window touches, and rides match on their
    start day, so a busy vehicle is compared day by day instead of against
    its whole history.
    """
    span_days = -(-int(hours_after) // 24) + 1
    move_rows = moves(actions).where(F.col("vehicle_id").isNotNull())
    move_cols = move_rows.columns
    keyed = move_rows.withColumn(
        "day",
        F.explode(F.sequence(F.to_date(ACTION_COMPLETED), F.date_add(F.to_date(ACTION_COMPLETED), span_days - 1))),
    )
    ride_rows = distinct_rides(rides, ["vehicle_id", RIDE_START, "ride_charge_in_dollars"]).select(
        F.col("vehicle_id").alias("ride_vehicle_id"),
        F.col(RIDE_START).alias("t"),
        F.col("ride_charge_in_dollars").alias("charge"),
        F.to_date(RIDE_START).alias("ride_day"),
    )
    end = F.col(ACTION_COMPLETED) + F.make_dt_interval(hours=F.lit(int(hours_after)))
    cond = (
        (keyed["vehicle_id"] == ride_rows["ride_vehicle_id"])
        & (keyed["day"] == ride_rows["ride_day"])
        & (ride_rows["t"] > keyed[ACTION_COMPLETED])
        & (ride_rows["t"] <= end)
    )
    joined = keyed.join(ride_rows, cond, "left")
    agg = joined.groupBy(*move_cols).agg(
        F.count("t").alias("rides_24h"),
        exact_sum_or_zero(F.col("charge")).alias("revenue_24h"),
        F.min("t").alias("first_ride_at"),
    )
    return agg.select(
        "technician_action_id",
        "technician_id",
        "vehicle_id",
        F.col(ACTION_COMPLETED).alias("completed_at"),
        "rides_24h",
        "revenue_24h",
        "first_ride_at",
    )


def technician_move_outcomes(actions: DataFrame, rides: DataFrame, hours_after: int = 24) -> DataFrame:
    """Per technician: how many rebalances the moved scooter followed with a ride.

    Built on :func:`rebalance_followup_rides`; the aggregation by technician
    combines map-side, so a crew account with many moves is one partial row
    per task.
    """
    followups = rebalance_followup_rides(actions, rides, hours_after)
    return followups.groupBy("technician_id").agg(
        F.expr("count(1) AS moves"),
        F.expr("count_if(rides_24h > 0) AS moves_followed_by_ride"),
        F.expr("count_if(rides_24h > 0) / count(1) AS followed_share"),
        F.expr("sum(rides_24h) AS rides_after"),
        F.expr("sum(try_cast(rint(revenue_24h * 1000000D) AS BIGINT)) / 1000000D AS revenue_after"),
        F.expr("avg(timestampdiff(SECOND, completed_at, first_ride_at)) / 3600D AS mean_hours_to_first_ride"),
    )


def cell_rebalance_balance(
    rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS
) -> DataFrame:
    """Per cell: rebalances leaving and arriving, the net arrivals, and the cell's revenue value.

    Each move contributes one departure row for its pickup cell and one arrival
    row for its drop-off cell; one aggregation counts both, combining map-side,
    so a busy hub cell costs one partial row per task. NULL cells (no usable
    position) form a group like any other cell.
    """
    scored = scored_moves(rides, actions, cell_size_mdeg, hours)
    sides = scored.selectExpr(
        "inline(array("
        "named_struct('lat_idx', pickup_lat_idx, 'lon_idx', pickup_lon_idx, 'arrival', 0, 'value', pickup_value), "
        "named_struct('lat_idx', dropoff_lat_idx, 'lon_idx', dropoff_lon_idx, 'arrival', 1, 'value', dropoff_value)))"
    )
    return sides.groupBy("lat_idx", "lon_idx").agg(
        F.expr("count_if(arrival = 0) AS departures"),
        F.expr("count_if(arrival = 1) AS arrivals"),
        F.expr("count_if(arrival = 1) - count_if(arrival = 0) AS net_arrivals"),
        F.expr("max(value) AS value"),
    )


def technician_action_times(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per technician and action type as written: completed actions and how long they took.

    Minutes come from :func:`action_duration`; the median and 90th percentile
    are ``percentile_approx`` sketches (rank error at most 1/accuracy), which
    merge per task, so a crew account with many actions is no hot spot.
    """
    durations = action_duration(actions)
    return durations.groupBy("technician_id", ACTION_TYPE).agg(
        F.expr("count(1) AS actions"),
        F.expr("avg(minutes) AS mean_minutes"),
        F.expr(f"percentile_approx(minutes, 0.5, {int(accuracy)}) AS median_minutes"),
        F.expr(f"percentile_approx(minutes, 0.9, {int(accuracy)}) AS p90_minutes"),
        F.expr("count_if(minutes < 0) AS negative_durations"),
    )
