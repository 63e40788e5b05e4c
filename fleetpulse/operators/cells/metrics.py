"""Grid-cell metrics: where the fleet earns.

Rides belong to their start cell and start date. Every cell metric is built in
two aggregation levels, first per cell and day, then per cell, both with
Spark's partial (map-side) aggregation, so a hot cell costs one combined row
per task instead of a skewed shuffle partition. Money and distance are summed
as whole millionths (see :mod:`fleetpulse.functions.money`), which makes
revenue, ranks and sign tests independent of partitioning.

"Mean daily" always counts active days only: the days with at least one kept
ride (or swap) in that cell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import (
    cell_bounds_columns,
    cell_centre_columns,
    cell_sql,
    centre_sql,
    fan_out_sizes,
    snap_by_size_sql,
)
from fleetpulse.functions.money import from_micro, micro_sql
from fleetpulse.functions.ranking import global_row_number
from fleetpulse.operators.prepare import (
    RIDE_START,
    completed_of_type,
    distinct_actions,
    distinct_rides,
    ride_filter,
)
from fleetpulse.sources.storage import materialize

MEAN_DAILY_REVENUE = "Mean Daily Revenue"
MEAN_RIDE_DISTANCE = "Mean Ride Distance"
MEAN_DAILY_BATTERY_SWAPS = "Mean Daily Battery Swaps"
TOTAL_RIDE_DISTANCE = "Total Ride Distance"
TOTAL_REVENUE = "Total Revenue"
TOTAL_RIDE_COUNT = "Total Ride Count"

# The six map metrics, in menu order.
CELL_METRICS = (
    MEAN_DAILY_REVENUE,
    MEAN_RIDE_DISTANCE,
    MEAN_DAILY_BATTERY_SWAPS,
    TOTAL_RIDE_DISTANCE,
    TOTAL_REVENUE,
    TOTAL_RIDE_COUNT,
)

# Wide column name of each ride metric.
RIDE_METRIC_COLUMNS = {
    MEAN_DAILY_REVENUE: "mean_daily_revenue",
    MEAN_RIDE_DISTANCE: "mean_ride_distance",
    TOTAL_RIDE_COUNT: "total_ride_count",
    TOTAL_RIDE_DISTANCE: "total_ride_distance",
    TOTAL_REVENUE: "total_revenue",
}

CELL_KEYS = ["lat_idx", "lon_idx"]

DEFAULT_SIZE = 2
DEFAULT_HOURS = (0, 24)


def rank_order(value: str = "value") -> list:
    """Best cell first: value descending, then longitude, then latitude, NULLs last."""
    return [F.desc_nulls_last(value), F.asc_nulls_last("lon_idx"), F.asc_nulls_last("lat_idx")]


# ---------------------------------------------------------------- rides


def kept_rides(
    rides: DataFrame,
    cell_size_mdeg: int = DEFAULT_SIZE,
    hours: tuple[int, int] | None = DEFAULT_HOURS,
    max_miles: float = 100.0,
) -> DataFrame:
    """Distinct rides passing the distance and hour filters, with start cell and date."""
    rides = distinct_rides(
        rides,
        ["ride_charge_in_dollars", "ride_distance_in_miles", "ride_start_latitude", "ride_start_longitude", RIDE_START],
        where=ride_filter(max_miles, hours),
    )
    return rides.selectExpr(
        *cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg),
        f"to_date({RIDE_START}) AS date",
        f"hour({RIDE_START}) AS hour",
        "ride_distance_in_miles AS distance",
        "ride_charge_in_dollars AS charge",
    )


def _ride_sums() -> list:
    """Per-group partial sums of rides, exact distance and exact revenue."""
    return [
        F.expr("count(1) AS rides"),
        F.expr(f"sum({micro_sql('distance')}) AS distance_micro"),
        F.expr(f"count({micro_sql('charge')}) AS charged"),
        F.expr(f"sum({micro_sql('charge')}) AS revenue_micro"),
    ]


def agg_cell_day_rides(kept: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Ride count and exact distance and revenue sums per cell and start date."""
    return kept.groupBy(*extra_keys, *CELL_KEYS, "date").agg(*_ride_sums())


def _revenue_sql(revenue_micro: str, charged: str, rides: str) -> str:
    """SQL for revenue in dollars; NULL when any ride in the group lacks a charge."""
    return f"CASE WHEN {charged} = {rides} THEN {revenue_micro} / 1000000D END"


def _revenue(revenue_micro: str, charged: str, rides: str):
    """Column form of :func:`_revenue_sql`."""
    return F.expr(_revenue_sql(revenue_micro, charged, rides))


def cell_day_rides(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Daily ride series per start cell."""
    days = agg_cell_day_rides(kept_rides(rides, cell_size_mdeg, hours))
    return days.selectExpr(
        *CELL_KEYS,
        *centre_sql(cell_size_mdeg),
        "date",
        "rides",
        "distance_micro / 1000000D / rides AS mean_distance",
        "distance_micro / 1000000D AS total_distance",
        f"{_revenue_sql('revenue_micro', 'charged', 'rides')} AS revenue",
    )


def agg_cell_rides(cell_days: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Five ride metrics per cell from its daily series.

    Mean Ride Distance is the unweighted mean of the daily mean distances.
    """
    agg = cell_days.groupBy(*extra_keys, *CELL_KEYS).agg(
        F.expr("count(1) AS days"),
        F.expr("sum(rides) AS total_ride_count"),
        F.expr("sum(distance_micro) AS distance_micro"),
        F.expr("sum(charged) AS charged"),
        F.expr("sum(revenue_micro) AS revenue_micro"),
        F.expr("avg(distance_micro / 1000000D / rides) AS mean_ride_distance"),
    )
    total_revenue = _revenue_sql("revenue_micro", "charged", "total_ride_count")
    return agg.selectExpr(
        *extra_keys,
        *CELL_KEYS,
        "days",
        f"{total_revenue} / days AS mean_daily_revenue",
        "mean_ride_distance",
        "total_ride_count",
        "distance_micro / 1000000D AS total_ride_distance",
        f"{total_revenue} AS total_revenue",
    )


def cell_ride_metrics(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Wide ride metrics, one row per cell with a kept ride."""
    return agg_cell_rides(agg_cell_day_rides(kept_rides(rides, cell_size_mdeg, hours)))


def cell_values(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Mean daily revenue per cell: the value technicians are scored against."""
    return cell_ride_metrics(rides, cell_size_mdeg, hours).selectExpr(*CELL_KEYS, "mean_daily_revenue AS value")


def rank_cells(cells: DataFrame) -> DataFrame:
    """Number cells from 1 by descending ``value`` (ties by longitude, latitude)."""
    return global_row_number(cells, rank_order("value"), "cell_rank")


def ranked_cells(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Cells ranked by mean daily revenue, best first."""
    ranked = rank_cells(cell_values(rides, cell_size_mdeg, hours))
    return ranked.selectExpr(*CELL_KEYS, *centre_sql(cell_size_mdeg), "value", "cell_rank")


def busy_cells(rides: DataFrame, k: int = 3, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Cells with at least ``k`` kept rides, five ride metrics side by side."""
    cells = cell_ride_metrics(rides, cell_size_mdeg, hours).where(F.expr(f"total_ride_count >= {int(k)}"))
    return cells.selectExpr(*CELL_KEYS, *centre_sql(cell_size_mdeg), *RIDE_METRIC_COLUMNS.values())


def unpivot_cell_metrics(wide: DataFrame, columns: dict[str, str] = RIDE_METRIC_COLUMNS) -> DataFrame:
    """Ride metrics as ``(cell, variable, value)`` rows; NULL values are kept."""
    renamed = wide.selectExpr(*CELL_KEYS, *[f"CAST({c} AS DOUBLE) AS `{name}`" for name, c in columns.items()])
    return renamed.unpivot(CELL_KEYS, list(columns), "variable", "value")


# ---------------------------------------------------------------- swaps


def cell_day_swaps(actions: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE) -> DataFrame:
    """Distinct completed battery swaps per pickup cell and completion date."""
    swaps = distinct_actions(actions, completed_of_type("Battery Swap")).selectExpr(
        *cell_sql("technician_pickup_latitude", "technician_pickup_longitude", cell_size_mdeg),
        "to_date(technician_action_completed_at_local_time) AS date",
    )
    return swaps.groupBy(*CELL_KEYS, "date").agg(F.expr("count(1) AS swaps"))


def cell_swaps(actions: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE) -> DataFrame:
    """Mean swaps per active swap day, per pickup cell."""
    days = cell_day_swaps(actions, cell_size_mdeg)
    return days.groupBy(*CELL_KEYS).agg(F.expr("sum(swaps) / count(1) AS value"))


# ---------------------------------------------------------------- long table and map


def cell_metrics(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """All six grid metrics as a long ``(cell, variable, value)`` table."""
    ride_long = unpivot_cell_metrics(cell_ride_metrics(rides, cell_size_mdeg, hours))
    swap_long = cell_swaps(actions, cell_size_mdeg).selectExpr(*CELL_KEYS, f"'{MEAN_DAILY_BATTERY_SWAPS}' AS variable", "value")
    both = ride_long.unionByName(swap_long)
    return both.selectExpr(*CELL_KEYS, *centre_sql(cell_size_mdeg), "variable", "value")


def map_layer(
    rides: DataFrame,
    actions: DataFrame,
    metric: str = MEAN_DAILY_REVENUE,
    log_scale: bool = False,
    cell_size_mdeg: int = DEFAULT_SIZE,
    hours=DEFAULT_HOURS,
) -> DataFrame:
    """One metric per cell with revenue rank, colour position, label and bounds.

    ``position`` places the value within the range of the layer (on natural
    logarithms when ``log_scale``), 0.5 when the range is a single value. The
    per-cell tables are checkpointed (they are as small as the grid) and the
    range is one aggregated row of them, so rides are read once.
    """
    if metric != MEAN_DAILY_BATTERY_SWAPS and metric not in RIDE_METRIC_COLUMNS:
        raise ValueError(f"unknown cell metric {metric!r}; expected one of {CELL_METRICS}")
    wide = materialize(cell_ride_metrics(rides, cell_size_mdeg, hours))
    if metric == MEAN_DAILY_BATTERY_SWAPS:
        layer = cell_swaps(actions, cell_size_mdeg)
    else:
        layer = wide.selectExpr(*CELL_KEYS, f"CAST({RIDE_METRIC_COLUMNS[metric]} AS DOUBLE) AS value")
    layer = materialize(layer.selectExpr("*", f"{scaled_sql(log_scale)} AS scaled"))
    lo, hi = metric_range(layer)
    ranks = rank_cells(wide.selectExpr(*CELL_KEYS, "mean_daily_revenue AS value")).selectExpr(
        "lat_idx AS r_lat", "lon_idx AS r_lon", "cell_rank"
    )
    layer = layer.join(ranks, F.expr("lat_idx <=> r_lat AND lon_idx <=> r_lon"), "left").drop("r_lat", "r_lon")
    return layer.selectExpr(
        *CELL_KEYS,
        *centre_sql(cell_size_mdeg),
        "value",
        "cell_rank",
        f"{position_sql(lo, hi)} AS position",
        f"{CELL_LABEL_SQL} AS label",
    ).select("*", *cell_bounds_columns(cell_size_mdeg))


# A cell's map label, e.g. 'Pixel 3, value:12.5'; a missing rank or value prints NA.
CELL_LABEL_SQL = (
    "concat('Pixel ', coalesce(CAST(cell_rank AS STRING), 'NA'), ', value:', "
    "coalesce(format_number(value, '0.#'), 'NA'))"
)


def scaled_sql(log_scale: bool) -> str:
    """The value the colour scale spans: the value, or its natural log when positive."""
    return "CASE WHEN value > 0 THEN ln(value) END" if log_scale else "value"


def metric_range(layer: DataFrame) -> tuple[float | None, float | None]:
    """Smallest and largest non-NULL ``scaled`` value of a (small, per-cell) layer."""
    bounds = layer.agg(F.expr("min(scaled) AS lo"), F.expr("max(scaled) AS hi")).first()
    return bounds["lo"], bounds["hi"]


def position_sql(lo: float | None, hi: float | None) -> str:
    """Position of ``scaled`` within ``[lo, hi]``: 0.5 for a single value, NULL when missing."""
    if lo is None:
        return "CAST(NULL AS DOUBLE)"
    if hi == lo:
        return "CASE WHEN scaled IS NULL THEN NULL ELSE 0.5D END"
    return f"(scaled - {lo!r}D) / ({hi!r}D - {lo!r}D)"


def map_center(rides: DataFrame) -> DataFrame:
    """Mean start position of all distinct rides, before any filter.

    A single NULL or NaN coordinate makes that mean NULL.
    """
    rides = distinct_rides(rides, ["ride_start_latitude", "ride_start_longitude"])

    def strict_mean(c: str):
        missing = F.count(F.when(F.col(c).isNull() | F.isnan(c), F.lit(1)))
        return F.when(missing == 0, F.avg(c))

    return rides.agg(strict_mean("ride_start_latitude").alias("lat"), strict_mean("ride_start_longitude").alias("lon"))


# ---------------------------------------------------------------- variants


def cell_metrics_by_span(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Ride metrics where daily revenue divides by the calendar span of the cell.

    The span runs from the first to the last start date, inclusive; distance is
    averaged per ride.
    """
    kept = kept_rides(rides, cell_size_mdeg, hours)
    agg = kept.groupBy(*CELL_KEYS).agg(
        *_ride_sums(),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span_days"),
    )
    total_revenue = _revenue("revenue_micro", "charged", "rides")
    wide = agg.select(
        *CELL_KEYS,
        (total_revenue / F.col("span_days")).alias("mean_daily_revenue"),
        (from_micro(F.col("distance_micro")) / F.col("rides")).alias("mean_ride_distance"),
        F.col("rides").alias("total_ride_count"),
        from_micro(F.col("distance_micro")).alias("total_ride_distance"),
        total_revenue.alias("total_revenue"),
    )
    return unpivot_cell_metrics(wide).select(*CELL_KEYS, *cell_centre_columns(cell_size_mdeg), "variable", "value")


def distinct_cells(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE) -> DataFrame:
    """Catalogue of the distinct start cells of every ride, numbered by position."""
    cells = rides.selectExpr(*cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg)).distinct()
    numbered = global_row_number(cells, [F.asc_nulls_last("lon_idx"), F.asc_nulls_last("lat_idx")], "cell_id")
    return numbered.select(*CELL_KEYS, *cell_centre_columns(cell_size_mdeg), "cell_id")


def cell_metrics_size_sweep_wide(
    rides: DataFrame, sizes: Iterable[int] = range(1, 11), hours=DEFAULT_HOURS
) -> DataFrame:
    """Wide ride metrics per ``(cell_size_mdeg, cell)`` for several sizes in one pass.

    Rides are filtered and de-duplicated once; each kept ride then fans out to
    one row per size before the partial aggregation, so the extra work stays
    map-side and the shuffles carry per-cell partial sums only.
    """
    kept = distinct_rides(
        rides,
        ["ride_charge_in_dollars", "ride_distance_in_miles", "ride_start_latitude", "ride_start_longitude", RIDE_START],
        where=ride_filter(100.0, hours),
    )
    fanned = fan_out_sizes(kept, sizes).selectExpr(
        "cell_size_mdeg",
        f"{snap_by_size_sql('ride_start_latitude')} AS lat_idx",
        f"{snap_by_size_sql('ride_start_longitude')} AS lon_idx",
        f"to_date({RIDE_START}) AS date",
        "ride_distance_in_miles AS distance",
        "ride_charge_in_dollars AS charge",
    )
    return agg_cell_rides(agg_cell_day_rides(fanned, ["cell_size_mdeg"]), ["cell_size_mdeg"])


def cell_metrics_size_sweep(rides: DataFrame, sizes: Iterable[int] = range(1, 11), hours=DEFAULT_HOURS) -> DataFrame:
    """Wide ride metrics and revenue rank at several cell sizes in one pass.

    Ranks restart at 1 for each size. All sizes are numbered in one
    distributed sort by ``(size, rank order)``; each size's first position,
    from a table with one row per size, turns global positions into ranks.
    """
    wide = cell_metrics_size_sweep_wide(rides, sizes, hours)
    numbered = global_row_number(wide, [F.asc("cell_size_mdeg"), *rank_order("mean_daily_revenue")], "_overall")
    firsts = numbered.groupBy("cell_size_mdeg").agg(F.expr("min(_overall) AS _first")).withColumnRenamed(
        "cell_size_mdeg", "_size"
    )
    ranked = numbered.join(F.broadcast(firsts), F.expr("cell_size_mdeg = _size"))
    return ranked.selectExpr(
        "CAST(cell_size_mdeg AS INT) AS cell_size_mdeg",
        *CELL_KEYS,
        "lat_idx * (cell_size_mdeg / 1000D) AS lat",
        "lon_idx * (cell_size_mdeg / 1000D) AS lon",
        *RIDE_METRIC_COLUMNS.values(),
        "_overall - _first + 1 AS cell_rank",
    )


def _sum_days(days: DataFrame, keys: list[str]) -> DataFrame:
    """Roll a per-day series up to ``keys``: rides, revenue and active days."""
    agg = days.groupBy(*keys).agg(
        F.expr("count(1) AS days"),
        F.expr("sum(rides) AS rides"),
        F.expr("sum(charged) AS charged"),
        F.expr("sum(revenue_micro) AS revenue_micro"),
    )
    return agg.selectExpr("*", f"{_revenue_sql('revenue_micro', 'charged', 'rides')} AS revenue")


def cell_values_by_size(rides: DataFrame, sizes: Iterable[int] = range(1, 11), hours=DEFAULT_HOURS) -> DataFrame:
    """Mean daily revenue per ``(cell_size_mdeg, cell)`` for several sizes in one pass."""
    sweep = cell_metrics_size_sweep_wide(rides, sizes, hours)
    return sweep.selectExpr("cell_size_mdeg", *CELL_KEYS, "mean_daily_revenue AS value")


def cell_hour_profile(rides: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE) -> DataFrame:
    """Rides and revenue per start cell and hour of day."""
    days = agg_cell_day_rides(kept_rides(rides, cell_size_mdeg, hours=None), ["hour"])
    agg = _sum_days(days, [*CELL_KEYS, "hour"])
    return agg.select(
        *CELL_KEYS,
        *cell_centre_columns(cell_size_mdeg),
        F.col("hour").cast("int").alias("hour"),
        "rides",
        "revenue",
        "days",
        (F.col("revenue") / F.col("days")).alias("mean_daily_revenue"),
    )


def cell_revenue_by_vehicle_type(
    rides: DataFrame,
    vehicle_types: DataFrame,
    cell_size_mdeg: int = DEFAULT_SIZE,
    hours=DEFAULT_HOURS,
) -> DataFrame:
    """Grid revenue per vehicle type.

    ``vehicle_types`` holds distinct ``(vehicle_id, vehicle_type)`` pairs; a ride
    pairs with each type of its vehicle, or with NULL when it has none.
    """
    kept = distinct_rides(
        rides,
        ["ride_charge_in_dollars", "ride_start_latitude", "ride_start_longitude", RIDE_START, "vehicle_id"],
        where=ride_filter(100.0, hours),
    )
    typed = kept.join(vehicle_types, "vehicle_id", "left")
    typed = typed.selectExpr(
        *cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg),
        "vehicle_type",
        f"to_date({RIDE_START}) AS date",
        "ride_charge_in_dollars AS charge",
    )
    days = typed.groupBy(*CELL_KEYS, "vehicle_type", "date").agg(*_ride_sums()[0:1], *_ride_sums()[2:])
    agg = _sum_days(days, [*CELL_KEYS, "vehicle_type"])
    return agg.select(
        *CELL_KEYS,
        *cell_centre_columns(cell_size_mdeg),
        "vehicle_type",
        "rides",
        F.col("revenue").alias("total_revenue"),
        "days",
        (F.col("revenue") / F.col("days")).alias("mean_daily_revenue"),
    )


def cell_swap_load(rides: DataFrame, actions: DataFrame, cell_size_mdeg: int = DEFAULT_SIZE, hours=DEFAULT_HOURS) -> DataFrame:
    """Battery swaps against kept rides per cell: where swap work runs ahead of or behind demand.

    Both sides are aggregated per cell before they meet, so the join is
    between two grid-sized tables; a cell with only rides or only swaps keeps
    its row with a zero on the other side.
    """
    ride_cells = cell_ride_metrics(rides, cell_size_mdeg, hours).selectExpr(*CELL_KEYS, "total_ride_count AS rides")
    swap_cells = cell_day_swaps(actions, cell_size_mdeg).groupBy(*CELL_KEYS).agg(F.expr("sum(swaps) AS swaps"))
    swap_side = swap_cells.selectExpr("lat_idx AS s_lat", "lon_idx AS s_lon", "swaps")
    joined = ride_cells.join(swap_side, F.expr("lat_idx <=> s_lat AND lon_idx <=> s_lon"), "full_outer")
    return joined.selectExpr(
        "CASE WHEN rides IS NULL THEN s_lat ELSE lat_idx END AS lat_idx",
        "CASE WHEN rides IS NULL THEN s_lon ELSE lon_idx END AS lon_idx",
        "coalesce(rides, 0L) AS rides",
        "coalesce(swaps, 0L) AS swaps",
        "CASE WHEN coalesce(rides, 0L) > 0 THEN 100D * coalesce(swaps, 0L) / rides END AS swaps_per_100_rides",
    ).selectExpr(*CELL_KEYS, *centre_sql(cell_size_mdeg), "rides", "swaps", "swaps_per_100_rides")
