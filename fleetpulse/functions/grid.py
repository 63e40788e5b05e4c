"""Grid cells: snapping coordinates to square cells measured in degrees.

A cell is identified by the integer pair ``(lat_idx, lon_idx)``; its centre is
``index * size`` with ``size = cell_size_mdeg / 1000`` degrees. Grouping and
joining always use the integer indexes; centres and bounds are computed only
for output. A NULL, NaN or infinite coordinate gives a NULL index, and all
NULL indexes form one cell that matches itself in null-safe joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFINITY = float("inf")


def cell_size_degrees(cell_size_mdeg: int) -> float:
    """Cell edge in degrees; divides as a double, exactly like ``mdeg / 1000``."""
    if not 1 <= int(cell_size_mdeg) <= 10_000:
        raise ValueError(f"cell_size_mdeg must be a positive number of millidegrees, got {cell_size_mdeg}")
    return int(cell_size_mdeg) / 1000


def finite_sql(column: str) -> str:
    """SQL test that a double column is finite (false for NaN and infinities, NULL for NULL)."""
    return f"abs(`{column}`) < double('Infinity')"


def is_finite(x: Column) -> Column:
    """Column form of :func:`finite_sql`."""
    return F.abs(x) < F.lit(INFINITY)


def snap_sql(column: str, cell_size_mdeg: int) -> str:
    """SQL for the index of the nearest cell centre, rounding halves to even.

    Divides by the size in degrees (never multiplies by its reciprocal, which
    could move exact ties) and rounds with ``rint``.
    """
    size = repr(cell_size_degrees(cell_size_mdeg))
    return f"CASE WHEN {finite_sql(column)} THEN try_cast(rint(`{column}` / {size}D) AS BIGINT) END"


def snap_index(column: str, cell_size_mdeg: int) -> Column:
    """Cell index of a coordinate column; see :func:`snap_sql`."""
    return F.expr(snap_sql(column, cell_size_mdeg))


def cell_sql(lat: str, lon: str, cell_size_mdeg: int, prefix: str = "") -> list[str]:
    """SQL select items for ``{prefix}lat_idx`` and ``{prefix}lon_idx``."""
    return [
        f"{snap_sql(lat, cell_size_mdeg)} AS `{prefix}lat_idx`",
        f"{snap_sql(lon, cell_size_mdeg)} AS `{prefix}lon_idx`",
    ]


def with_cell(df: DataFrame, lat: str, lon: str, cell_size_mdeg: int, prefix: str = "") -> DataFrame:
    """Add ``{prefix}lat_idx`` and ``{prefix}lon_idx`` for a coordinate pair."""
    return df.selectExpr("*", *cell_sql(lat, lon, cell_size_mdeg, prefix))


def centre_sql(cell_size_mdeg: int, prefix: str = "") -> list[str]:
    size = repr(cell_size_degrees(cell_size_mdeg))
    return [f"`{prefix}lat_idx` * {size}D AS `{prefix}lat`", f"`{prefix}lon_idx` * {size}D AS `{prefix}lon`"]


def cell_centre_columns(cell_size_mdeg: int, prefix: str = "") -> list[Column]:
    """``lat`` and ``lon`` centre columns for the cell indexes in scope."""
    return [F.expr(e) for e in centre_sql(cell_size_mdeg, prefix)]


def cell_bounds_columns(cell_size_mdeg: int) -> list[Column]:
    """South, north, west and east edges around the ``lat``/``lon`` centre."""
    half = repr(cell_size_degrees(cell_size_mdeg) / 2)
    return [
        F.expr(f"lat - {half}D AS south"),
        F.expr(f"lat + {half}D AS north"),
        F.expr(f"lon - {half}D AS west"),
        F.expr(f"lon + {half}D AS east"),
    ]


def great_circle_km_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """SQL for the distance of two positions on a sphere with the Earth's mean radius (haversine)."""
    return (
        f"2 * 6371.0088D * asin(least(1D, sqrt(pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"
    )


def on_the_map(df: DataFrame, cell_size_mdeg: int) -> DataFrame:
    """Rows in cells that lie on the globe and are not the (0, 0) placeholder."""
    size = cell_size_degrees(cell_size_mdeg)
    inside = f"abs(lat_idx * {size!r}D) <= 90 AND abs(lon_idx * {size!r}D) <= 180"
    return df.where(f"{inside} AND NOT (lat_idx = 0 AND lon_idx = 0)")


def hour_range_sql(ts: str, hours: tuple[int, int]) -> str | None:
    """SQL keeping start hours (0-23) within ``[min(hours), max(hours)]``, both ends included.

    The pair is sorted first, so a range never wraps midnight. None when the
    range covers every hour of the day, so no filter is needed.
    """
    lo, hi = int(min(hours)), int(max(hours))
    if lo <= 0 and hi >= 23:
        return None
    return f"hour(`{ts}`) BETWEEN {lo} AND {hi}"


def snap_by_size_sql(column: str, size_column: str = "cell_size_mdeg") -> str:
    """:func:`snap_sql` with the cell size in millidegrees taken from a column, for size sweeps."""
    size = f"(CAST(`{size_column}` AS DOUBLE) / 1000D)"
    return f"CASE WHEN {finite_sql(column)} THEN try_cast(rint(`{column}` / {size}) AS BIGINT) END"


def fan_out_sizes(df: DataFrame, sizes) -> DataFrame:
    """One copy of each row per cell size, in column ``cell_size_mdeg``."""
    for size in sizes:
        cell_size_degrees(size)  # refuses sizes that make no cell
    sizes = [int(size) for size in sizes]
    return df.withColumn("cell_size_mdeg", F.explode(F.array(*[F.lit(s) for s in sizes])))
