"""Row selection shared by every query: de-duplication and the ride filters.

Rides arrive with re-sent copies that repeat the whole row under the same
``ride_id``. De-duplicating on that key alone shuffles by a uniformly spread
hash, so the busiest start cell or the walk-up guest account never lands on a
single task. Filters run *before* the de-duplication (a copy passes or fails a
filter exactly like its original) so the shuffle carries only kept rows and
only the columns the query needs.

Technician actions have no such key: an action id can carry an open snapshot
and its completed row, so actions are de-duplicated on the whole row, after
the filters, over the columns of the source row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import hour_range_sql

RIDE_START = "ride_started_at_local_time"
ACTION_COMPLETED = "technician_action_completed_at_local_time"
ACTION_TYPE = "technician_action_type"
ACTION_TYPES = ("Battery Swap", "Rebalance", "Maintenance")


def distinct_rides(rides: DataFrame, columns: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Each ride once, optionally filtered first and narrowed to ``columns``.

    Copies agree in every column. If texts ride along, all columns are compared,
    since Spark would sort all rides to keep the first text of each id.
    """
    if where is not None:
        rides = rides.where(where)
    if columns is not None:
        cols = list(dict.fromkeys(["ride_id", *columns]))
        rides = rides.select(*cols)
    texts = [name for name, kind in rides.dtypes if kind == "string"]
    return rides.distinct() if texts != ["ride_id"] else rides.dropDuplicates(["ride_id"])


def within_distance(max_miles: float = 100.0) -> Column:
    """Distance at most ``max_miles``; a NULL or NaN distance is dropped."""
    return F.expr(f"ride_distance_in_miles <= {float(max_miles)!r}D")


def ride_filter(max_miles: float = 100.0, hours: tuple[int, int] | None = (0, 24)) -> Column:
    """Distance filter, plus the start-hour range when ``hours`` is given."""
    parts = [f"ride_distance_in_miles <= {float(max_miles)!r}D"]
    if hours is not None and hour_range_sql(RIDE_START, hours):
        parts.append(hour_range_sql(RIDE_START, hours))
    return F.expr(" AND ".join(parts))


def distinct_actions(actions: DataFrame, where: Column | None = None) -> DataFrame:
    """Each distinct action row once, after an optional filter."""
    if where is not None:
        actions = actions.where(where)
    return actions.distinct()


def completed(where: Column | None = None) -> Column:
    cond = F.expr(f"{ACTION_COMPLETED} IS NOT NULL")
    return cond if where is None else cond & where


def completed_of_type(action_type: str) -> Column:
    """Completed actions whose type is exactly ``action_type`` (case and spaces matter)."""
    quoted = action_type.replace("'", "\\'")
    return F.expr(f"{ACTION_COMPLETED} IS NOT NULL AND {ACTION_TYPE} = '{quoted}'")
