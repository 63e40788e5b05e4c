"""Price changes dated from the charges themselves.

Spark reduces the rides to one row of regression sums per vehicle type and
date. Only these rows, as many as the calendar has days, are then searched for
the dates at which the price line breaks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import finite_sql
from fleetpulse.functions.times import wall_micros_sql
from fleetpulse.operators.prepare import RIDE_START, distinct_rides

# Each part of a cut has at least this many rides.
MIN_RIDES = 30
# Mean squared residual, in squared dollars, up to which a price line counts as exact.
EXACT = 1e-4

PERIODS = "vehicle_type string, first_date date, last_date date, rides bigint, base_charge double, charge_per_minute double"


def daily_price_sums(rides: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Regression sums of charge on minutes per vehicle type and start date.

    ``vehicle_types`` has one row for each vehicle. Rides without a positive
    finite charge, or that do not end after their start, are left out.
    """
    ended, charge = "ride_ended_at_local_time", "ride_charge_in_dollars"
    paid = F.expr(f"{charge} > 0 AND {finite_sql(charge)} AND {ended} > {RIDE_START}")
    minutes = f"({wall_micros_sql(ended)} - {wall_micros_sql(RIDE_START)}) / 6e7D"
    return (
        distinct_rides(rides, ["vehicle_id", RIDE_START, ended, charge], paid)
        .selectExpr("vehicle_id", f"to_date({RIDE_START}) AS date", f"{minutes} AS x", f"{charge} AS y")
        .join(vehicle_types, "vehicle_id", "left")
        .groupBy("vehicle_type", "date")
        .agg(
            F.count("*").alias("n"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
            *[F.expr(f"regr_{part}(y, x)").alias(part) for part in ("avgx", "avgy", "sxx", "sxy", "syy")],
        )
    )


class _Spans:
    """Least-squares lines over spans of one vehicle type's days, from running sums."""

    def __init__(self, days: pd.DataFrame):
        n = days["n"].to_numpy(float)
        self.low, self.high = days["x_min"].to_numpy(), days["x_max"].to_numpy()
        # Sums around the overall means keep their digits.
        self.mid_x = (n * days["avgx"]).sum() / n.sum()
        self.mid_y = (n * days["avgy"]).sum() / n.sum()
        x, y = days["avgx"].to_numpy() - self.mid_x, days["avgy"].to_numpy() - self.mid_y
        sums = [n, n * x, n * y, days["sxx"] + n * x * x, days["sxy"] + n * x * y, days["syy"] + n * y * y]
        self.sums = np.concatenate([np.zeros((6, 1)), np.cumsum(np.array(sums), axis=1)], axis=1)

    def moments(self, first, end):
        """Rides, means and centred sums of the days from ``first`` up to, not including, ``end``."""
        n, x, y, xx, xy, yy = self.sums[:, end] - self.sums[:, first]
        return n, x / n, y / n, xx - x * x / n, xy - x * y / n, yy - y * y / n

    def residuals(self, first, end, varies):
        """Summed squared residuals; ``varies`` tells whether the minutes of a span differ."""
        _, _, _, xx, xy, yy = self.moments(first, end)
        explained = np.divide(xy * xy, xx, out=np.zeros_like(yy), where=varies & (xx > 0))
        return np.maximum(yy - explained, 0)

    def varies(self, first, end):
        return np.array([self.high[first:end].max() > self.low[first:end].min()])

    def cut(self, first: int, end: int, min_drop: float) -> int | None:
        """The day before which the span is cut, or None if it stays whole."""
        whole = self.residuals(np.array([first]), np.array([end]), self.varies(first, end))[0]
        rides = self.sums[0, end] - self.sums[0, first]
        at = np.arange(first + 1, end)
        if whole <= EXACT * rides or not len(at):
            return None
        low, high = self.low[first:end], self.high[first:end]
        left = np.maximum.accumulate(high) > np.minimum.accumulate(low)
        right = (np.maximum.accumulate(high[::-1]) > np.minimum.accumulate(low[::-1]))[::-1]
        parts = self.residuals(np.full_like(at, first), at, left[:-1]) + self.residuals(at, np.full_like(at, end), right[1:])
        before = self.sums[0, at] - self.sums[0, first]
        parts[(before < MIN_RIDES) | (rides - before < MIN_RIDES)] = np.inf
        least = parts.min()
        if not whole - least >= min_drop * whole:
            return None
        # Sums that differ by rounding alone are ties, which go to the earliest day.
        return int(at[np.argmax(parts <= least + 1e-12 * whole)])

    def line(self, first: int, end: int) -> tuple[float | None, float | None]:
        """Charge at zero minutes and charge per minute."""
        if not self.varies(first, end)[0]:
            return None, None
        _, x, y, xx, xy, _ = self.moments(first, end)
        return self.mid_y + y - xy / xx * (self.mid_x + x), xy / xx


def price_periods(days: pd.DataFrame, min_drop: float) -> pd.DataFrame:
    """Tariff periods of one vehicle type, from its daily sums."""
    days = days.sort_values("date", ignore_index=True)
    spans, open_spans, periods = _Spans(days), [(0, len(days))], []
    while open_spans:
        first, end = open_spans.pop()
        cut = spans.cut(first, end, min_drop)
        if cut is not None:
            open_spans += [(first, cut), (cut, end)]
            continue
        rides = int(days["n"][first:end].sum())
        periods.append((days["vehicle_type"][0], days["date"][first], days["date"][end - 1], rides, *spans.line(first, end)))
    return pd.DataFrame(periods, columns=[part.split()[0] for part in PERIODS.split(", ")])


def tariff_changes(rides: DataFrame, vehicle_types: DataFrame, min_drop: float = 0.2) -> DataFrame:
    """Periods of unchanged tariff per vehicle type, with base charge and charge per minute.

    A span of dates is cut where two lines fit best, if that removes at least
    ``min_drop`` of its summed squared residuals; the parts are cut likewise.
    The price columns are null where all rides of a period took equally long.
    """
    days = daily_price_sums(rides, vehicle_types)
    return days.groupBy("vehicle_type").applyInPandas(lambda pdf: price_periods(pdf, min_drop), PERIODS)
