"""How far the demand forecast was off on each of the last days, beside a naive forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators import cells
from fleetpulse.operators.models.learn import daily_cell_series
from fleetpulse.sources.storage import materialize


def cell_day_forecast_backtest(
    rides: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, weeks: int = 4, days: int = 28
) -> DataFrame:
    """Errors summed over all cells for each of the last ``days`` dates.

    A cell's forecast is the mean of the same weekday in up to ``weeks`` weeks
    before, or its mean day while it is younger than a week. The naive forecast
    repeats the day before. A date without rides keeps its row.
    """
    series = daily_cell_series(rides, cell_size_mdeg)
    cell = Window.partitionBy(*cells.CELL_KEYS)
    weekday = Window.partitionBy(*cells.CELL_KEYS, F.dayofweek("date")).orderBy("date").rowsBetween(-int(weeks), -1)
    # Only cells younger than a week read this mean, so six days reach back far enough.
    young = cell.orderBy("date").rowsBetween(-6, -1)
    known = series.withColumns(
        {f"{what}_forecast": F.coalesce(F.avg(what).over(weekday), F.avg(what).over(young), F.lit(0.0)) for what in ("rides", "revenue")}
        | {"naive": F.coalesce(F.lag("rides").over(cell.orderBy("date")), F.lit(0.0))}
    )
    # One row for each date of the calendar.
    by_day = materialize(
        known.groupBy("date").agg(
            F.expr("CAST(sum(rides) AS BIGINT) AS actual_rides"),
            F.sum("rides_forecast").alias("forecast_rides"),
            F.expr("sum(abs(rides_forecast - rides)) AS abs_error"),
            F.expr("sum(abs(naive - rides)) AS naive_abs_error"),
            F.sum("revenue").alias("actual_revenue"),
            F.sum("revenue_forecast").alias("forecast_revenue"),
            F.expr("sum(abs(revenue_forecast - revenue)) AS revenue_abs_error"),
        )
    )
    dates = by_day.agg(F.max("date").alias("last")).where("last IS NOT NULL")
    dates = dates.selectExpr(f"explode(sequence(date_sub(last, {int(days) - 1}), last)) AS date")
    return dates.join(by_day, "date", "left").selectExpr(
        "date",
        "coalesce(actual_rides, 0L) AS actual_rides",
        "coalesce(forecast_rides, 0D) AS forecast_rides",
        "coalesce(abs_error, 0D) AS abs_error",
        "abs_error / nullif(actual_rides, 0L) AS wape",
        *(f"coalesce({c}, 0D) AS {c}" for c in ("naive_abs_error", "actual_revenue", "forecast_revenue", "revenue_abs_error")),
    )
