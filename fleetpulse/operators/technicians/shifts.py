"""Work shifts rebuilt from the time spans of technician actions.

A shift is a chain of spans with short gaps between them. A crew account may
hold a large part of all actions, so its spans are never lined up in one task:
the spans that start in one hour merge into a few stretches of covered time
first, and only these stretches are walked through in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import HOUR_MICROS, wall_micros_sql
from fleetpulse.operators.prepare import ACTION_COMPLETED, ACTION_TYPE, ACTION_TYPES, completed, distinct_actions

CREATED = "technician_action_created_at_local_time"


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of time covered by at least one span, as ``(keys, span_start, span_end)``.

    A span that starts after every earlier one of its keys has ended begins a
    new stretch.
    """
    in_order = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("span_start") > F.max("span_end").over(earlier), F.lit(True))
    return (
        spans.withColumn("begins", begins.cast("long"))
        .withColumn("stretch", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "stretch")
        .agg(F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end"))
        .drop("stretch")
    )


def covered_time(spans: DataFrame) -> DataFrame:
    """Stretches covered by each technician's spans, at most a few for each hour of work.

    Spans merge within the hour in which they start first, so that many short
    actions become few stretches before a technician's stretches meet.
    """
    hourly = spans.select("technician_id", "hour", "span_start", "span_end").distinct()
    return merged_spans(merged_spans(hourly, ["technician_id", "hour"]), ["technician_id"])


def technician_shifts(actions: DataFrame, gap_hours: float = 4.0) -> DataFrame:
    """Each technician's shifts with their actions, vehicles and busy time.

    Completed actions span their creation to their completion, or the creation
    instant if they were completed earlier. Spans with at most ``gap_hours``
    between them belong to one shift, directly or through others.
    """
    start = wall_micros_sql(CREATED)
    spans = distinct_actions(actions, completed()).selectExpr(
        "technician_id",
        "vehicle_id",
        ACTION_TYPE,
        f"{CREATED} AS created",
        f"{start} AS span_start",
        f"greatest({start}, {wall_micros_sql(ACTION_COMPLETED)}) AS span_end",
        f"{start} div {HOUR_MICROS} AS hour",
    )
    in_order = Window.partitionBy("technician_id").orderBy("span_start")
    gap = F.col("span_start") - F.lag("span_end").over(in_order)
    stretches = covered_time(spans).withColumn(
        "opened", F.when(F.coalesce(gap > int(gap_hours * HOUR_MICROS), F.lit(True)), F.col("span_start"))
    )
    shifts = (
        stretches.withColumn("shift", F.last("opened", ignorenulls=True).over(in_order))
        .groupBy("technician_id", "shift")
        .agg(F.max("span_end").alias("shift_end"), F.expr("sum(span_end - span_start) AS busy"))
    )
    return _with_output(spans, shifts)


def _with_output(spans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add to every shift what its actions amount to.

    Actions are summed by start and vehicle, and a shift is found by the hours
    it touches, so a busy account is dealt out hour by hour.
    """
    counted = {name.lower().replace(" ", "_") + "s": name for name in ACTION_TYPES}
    sums = spans.groupBy("technician_id", "hour", "span_start", "created", "vehicle_id").agg(
        F.count("*").alias("actions"),
        *(F.count_if(F.col(ACTION_TYPE) == name).alias(column) for column, name in counted.items()),
    )
    hours = F.expr(f"explode(sequence(shift div {HOUR_MICROS}, shift_end div {HOUR_MICROS})) AS hour")
    touched = shifts.select("technician_id", "shift", "shift_end", "busy", hours)
    s, t = sums.alias("s"), touched.alias("t")
    within = F.expr("s.technician_id <=> t.technician_id AND s.hour = t.hour AND s.span_start BETWEEN t.shift AND t.shift_end")
    columns = ["actions", *counted]
    of_vehicle = (
        s.join(t, within)
        .groupBy("t.technician_id", "t.shift", "t.shift_end", "t.busy", "s.vehicle_id")
        .agg(*(F.sum(column).alias(column) for column in columns), F.min("created").alias("created"))
    )
    found = of_vehicle.groupBy("technician_id", "shift", "shift_end", "busy").agg(
        *(F.sum(column).alias(column) for column in columns),
        F.count("vehicle_id").alias("vehicles"),
        F.min("created").alias("shift_start"),
    )
    return found.selectExpr(
        "technician_id",
        "shift_start",
        "shift_start + make_dt_interval(0, 0, 0, (shift_end - shift) / 1000000BD) AS shift_end",
        *columns,
        "vehicles",
        "busy / 6e7D AS busy_minutes",
        "busy / nullif(shift_end - shift, 0) AS busy_share",
    )
