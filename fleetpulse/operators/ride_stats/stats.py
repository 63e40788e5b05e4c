"""Ride statistics: what rides look like, split by vehicle type.

Points are distinct rides of at most 100 miles (no hour filter), each paired
with every distinct type its vehicle carries in the vehicle list, or with a
NULL type when it has none. The NULL type is a group of its own.

Histogram bins are centred on multiples of the width and closed on the right:
bin ``k`` holds ``k - 0.5 < u <= k + 0.5`` at width 1, and the lowest value of
all groups joins the lowest bin. Every group gets every bin between the
lowest and highest occupied bin, with zero counts filled in. The bin range
and the minimum come from a one-row aggregate of the small per-bin table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.joins import size_checked
from fleetpulse.functions.stats import t_quantile_975
from fleetpulse.operators.prepare import RIDE_START, distinct_rides, within_distance
from fleetpulse.sources.storage import materialize

GROUP = "vehicle_type"
TREND_POINTS = 80


def vehicle_type_pairs(vehicles: DataFrame) -> DataFrame:
    """Distinct ``(vehicle_id, vehicle_type)`` pairs, the lookup side of the type join."""
    return vehicles.select("vehicle_id", "vehicle_type").distinct()


def typed_rides(rides: DataFrame, vehicle_types: DataFrame, columns: list[str], max_miles: float = 100.0) -> DataFrame:
    """Distinct rides within ``max_miles``, each paired with its vehicle's types."""
    kept = distinct_rides(rides, [*columns, "vehicle_id"], where=within_distance(max_miles))
    return kept.join(vehicle_types, "vehicle_id", "left")


def price_points(rides: DataFrame, vehicle_types: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Distance and charge of each ride up to ``max_miles``, with its vehicle type."""
    typed = typed_rides(rides, vehicle_types, ["ride_distance_in_miles", "ride_charge_in_dollars"], max_miles)
    return typed.select(GROUP, "ride_id", "ride_distance_in_miles", "ride_charge_in_dollars")


def agg_price_fit(points: DataFrame) -> DataFrame:
    """Least-squares fit of charge on distance per vehicle type.

    Uses Spark's mergeable regression aggregates, so each task keeps a
    constant-size partial state however many rides share a type.
    """
    y, x = "ride_charge_in_dollars", "ride_distance_in_miles"
    usable = points.where(f"{y} IS NOT NULL AND {x} IS NOT NULL")
    agg = usable.groupBy(GROUP).agg(
        F.expr(f"CAST(regr_count({y}, {x}) AS BIGINT) AS n"),
        F.expr(f"min({x}) AS x_min"),
        F.expr(f"max({x}) AS x_max"),
        F.expr(f"regr_avgx({y}, {x}) AS mean_x"),
        F.expr(f"regr_avgy({y}, {x}) AS mean_y"),
        F.expr(f"regr_sxx({y}, {x}) AS sxx"),
        F.expr(f"regr_sxy({y}, {x}) AS sxy"),
        F.expr(f"regr_syy({y}, {x}) AS syy"),
    )
    slope = "CASE WHEN sxx > 0 THEN sxy / sxx END"
    return agg.selectExpr(
        GROUP,
        "n",
        "x_min",
        "x_max",
        "mean_x",
        "sxx",
        f"{slope} AS slope",
        f"mean_y - {slope} * mean_x AS intercept",
        "CASE WHEN sxx > 0 AND n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0D) / (n - 2)) END AS residual_se",
    )


def price_trend(fit: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Fitted line and 95% band for the mean at ``points`` even distances per type."""
    lines = fit.where(F.col("slope").isNotNull())
    steps = lines.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    steps = steps.withColumn("x", x)
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    se = F.when(
        F.col("n") > 2,
        F.col("residual_se") * F.sqrt(1 / F.col("n") + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")),
    )
    t = t_quantile_975(F.col("n") - 2)
    steps = steps.withColumns({"fit": fitted, "se": se, "t": t})
    return steps.select(
        GROUP,
        F.col("i").cast("int").alias("i"),
        "x",
        "fit",
        "se",
        (F.col("fit") - F.col("t") * F.col("se")).alias("lower"),
        (F.col("fit") + F.col("t") * F.col("se")).alias("upper"),
    )


def histogram(points: DataFrame, u: Column, width: float = 1.0) -> DataFrame:
    """Counts per ``(vehicle_type, bin)`` with every bin in range zero-filled.

    Rides are first counted per type and raw bin ``ceil(u / width - 0.5)``,
    keeping each bin's smallest value. Only that small table is checkpointed and
    scanned for the lowest value and the bin range, and the lowest edge is
    folded into the lowest bin there, so the rides are read once.
    """
    values = points.select(GROUP, u.cast("double").alias("u")).where("u IS NOT NULL")
    w = repr(float(width))
    raw = materialize(
        values.groupBy(GROUP, F.expr(f"CAST(ceil(u / {w}D - 0.5D) AS BIGINT) AS raw_bin")).agg(
            F.expr("count(1) AS n"), F.expr("min(u) AS low_u")
        )
    )
    bounds = raw.agg(F.expr("min(low_u) AS m"), F.expr("max(raw_bin) AS top")).first()
    if bounds["m"] is None:
        return raw.select(GROUP, F.col("raw_bin").alias("bin"), "n").limit(0)
    lowest = math.floor(bounds["m"] / float(width) - 0.5) + 1
    counts = raw.groupBy(GROUP, F.greatest("raw_bin", F.lit(lowest)).alias("bin")).agg(F.expr("sum(n) AS n"))
    spark = points.sparkSession
    bins = spark.range(lowest, max(int(bounds["top"]), lowest) + 1).select(F.col("id").alias("bin"))
    return _zero_filled(counts, bins)


def date_histogram(points: DataFrame, ts: Column) -> DataFrame:
    """Counts per ``(vehicle_type, calendar date)``, every date in range zero-filled."""
    counts = materialize(
        points.select(GROUP, F.to_date(ts).alias("bin")).groupBy(GROUP, "bin").agg(F.expr("count(1) AS n"))
    )
    bounds = counts.agg(F.expr("min(bin) AS lo"), F.expr("max(bin) AS hi")).first()
    if bounds["lo"] is None:
        return counts.limit(0)
    days = (bounds["hi"] - bounds["lo"]).days
    bins = counts.sparkSession.range(0, days + 1).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("bin"))
    return _zero_filled(counts, bins)


def _zero_filled(counts: DataFrame, bins: DataFrame) -> DataFrame:
    """Every (group, bin) pair with its count, 0 where absent.

    Bins come from ``spark.range``, generated in parallel however wide the
    value range is. The groups are the distinct vehicle types; they are
    counted and broadcast to every bin task when few (as they are), and
    joined without a broadcast otherwise.
    """
    groups = size_checked(counts.select(GROUP).distinct(), max_rows=100_000)
    grid = bins.join(groups, how="inner")
    found = counts.select(F.col(GROUP).alias("_group"), F.col("bin").alias("_bin"), "n")
    joined = grid.join(found, F.col(GROUP).eqNullSafe(F.col("_group")) & (F.col("bin") == F.col("_bin")), "left")
    return joined.select(GROUP, "bin", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def stack_histogram(hist: DataFrame) -> DataFrame:
    """Bar extents of a stacked histogram.

    Within a bin the NULL type sits at the bottom, then types in descending
    code-point order; ``y_max`` is the running total and ``y_min = y_max - n``.
    Each window partition is one bin, holding one row per type.
    """
    order = Window.partitionBy("bin").orderBy(F.desc_nulls_first(GROUP)).rowsBetween(Window.unboundedPreceding, 0)
    stacked = hist.withColumn("y_max", F.sum("n").over(order))
    return stacked.select(GROUP, "bin", "n", (F.col("y_max") - F.col("n")).alias("y_min"), "y_max")


HISTOGRAM_VARIABLES = {
    "hour": lambda: F.hour(RIDE_START),
    "day_of_week": lambda: F.dayofweek(RIDE_START),
    "distance": lambda: F.col("ride_distance_in_miles"),
    "charge": lambda: F.col("ride_charge_in_dollars"),
    "log10_distance": lambda: F.when(F.col("ride_distance_in_miles") > 0, F.log10("ride_distance_in_miles")),
    "log10_charge": lambda: F.when(F.col("ride_charge_in_dollars") > 0, F.log10("ride_charge_in_dollars")),
}


def ride_histogram(
    rides: DataFrame, vehicle_types: DataFrame, variable: str, bin_width: float = 1.0, max_miles: float = 100.0
) -> DataFrame:
    """Histogram of one ride variable by vehicle type; ``variable`` may also be ``date``, whose bins are days."""
    columns = [RIDE_START, "ride_distance_in_miles", "ride_charge_in_dollars"]
    typed = typed_rides(rides, vehicle_types, columns, max_miles)
    if variable == "date":
        return date_histogram(typed, F.col(RIDE_START))
    if variable not in HISTOGRAM_VARIABLES:
        raise ValueError(f"unknown ride variable {variable!r}")
    return histogram(typed, HISTOGRAM_VARIABLES[variable](), bin_width)


# The five ride variables of the ride chart, as SQL over a ride.
CHART_VARIABLES = {
    "hour": f"hour({RIDE_START})",
    "day of week": f"dayofweek({RIDE_START})",
    "day of year": f"datediff(to_date({RIDE_START}), DATE'1970-01-01')",
    "ride distance": "ride_distance_in_miles",
    "ride charge": "ride_charge_in_dollars",
}


def ride_histograms(
    rides: DataFrame, vehicle_types: DataFrame, bin_width: float = 1.0, max_miles: float = 100.0
) -> DataFrame:
    """Stacked histograms of all five ride variables, from one pass over the rides.

    Dates count as days since 1970. Every type that has a value of a variable
    gets all of that variable's bins, the empty ones with 0.
    """
    width = float(bin_width)
    columns = [RIDE_START, "ride_distance_in_miles", "ride_charge_in_dollars"]
    pairs = ", ".join(f"'{name}', CAST({x} AS DOUBLE)" for name, x in CHART_VARIABLES.items())
    values = (
        typed_rides(rides, vehicle_types, columns, max_miles)
        .selectExpr(GROUP, f"stack({len(CHART_VARIABLES)}, {pairs}) AS (ride_variable, x)")
        .where("abs(x) < double('Infinity')")
        .selectExpr("ride_variable", GROUP, f"x / {width!r}D AS u")
    )
    raw = materialize(
        values.groupBy("ride_variable", GROUP, F.expr("CAST(ceil(u - 0.5D) AS BIGINT) AS bin")).agg(
            F.expr("count(1) AS n"), F.expr("min(u) AS low_u")
        )
    )
    found = raw.groupBy("ride_variable").agg(F.min("low_u"), F.max("bin")).collect()  # one row a variable
    edges = [(name, math.floor(low - 0.5) + 1, top) for name, low, top in found]
    spark = rides.sparkSession
    bounds = F.broadcast(spark.createDataFrame(edges, "ride_variable string, low bigint, top bigint"))
    counts = raw.join(bounds, "ride_variable").groupBy("ride_variable", GROUP, F.greatest("bin", "low").alias("bin"))
    counts = counts.agg(F.sum("n").alias("n"))
    groups = size_checked(raw.select("ride_variable", GROUP).distinct().join(bounds, "ride_variable"), max_rows=100_000)
    first, last = min((e[1] for e in edges), default=0), max((max(e[1:]) for e in edges), default=-1)
    bins = spark.range(first, last + 1).select(F.col("id").alias("bin"))
    grid = bins.join(groups, F.expr("bin BETWEEN low AND greatest(low, top)"))
    known = counts.toDF("_variable", "_group", "_bin", "n")
    same = F.expr(f"ride_variable = _variable AND {GROUP} <=> _group AND bin = _bin")
    filled = grid.join(known, same, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy("ride_variable", "bin").orderBy(F.desc_nulls_first(GROUP))
    stacked = filled.withColumn("y_max", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return stacked.selectExpr(
        "ride_variable", GROUP, "bin", f"bin * {width!r}D AS centre", "n", "y_max - n AS y_min", "y_max"
    )


def approx_ride_quantiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile distance and charge per vehicle type.

    ``percentile_approx`` keeps a bounded sketch per group and task; with the
    default accuracy the rank error is at most 1/10,000 of the group.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = points.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ride_distance_in_miles", probs, accuracy).alias("d"),
        F.percentile_approx("ride_charge_in_dollars", probs, accuracy).alias("c"),
    )
    return agg.select(
        GROUP,
        "n",
        *[F.col("d")[i].alias(f"distance_p{p}") for i, p in enumerate(("50", "90", "99"))],
        *[F.col("c")[i].alias(f"charge_p{p}") for i, p in enumerate(("50", "90", "99"))],
    )
