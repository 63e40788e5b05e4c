"""Curating raw exports: standardising, de-duplicating and quarantining rows.

Each ``curate_*`` function is a pure DataFrame transformation returning the
curated rows and the quarantined ones (with a ``reason``). Writing them is the
job layer's business. Rows that are merely unusual (a NULL charge, an absurd
distance, a vehicle missing from the list) are data, not errors, and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetpulse.functions.grid import is_finite
from fleetpulse.operators.prepare import ACTION_COMPLETED, ACTION_TYPE, ACTION_TYPES, RIDE_START, distinct_rides
from fleetpulse.sources.schemas import (
    CUSTOMERS,
    RIDES,
    TECHNICIAN_ACTIONS,
    WORK_ORDERS,
)

VEHICLE_TYPES = ("standup scooter", "sitdown scooter")
WORK_ORDER_ID_PATTERN = "^[0-9a-f]{24}$"

CURATED_RIDES = StructType([*RIDES.fields, StructField("start_date", DateType(), True)])
CURATED_ACTIONS = StructType([*TECHNICIAN_ACTIONS.fields, StructField("completed_date", DateType(), True)])


def _strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- rides


def bad_position(lat: Column, lon: Column) -> Column:
    """True when a start position cannot be placed on the map."""
    usable = is_finite(lat) & is_finite(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.coalesce(~usable, F.lit(True))


def ride_is_bad() -> Column:
    return bad_position(F.col("ride_start_latitude"), F.col("ride_start_longitude"))


def sift_rides(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rides plus ``start_date``, re-sent copies included, and each distinct bad row."""
    good = rides.where(~ride_is_bad()).withColumn("start_date", F.to_date(RIDE_START))
    quarantine = rides.where(ride_is_bad()).distinct().withColumn("reason", F.lit("bad_position"))
    return good.select([*[f.name for f in RIDES.fields], "start_date"]), quarantine


def curate_rides(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rides once each (re-sent copies share ``ride_id``) plus ``start_date``; bad rows apart.

    A copy has the same start date as its original, so one range shuffle on
    ``(start_date, ride_id)`` both removes copies and lays rows out by date for
    a date-partitioned write.
    """
    good, quarantine = sift_rides(rides)
    return good.repartitionByRange("start_date", "ride_id").dropDuplicates(["start_date", "ride_id"]), quarantine


# ---------------------------------------------------------------- technician actions


def standard_action_type(raw: Column) -> Column:
    """Documented spelling of an action type, matched after trimming and ignoring case."""
    key = F.lower(_strip(raw))
    out = F.lit(None).cast("string")
    for name in reversed(ACTION_TYPES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def fold_key() -> Column:
    """Preference among rows of one action id: completed over open, later completion first.

    The remaining fields break ties so the choice never depends on row order
    or on how rows were split into batches.
    """
    return F.struct(
        F.col(ACTION_COMPLETED).isNotNull().alias("done"),
        F.col(ACTION_COMPLETED),
        *[F.col(f.name) for f in TECHNICIAN_ACTIONS.fields if f.name not in ("technician_action_id", ACTION_COMPLETED)],
    )


def fold_actions(actions: DataFrame) -> DataFrame:
    """One row per action id: the preferred row by :func:`fold_key`.

    ``max`` is associative, so the same row wins whatever the order and split
    of the input, and exact repeats need no separate de-duplication. The key
    holds every other field, so the row is read from it and not carried twice.
    """
    best = actions.groupBy("technician_action_id").agg(F.max(fold_key()).alias("best"))
    fields = [f.name for f in TECHNICIAN_ACTIONS.fields if f.name != "technician_action_id"]
    return best.select("technician_action_id", *[f"best.{name}" for name in fields])


def standardise_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Actions with the documented type spelling, and the rows whose type is unknown."""
    typed = actions.withColumn("_std", standard_action_type(F.col(ACTION_TYPE)))
    good = typed.where(F.col("_std").isNotNull()).withColumn(ACTION_TYPE, F.col("_std")).drop("_std")
    quarantine = (
        typed.where(F.col("_std").isNull()).drop("_std").distinct().withColumn("reason", F.lit("unknown_type"))
    )
    return good, quarantine


def with_completed_date(actions: DataFrame) -> DataFrame:
    return actions.withColumn("completed_date", F.to_date(ACTION_COMPLETED))


def curate_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardised, folded actions (one per id) and the quarantined rows."""
    good, quarantine = standardise_actions(actions)
    return with_completed_date(fold_actions(good)), quarantine


# ---------------------------------------------------------------- vehicles, customers, work orders


def standard_vehicle_type(raw: Column) -> Column:
    """Lower-cased, trimmed, single-spaced type; NULL unless one of the two documented types."""
    key = F.lower(F.regexp_replace(_strip(raw), r"\s+", " "))
    return F.when(key.isin(*VEHICLE_TYPES), key)


def curate_vehicles(vehicles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per vehicle id; vehicles whose rows disagree on type are reported."""
    std = vehicles.withColumn("_type", standard_vehicle_type(F.col("vehicle_type")))
    per_vehicle = std.groupBy("vehicle_id").agg(
        F.countDistinct("_type").alias("_types"),
        F.max("_type").alias("_type"),
        F.max("firmware_version").alias("firmware_version"),
    )
    dimension = per_vehicle.select(
        "vehicle_id",
        F.when(F.col("_types") == 1, F.col("_type")).alias("vehicle_type"),
        "firmware_version",
    )
    conflicts = per_vehicle.where(F.col("_types") > 1).select("vehicle_id", F.lit("conflicting_type").alias("reason"))
    return dimension, conflicts


def tidy_app_version(raw: Column) -> Column:
    """Trim white space and one leading ``v``; an empty result is NULL."""
    text = F.regexp_replace(_strip(raw), r"^[vV]", "")
    return F.when(text != "", text)


def curate_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers with tidy app versions; negative day counts are reported but kept."""
    curated = customers.withColumn("app_version", tidy_app_version(F.col("app_version")))
    flagged = customers.where(F.col("num_days_between_signup_and_first_ride") < 0).withColumn(
        "reason", F.lit("negative_days")
    )
    return curated.select([f.name for f in CUSTOMERS.fields]), flagged


def curate_work_orders(work_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Work orders with ``created_date`` and ``is_zero``; malformed ids are reported but kept."""
    curated = work_orders.select(
        *[f.name for f in WORK_ORDERS.fields],
        F.to_date("work_order_created_at_local_time").alias("created_date"),
        (F.col("sum_minutes_spent_on_work_order") == 0).alias("is_zero"),
    )
    flagged = work_orders.where(
        ~F.coalesce(F.col("work_order_id").rlike(WORK_ORDER_ID_PATTERN), F.lit(False))
    ).withColumn("reason", F.lit("bad_id"))
    return curated, flagged


def dictionary_table(dictionary: DataFrame) -> DataFrame:
    """The data dictionary with ``table_name``: file lower-cased, spaces as underscores."""
    return dictionary.withColumn("table_name", F.regexp_replace(F.lower("file"), " ", "_"))


# ---------------------------------------------------------------- data-quality reports


def quarantine_counts(rides: DataFrame, actions: DataFrame, vehicles: DataFrame, customers: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Rows rejected or flagged by each curation rule, over distinct rows; zero counts included.

    Rides are de-duplicated on their id (copies repeat the whole row), over the
    two columns the rule reads; customer and work-order ids are unique, so
    their rows are already distinct.
    """
    parts = [
        (
            "rides",
            "bad_position",
            distinct_rides(rides, ["ride_start_latitude", "ride_start_longitude"]).agg(
                F.count(F.when(ride_is_bad(), 1)).alias("rows")
            ),
        ),
        (
            "technician_actions",
            "unknown_type",
            actions.distinct().agg(F.count(F.when(standard_action_type(F.col(ACTION_TYPE)).isNull(), 1)).alias("rows")),
        ),
        ("vehicles", "conflicting_type", curate_vehicles(vehicles.distinct())[1].agg(F.count(F.lit(1)).alias("rows"))),
        (
            "customers",
            "negative_days",
            customers.agg(F.count(F.when(F.col("num_days_between_signup_and_first_ride") < 0, 1)).alias("rows")),
        ),
        (
            "work_orders",
            "bad_id",
            work_orders.agg(
                F.count(F.when(~F.coalesce(F.col("work_order_id").rlike(WORK_ORDER_ID_PATTERN), F.lit(False)), 1)).alias("rows")
            ),
        ),
    ]
    out = None
    for table, reason, counted in parts:
        row = counted.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def orphan_vehicle_references(rides: DataFrame, actions: DataFrame, work_orders: DataFrame, vehicle_ids: DataFrame) -> DataFrame:
    """Vehicle ids used by a source table but absent from the vehicle list.

    ``vehicle_ids`` holds the distinct ids of the vehicle list. Rides are
    de-duplicated on their id over two columns, actions on the whole row, and
    work orders not at all (their ids are unique). Counts are aggregated per
    vehicle before the anti-join, so the join sees one row per vehicle.
    """
    sources = [
        ("rides", distinct_rides(rides, ["vehicle_id"])),
        ("technician_actions", actions.distinct()),
        ("work_orders", work_orders),
    ]
    out = None
    for name, df in sources:
        used = df.where(F.col("vehicle_id").isNotNull())
        counted = used.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rows"))
        orphans = counted.join(vehicle_ids, "vehicle_id", "left_anti").select(F.lit(name).alias("source"), "vehicle_id", "rows")
        out = orphans if out is None else out.unionByName(orphans)
    return out


def dictionary_conformance(dictionary: DataFrame, present: DataFrame) -> DataFrame:
    """Documented versus present columns per table.

    ``present`` holds ``(table_name, column_name, column_type)`` for the
    columns found in the fleet tables.
    """
    documented = dictionary_table(dictionary).select("table_name", "column_name").distinct().withColumn("_doc", F.lit(True))
    joined = documented.join(present.withColumn("_has", F.lit(True)), ["table_name", "column_name"], "full_outer")
    status = (
        F.when(F.col("_doc") & F.col("_has"), F.lit("ok"))
        .when(F.col("_doc"), F.lit("missing"))
        .otherwise(F.lit("undocumented"))
    )
    return joined.select("table_name", "column_name", status.alias("status"), "column_type")
