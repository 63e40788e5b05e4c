"""Declared schemas of the six fleet tables.

Every reader binds columns by name and casts them to these types, so the
column order of an export never matters and a drifting upstream type fails
loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RIDES = _schema(
    ("ride_id", StringType()),
    ("ride_charge_in_dollars", DoubleType()),
    ("ride_distance_in_miles", DoubleType()),
    ("ride_start_latitude", DoubleType()),
    ("ride_start_longitude", DoubleType()),
    ("ride_stop_latitude", DoubleType()),
    ("ride_stop_longitude", DoubleType()),
    ("ride_started_at_local_time", TimestampNTZType()),
    ("ride_ended_at_local_time", TimestampNTZType()),
    ("vehicle_id", LongType()),
    ("customer_id", StringType()),
)

TECHNICIAN_ACTIONS = _schema(
    ("technician_action_id", StringType()),
    ("vehicle_id", LongType()),
    ("technician_action_type", StringType()),
    ("technician_id", StringType()),
    ("technician_action_created_at_local_time", TimestampNTZType()),
    ("technician_action_completed_at_local_time", TimestampNTZType()),
    ("technician_pickup_latitude", DoubleType()),
    ("technician_pickup_longitude", DoubleType()),
    ("technician_dropoff_latitude", DoubleType()),
    ("technician_dropoff_longitude", DoubleType()),
    ("pct_vehicle_battery_remaining_at_pickup", DoubleType()),
)

VEHICLES = _schema(
    ("vehicle_id", LongType()),
    ("vehicle_type", StringType()),
    ("firmware_version", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("app_version", StringType()),
    ("phone_model", StringType()),
    ("customer_signed_up_at_local_time", TimestampNTZType()),
    ("num_days_between_signup_and_first_ride", IntegerType()),
    ("has_completed_in_app_safety_quiz", BooleanType()),
)

WORK_ORDERS = _schema(
    ("work_order_id", StringType()),
    ("vehicle_id", LongType()),
    ("work_order_created_at_local_time", TimestampNTZType()),
    ("sum_minutes_spent_on_work_order", IntegerType()),
)

DATA_DICTIONARY = _schema(
    ("file", StringType()),
    ("column_name", StringType()),
    ("description", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "rides": RIDES,
    "technician_actions": TECHNICIAN_ACTIONS,
    "vehicles": VEHICLES,
    "customers": CUSTOMERS,
    "work_orders": WORK_ORDERS,
    "data_dictionary": DATA_DICTIONARY,
}

# Header names used in the raw CSV exports of the data dictionary.
DATA_DICTIONARY_HEADERS = {"File": "file", "Column Name": "column_name", "Description": "description"}
