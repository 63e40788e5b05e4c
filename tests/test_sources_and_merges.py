"""CSV exports, curated writes and incremental merges round-trip exactly."""

import datetime
import os
import random
import tempfile

import pytest

from fleetpulse.plans import merges, quality
from fleetpulse.plans.catalog import JOBS
from fleetpulse.sources import FleetTables, scan_data_dictionary, scan_rides, scan_technician_actions, storage
from tests.frames import assert_same_rows
from tests.test_vehicle_and_crew_time import table


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_csv_exports_parse_quotes_missing_values_and_any_column_order(spark):
    folder = tempfile.mkdtemp(prefix="fleetpulse-csv-")
    # Made-up export rows; columns deliberately out of the documented order.
    rides = _write(
        folder,
        "rides.csv",
        "vehicle_id,ride_id,ride_charge_in_dollars,ride_distance_in_miles,ride_start_latitude,ride_start_longitude,"
        "ride_stop_latitude,ride_stop_longitude,ride_started_at_local_time,ride_ended_at_local_time,customer_id\n"
        "12345678,aaa,4.5,1.2,40.0,-75.0,40.1,-75.1,2023-09-01 08:00:00.123,2023-09-01 08:10:00.000,c1\n"
        "12345678,bbb,NA,,40.0,-75.0,NA,NA,2023-09-01 09:00:00.000,NA,NA\n",
    )
    got = scan_rides(spark, rides).orderBy("ride_id").collect()
    assert [r["ride_id"] for r in got] == ["aaa", "bbb"]
    assert got[0]["ride_charge_in_dollars"] == 4.5 and got[0]["vehicle_id"] == 12345678
    assert got[0]["ride_started_at_local_time"].microsecond == 123000
    assert got[1]["ride_charge_in_dollars"] is None and got[1]["ride_distance_in_miles"] is None
    assert got[1]["ride_ended_at_local_time"] is None and got[1]["customer_id"] is None

    dictionary = _write(
        folder,
        "dictionary.csv",
        'File,Column Name,Description\n'
        'Rides,ride_charge_in_dollars,"Charged amount, in dollars"\n'
        'Technician Actions,technician_action_type,"One of ""Battery Swap"", ""Rebalance"" or ""Maintenance"""\n',
    )
    rows = scan_data_dictionary(spark, dictionary).orderBy("file").collect()
    assert rows[0]["description"] == "Charged amount, in dollars"
    assert rows[1]["description"] == 'One of "Battery Swap", "Rebalance" or "Maintenance"'

    actions = _write(
        folder,
        "actions.csv",
        "technician_action_id,vehicle_id,technician_action_type,technician_id,technician_action_created_at_local_time,"
        "technician_action_completed_at_local_time,technician_pickup_latitude,technician_pickup_longitude,"
        "technician_dropoff_latitude,technician_dropoff_longitude,pct_vehicle_battery_remaining_at_pickup\n"
        "x1,1,Rebalance,7,2023-09-03 23:30:00.000,2023-09-04 00:10:00.000,40.0,-75.0,NA,NA,55\n",
    )
    row = scan_technician_actions(spark, actions).first()
    assert str(row["completed_date"]) == "2023-09-04" and row["technician_id"] == "7"


def test_ingest_twice_to_the_same_place_gives_the_same_table(spark, sf0001):
    target = storage.fresh_dir(spark, "test_ingest")
    first = quality.ingest_rides(spark, sf0001, target).toPandas()
    again = quality.ingest_rides(spark, sf0001, target)
    assert_same_rows(again, first)
    assert again.count() == FleetTables(spark, sf0001).rides.where(
        "abs(ride_start_latitude) <= 90 AND abs(ride_start_longitude) <= 180"
    ).dropDuplicates(["ride_id"]).count()


def test_appending_by_date_computes_the_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(90, numPartitions=3).selectExpr("id", "date_add(date'2024-03-01', int(id % 5)) AS day")
    storage.append(rows.mapInPandas(counted, rows.schema), f"{tmp_path}/days", ["day"])
    assert_same_rows(storage.read(spark, f"{tmp_path}/days", rows.schema), rows.toPandas())
    assert computed.value == 90


def test_every_job_is_registered_with_its_own_name():
    assert all(job.__name__ == name for name, job in JOBS.items())
    assert len(JOBS) >= 60
