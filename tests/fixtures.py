"""A small hand-made fleet: eight rides, twenty-four actions and two vehicles.

All rows are made up for the tests. Cells at 2 millidegrees:
A (40.000, -75.000), B (40.002, -75.000), C (40.000, -74.998),
D (40.004, -75.000) and Z (40.010, -75.010). Every action row has its own id,
so repeated moves are distinct rows.
"""

from __future__ import annotations

import datetime as dt

from fleetpulse.sources.schemas import RIDES, TECHNICIAN_ACTIONS, VEHICLES

CELLS = {
    "A": (40.000, -75.000),
    "B": (40.002, -75.000),
    "C": (40.000, -74.998),
    "D": (40.004, -75.000),
    "Z": (40.010, -75.010),
}


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rides_rows() -> list[tuple]:
    a, b, c, d = CELLS["A"], CELLS["B"], CELLS["C"], CELLS["D"]
    spec = [
        ("r1", 1, "2023-09-03 08:10:00", a, 1.0, 4.0),
        ("r2", 1, "2023-09-03 10:59:59.999", (40.0004, -75.0004), 3.0, 8.0),
        ("r3", 1, "2023-09-06 23:30:00", a, 5.0, 12.0),
        ("r4", 2, "2023-09-03 11:00:00", b, 0.5, 3.0),
        ("r5", 2, "2023-09-04 09:00:00", b, 1.5, 5.0),
        ("r6", 2, "2023-09-04 09:30:00", c, 2.5, 4.0),
        ("r7", 1, "2023-09-04 12:00:00", a, 100.01, 500.0),
        ("r8", 9, "2023-09-05 00:00:00", d, 100.0, 0.0),
    ]
    rows = []
    for ride_id, vehicle, start, (lat, lon), miles, charge in spec:
        started = _ts(start)
        rows.append((ride_id, charge, miles, lat, lon, lat, lon, started, started + dt.timedelta(minutes=10), vehicle, "c1"))
    return rows


def actions_rows() -> list[tuple]:
    spec = [
        (10, "2", "Rebalance", "2023-09-03", "B", "A"),
        (5, "2", "Rebalance", "2023-09-04", "B", "A"),
        (1, "10", "Rebalance", "2023-09-03", "A", "B"),
        (1, "10", "Rebalance", "2023-09-03", "B", "C"),
        (1, "10", "Rebalance", "2023-09-03", "A", "Z"),
        (1, "30", "Rebalance", "2023-09-04", "Z", None),
        (2, "7", "Battery Swap", "2023-09-03", "A", None),
        (1, "7", "Battery Swap", "2023-09-05", "A", None),
        (1, "7", "Battery Swap", "2023-09-05", "Z", None),
        (1, "7", "Maintenance", "2023-09-06", "A", None),
    ]
    rows, n = [], 0
    for copies, tech, kind, day, pickup, dropoff in spec:
        for _ in range(copies):
            n += 1
            done = _ts(f"{day} 12:00:00")
            p = CELLS[pickup]
            q = CELLS[dropoff] if dropoff else (None, None)
            rows.append((f"a{n:03d}", 1, kind, tech, done - dt.timedelta(minutes=30), done, p[0], p[1], q[0], q[1], 50.0))
    return rows


def vehicles_rows() -> list[tuple]:
    return [(1, "standup scooter", "f1"), (2, "sitdown scooter", "f2")]


def fleet(spark):
    """``(rides, actions, vehicles)`` DataFrames of the hand-made fleet."""
    return (
        spark.createDataFrame(rides_rows(), RIDES),
        spark.createDataFrame(actions_rows(), TECHNICIAN_ACTIONS),
        spark.createDataFrame(vehicles_rows(), VEHICLES),
    )


def cell_key(name: str) -> tuple[int, int]:
    """``(lat_idx, lon_idx)`` of a named cell at 2 millidegrees."""
    lat, lon = CELLS[name]
    return round(lat / 0.002), round(lon / 0.002)
