"""Vehicles in use at once, nearest better cells and tariff periods against plain versions on random rows."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse.operators import activity, cells, ride_stats
from fleetpulse.operators.technicians import nearest_better
from fleetpulse.sources.schemas import RIDES
from tests.test_vehicle_and_crew_time import START, at, random_rides, table

MIDNIGHT = datetime.time()


@pytest.mark.parametrize("seed", range(3))
def test_peak_vehicles_equal_a_count_at_every_instant(spark, seed):
    rng = random.Random(seed)
    rows = random_rides(rng, 150, vehicles=8)
    for row in rows[:20]:  # made up: rides that last over midnight, some for days
        row["ride_ended_at_local_time"] = row["ride_started_at_local_time"] + datetime.timedelta(minutes=rng.choice([1440, 2000, 3000]))
    rows[30]["ride_ended_at_local_time"] = at(1440)  # ends at midnight, so is not in use on the next day
    got = {
        (r.lat_idx, r.date): (r.rides, r.peak_vehicles, r.peak_at)
        for r in activity.peak_vehicles_in_use(table(spark, RIDES, rows)).collect()
    }

    by_cell = defaultdict(list)
    for row in rows:
        lat = row["ride_start_latitude"]
        by_cell[None if lat is None else round(lat / 0.002)].append(
            (row["ride_started_at_local_time"], row["ride_ended_at_local_time"], row["vehicle_id"])
        )
    wanted = {}
    for cell, used in by_cell.items():
        for date in {start.date() for start, _, _ in used}:
            starts = [start for start, _, _ in used if start.date() == date]
            counts = {
                t: len({v for start, end, v in used if start == t or (end is not None and start <= t < end)})
                for t in [datetime.datetime.combine(date, MIDNIGHT), *starts]
            }
            peak = max(counts.values())
            wanted[cell, date] = (len(starts), peak, min(t for t, n in counts.items() if n == peak))
    assert max(peak for _, peak, _ in wanted.values()) > 2
    assert got == wanted


def test_peak_vehicles_of_an_empty_table(spark):
    assert activity.peak_vehicles_in_use(spark.createDataFrame([], RIDES)).count() == 0


@pytest.mark.parametrize("limit", [1, 5, 40, 10_000])
def test_adaptive_cells_hold_every_ride_once_and_none_is_too_full(spark, limit):
    rng = random.Random(limit)
    rows = [
        {
            "ride_id": str(i),
            "ride_started_at_local_time": at(i),
            "ride_distance_in_miles": 1.0,
            "ride_charge_in_dollars": 2.5,
            "ride_start_latitude": rng.choice([rng.gauss(0, 0.004), rng.uniform(-1, 1), None, float("nan")]),
            "ride_start_longitude": rng.gauss(-97, 0.004),
        }
        for i in range(300)
    ]
    found = cells.adaptive_cells(table(spark, RIDES, rows), limit).collect()
    assert sum(c.rides for c in found) == len(rows)
    mapped = [c for c in found if c.side_mdeg]
    assert all(c.rides <= limit or c.side_mdeg == 1 for c in mapped)
    for row in rows:
        lat, lon = row["ride_start_latitude"], row["ride_start_longitude"]
        if lat is not None and lat == lat:
            assert sum(c.south <= lat < c.north and c.west <= lon < c.east for c in mapped) == 1
    for cell in mapped:  # its quarters would not have been needed, but those of the cell around it were
        if cell.side_mdeg < 64:
            side = 2 * cell.side_mdeg
            around = [c for c in mapped if (c.lat_idx * c.side_mdeg // side, c.lon_idx * c.side_mdeg // side) == (cell.lat_idx // 2, cell.lon_idx // 2) and c.side_mdeg < side]
            assert sum(c.rides for c in around) > limit


@pytest.mark.parametrize("spread", [4, 60, 90_000])
def test_nearest_better_cell_equals_a_search_of_all(spark, spread):
    rng = random.Random(spread)
    found = {(rng.randint(-spread, spread), rng.randint(-2 * spread, 2 * spread)) for _ in range(120)}
    places = {cell: rng.choice([None, 0.0, 1.5, 2.0, 7.25, -1.0]) for cell in sorted(found)}
    df = spark.createDataFrame([(*cell, value) for cell, value in places.items()], "lat_idx bigint, lon_idx bigint, value double")
    got = {(r.lat_idx, r.lon_idx): (r.better_lat_idx, r.better_lon_idx, r.better_value, round(r.distance**2)) for r in nearest_better(df).collect()}
    wanted = {}
    for (lat, lon), value in places.items():
        better = [
            ((a - lat) ** 2 + (b - lon) ** 2, -v, b, a) for (a, b), v in places.items() if value is not None and v is not None and v > value
        ]
        if better:
            square, worse, b, a = min(better)
            wanted[lat, lon] = (a, b, -worse, square)
    assert got == wanted


def priced_rides(rng, tariffs, days=60, per_day=8):
    """Made up: rides charged by the tariff in force, given as {vehicle: {first day: (base, per minute, noise)}}."""
    rows = []
    for vehicle, changes in tariffs.items():
        for day in range(days):
            base, per_minute, noise = changes[max(d for d in changes if d <= day)]
            for _ in range(per_day):
                minutes = rng.randint(1, 40)
                start = START + datetime.timedelta(days=day, minutes=rng.randint(0, 1300))
                rows.append(
                    {
                        "ride_id": str(len(rows)) + f"/{vehicle}",
                        "vehicle_id": vehicle,
                        "ride_started_at_local_time": start,
                        "ride_ended_at_local_time": start + datetime.timedelta(minutes=minutes),
                        "ride_charge_in_dollars": base + per_minute * minutes + rng.gauss(0, noise),
                    }
                )
    return rows


def types(spark):
    return spark.createDataFrame([(1, "standup scooter"), (2, "sitdown scooter")], "vehicle_id bigint, vehicle_type string")


def test_tariff_changes_are_dated_to_the_day(spark):
    tariffs = {
        1: {0: (1.0, 0.2, 0), 17: (1.0, 0.35, 0), 40: (2.0, 0.35, 0)},
        2: {0: (1.0, 0.25, 0)},
        3: {0: (5.0, 0.0, 0.02), 31: (6.0, 0.0, 0.02)},  # not in the vehicle list
    }
    rows = priced_rides(random.Random(1), tariffs)
    rows += [{**rows[0], "ride_id": f"free{i}", "ride_charge_in_dollars": c} for i, c in enumerate([0.0, -4.0, None, float("nan"), float("inf")])]
    rows += [{**rows[0], "ride_id": "back", "ride_ended_at_local_time": rows[0]["ride_started_at_local_time"], "ride_charge_in_dollars": 90.0}]
    got = sorted(ride_stats.tariff_changes(table(spark, RIDES, rows), types(spark)).collect(), key=lambda r: (r.vehicle_type or "", r.first_date))
    assert [(r.vehicle_type, (r.first_date - START.date()).days, (r.last_date - START.date()).days, r.rides) for r in got] == [
        (None, 0, 30, 248),
        (None, 31, 59, 232),
        ("sitdown scooter", 0, 59, 480),
        ("standup scooter", 0, 16, 136),
        ("standup scooter", 17, 39, 184),
        ("standup scooter", 40, 59, 160),
    ]
    prices = [(r.base_charge, r.charge_per_minute) for r in got[2:]]
    np.testing.assert_allclose(prices, [(1, 0.25), (1, 0.2), (1, 0.35), (2, 0.35)], rtol=1e-9)


def squares(rides):
    x, y = np.array([r[1] for r in rides], float), np.array([r[2] for r in rides])
    line = np.polyval(np.polyfit(x, y, 1), x) if len(set(x)) > 1 else y.mean()
    return ((y - line) ** 2).sum()


def plain_periods(rides, min_drop):
    """Cut ``(day, minutes, charge)`` rides where refitted lines leave least, again and again."""
    whole, cuts = squares(rides), []
    for day in sorted({r[0] for r in rides})[1:]:
        parts = [r for r in rides if r[0] < day], [r for r in rides if r[0] >= day]
        if min(map(len, parts)) >= 30:
            cuts.append((sum(map(squares, parts)), day, parts))
    if whole > 1e-4 * len(rides) and cuts:
        least, _, parts = min(cuts, key=lambda c: c[:2])
        if whole - least >= min_drop * whole:
            return [span for part in parts for span in plain_periods(part, min_drop)]
    return [(min(r[0] for r in rides), max(r[0] for r in rides), len(rides))]


@pytest.mark.parametrize("seed", range(3))
def test_tariff_periods_equal_refitted_lines(spark, seed):
    rng = random.Random(seed)
    changes = {d: (rng.uniform(0.5, 3), rng.uniform(0.1, 0.5), 0.8) for d in (0, *rng.sample(range(1, 50), 4))}
    rows = priced_rides(rng, {1: changes}, per_day=6)
    rows = [r for r in rows if r["ride_charge_in_dollars"] > 0]
    same_length = seed == 2
    if same_length:
        for r in rows:
            r["ride_ended_at_local_time"] = r["ride_started_at_local_time"] + datetime.timedelta(minutes=10)
    got = ride_stats.tariff_changes(table(spark, RIDES, rows), types(spark), 0.1).collect()
    plain = [
        (
            r["ride_started_at_local_time"].date(),
            (r["ride_ended_at_local_time"] - r["ride_started_at_local_time"]).total_seconds() / 60,
            r["ride_charge_in_dollars"],
        )
        for r in rows
    ]
    assert sorted((r.first_date, r.last_date, r.rides) for r in got) == plain_periods(plain, 0.1)
    assert len(got) > 1
    assert all((r.base_charge is None) == same_length for r in got)
