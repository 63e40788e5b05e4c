"""Shifts, idle times, battery cycles and the rebalancing plan against plain versions on random rows."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from fleetpulse.operators import activity, models
from fleetpulse.operators import technicians as tech
from fleetpulse.sources.schemas import RIDES, TECHNICIAN_ACTIONS

START = datetime.datetime(2024, 3, 9)


def at(minutes):
    return None if minutes is None else START + datetime.timedelta(minutes=minutes)


def table(spark, schema, rows):
    """Rows given by column name; the other columns are null. Each tenth row is repeated."""
    names = [f.name for f in schema.fields]
    made = [tuple(row.get(name) for name in names) for row in rows]
    return spark.createDataFrame(made + made[::10], schema).repartition(4)


def random_rides(rng, n, vehicles=4):
    """Made up: rides that overlap, nest, end before they start, never end or take no time."""
    rows = []
    for i in range(n):
        start = rng.randrange(0, 4000, 5)
        rows.append(
            {
                "ride_id": f"{i:04d}",
                "vehicle_id": rng.randrange(vehicles),
                "ride_started_at_local_time": at(start),
                "ride_ended_at_local_time": at(rng.choice([None, start - 20, start, start + 5, start + 30, start + 300])),
                "ride_distance_in_miles": rng.choice([None, 0.0, 1.25, 3.5, 100.0, 101.0]),
                "ride_start_latitude": rng.choice([35.2, 35.21, None]),
                "ride_start_longitude": -97.44,
            }
        )
    return rows


def random_actions(rng, n):
    rows = []
    for i in range(n):
        start = rng.randrange(0, 20_000, 10)
        rows.append(
            {
                "technician_action_id": str(i),
                "technician_id": rng.choice(["1", "2", None]),
                "vehicle_id": rng.choice([None, 0, 1, 2, 3]),
                "technician_action_type": rng.choice(["Battery Swap", "Battery Swap", "Rebalance", "Maintenance", "battery swap", None]),
                "technician_action_created_at_local_time": at(start),
                "technician_action_completed_at_local_time": at(rng.choice([None, start - 30, start, start + 20, start + 20, start + 700])),
                "pct_vehicle_battery_remaining_at_pickup": rng.choice([None, 12.5, 0.3, 80.0]),
            }
        )
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_idle_spells_are_the_gaps_of_the_occupied_minutes(spark, seed):
    rows = random_rides(random.Random(seed), 60)
    got = {
        (r.lat_idx, r.lon_idx): (r.spells, r.vehicles, round(r.idle_hours * 60), round(r.longest_idle_hours * 60))
        for r in activity.cell_idle_time(table(spark, RIDES, rows)).collect()
    }
    spells = defaultdict(list)
    for vehicle in range(4):
        rides = sorted((r for r in rows if r["vehicle_id"] == vehicle), key=lambda r: (r["ride_started_at_local_time"], r["ride_id"]))
        for ride in rides:
            start = ride["ride_started_at_local_time"]
            earlier = [r for r in rides if r["ride_started_at_local_time"] < start]
            ends = [max(r["ride_started_at_local_time"], r["ride_ended_at_local_time"] or at(0)) for r in earlier]
            first = next(r for r in rides if r["ride_started_at_local_time"] == start)
            if ends and max(ends) < start and ride is first:
                lat = ride["ride_start_latitude"]
                cell = (None if lat is None else round(lat / 0.002), round(-97.44 / 0.002))
                spells[cell].append((vehicle, (start - max(ends)).total_seconds() / 60))
    assert got == {
        cell: (len(found), len({v for v, _ in found}), round(sum(m for _, m in found)), round(max(m for _, m in found)))
        for cell, found in spells.items()
    }


@pytest.mark.parametrize("seed", range(2))
def test_battery_cycles_hold_the_rides_between_two_swaps(spark, seed):
    rng = random.Random(seed)
    rides, actions = random_rides(rng, 200), random_actions(rng, 120)
    for a in actions:  # swaps within the days of the rides, some at the instant a ride starts
        if done := a["technician_action_completed_at_local_time"]:
            a["technician_action_completed_at_local_time"] = START + (done - START) % datetime.timedelta(minutes=4000)
    got = {
        (r.vehicle_id, r.cycle_start, r.cycle_end): (r.rides, r.miles, r.battery_left)
        for r in activity.battery_swap_cycles(table(spark, TECHNICIAN_ACTIONS, actions), table(spark, RIDES, rides)).collect()
    }
    wanted = {}
    for vehicle in range(4):
        left = defaultdict(list)
        for a in actions:
            done = a["technician_action_completed_at_local_time"]
            if a["vehicle_id"] == vehicle and a["technician_action_type"] == "Battery Swap" and done:
                left[done].append(a["pct_vehicle_battery_remaining_at_pickup"])
        times = sorted(left)
        for start, end in zip(times, times[1:]):
            miles = [
                r["ride_distance_in_miles"]
                for r in rides
                if r["vehicle_id"] == vehicle
                and start < r["ride_started_at_local_time"] <= end
                and r["ride_distance_in_miles"] is not None
                and r["ride_distance_in_miles"] <= 100
            ]
            lowest = min((p for p in left[end] if p is not None), default=None)
            wanted[vehicle, start, end] = (len(miles), sum(miles), lowest)
    assert len(wanted) > 15
    assert got == wanted


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_shifts_chain_spans_with_short_gaps(spark, seed, zone):
    rows = random_actions(random.Random(seed), 150)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = tech.technician_shifts(table(spark, TECHNICIAN_ACTIONS, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    wanted = {}
    for technician in ("1", "2", None):
        spans = sorted(
            (
                (a["technician_action_created_at_local_time"],
                 max(a["technician_action_created_at_local_time"], a["technician_action_completed_at_local_time"]), i)
                for i, a in enumerate(rows)
                if a["technician_id"] == technician and a["technician_action_completed_at_local_time"]
            )
        )
        shifts = []
        for span in spans:
            if shifts and span[0] - max(s[1] for s in shifts[-1]) <= datetime.timedelta(hours=4):
                shifts[-1].append(span)
            else:
                shifts.append([span])
        for shift in shifts:
            members = [rows[i] for _, _, i in shift]
            kinds = Counter(a["technician_action_type"] for a in members)
            minutes = set()
            for start, end, _ in shift:  # all times are whole tens of minutes
                minutes.update(range(int((start - START).total_seconds() // 600), int((end - START).total_seconds() // 600)))
            start, end = shift[0][0], max(s[1] for s in shift)
            wanted[technician, start] = (
                end, len(shift), kinds["Battery Swap"], kinds["Rebalance"], kinds["Maintenance"],
                len({a["vehicle_id"] for a in members} - {None}), 10.0 * len(minutes),
                pytest.approx(600 * len(minutes) / (end - start).total_seconds()) if end > start else None,
            )
    assert len(wanted) > 5
    assert {(r.technician_id, r.shift_start): tuple(r)[2:] for r in got} == wanted


def plan(spark, positions, demand):
    cells = "lat_idx long, lon_idx long"
    standing = spark.createDataFrame(positions, f"vehicle_id long, seen_at timestamp_ntz, {cells}").repartition(3)
    return models.rebalance_plan(standing, spark.createDataFrame(demand, f"{cells}, rides_forecast double")).collect()


@pytest.mark.parametrize("seed", range(3))
def test_plan_moves_excess_to_lacking_cells(spark, seed):
    rng = random.Random(seed)
    grid = [(lat, lon) for lat in range(100, 104) for lon in range(-50, -46)]
    positions = [(i, at(rng.randrange(50)), *rng.choice(grid[:6])) for i in range(80)]
    demand = [(*cell, rng.choice([0.0, 1 / 3, 0.5, 2.25, 7.0])) for cell in grid[3:]]
    # Made up: cells that take no part.
    odd = [(900, at(1), None, -50), (901, at(1), 0, 0), (902, at(1), 90_000, 5)]
    got = plan(spark, positions + odd, [*demand, (None, None, 50.0), (0, 0, 9.0), (5, 100_000, 3.0)])

    total = sum(round(d * 12) for *_, d in demand)
    owed = {(lat, lon): 80 * round(d * 12) for lat, lon, d in demand}
    target = {cell: x // total for cell, x in owed.items()}
    order = sorted(owed, key=lambda c: (-(owed[c] % total), c[1], c[0]))
    for cell in order[: 80 - sum(target.values())]:
        target[cell] += 1
    standing = defaultdict(list)
    for vehicle, seen, lat, lon in positions:
        standing[lat, lon].append((seen, vehicle))
    leaving = {v: c for c, found in standing.items() for _, v in sorted(found)[: max(0, len(found) - target.get(c, 0))]}
    lacking = Counter({c: n - len(standing.get(c, [])) for c, n in target.items() if n > len(standing.get(c, []))})
    assert {r.vehicle_id: (r.from_lat_idx, r.from_lon_idx) for r in got} == leaving
    assert Counter((r.to_lat_idx, r.to_lon_idx) for r in got) == lacking

    def west_to_east(cells):
        return sorted(cells, key=lambda c: (c[1], c[0]))

    def length(pairs):
        return sum(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5 for a, b in pairs)

    bound = length(zip(west_to_east(leaving.values()), west_to_east(lacking.elements()), strict=True))
    assert length(((r.from_lat_idx, r.from_lon_idx), (r.to_lat_idx, r.to_lon_idx)) for r in got) <= bound + 1e-9


def test_nothing_moves_without_demand(spark):
    assert plan(spark, [(1, at(0), 10, 10)], []) == []
    assert plan(spark, [(1, at(0), 10, 10)], [(10, 11, 0.0)]) == []
    assert plan(spark, [], [(10, 11, 4.0)]) == []
