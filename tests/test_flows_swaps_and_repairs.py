"""Publishable flows, battery swap rounds, displaced vehicles and repair risks against plain versions on made-up rows."""

import datetime
import math
import random
from collections import defaultdict

import pytest

from fleetpulse.operators import activity, models, network
from fleetpulse.operators.activity.swap_rounds import crew_rounds
from fleetpulse.plans.network import public_flow_export
from fleetpulse.sources.schemas import RIDES, TECHNICIAN_ACTIONS, VEHICLES, WORK_ORDERS
from fleetpulse.sources.storage import latest_run
from tests.test_vehicle_and_crew_time import START, at, random_actions, random_rides, table

FLOW = ["start_lat_idx", "start_lon_idx", "stop_lat_idx", "stop_lon_idx", "hour"]


def scattered_rides(rng, n):
    """Made up: rides of few riders between nearby places, some without a rider or a position."""
    rows = random_rides(rng, n, vehicles=12)
    for row in rows:
        row["customer_id"] = rng.choice([None, "a", "A", "b", "c", "d", "e"])
        for end in ("start", "stop"):
            row[f"ride_{end}_latitude"] = rng.choice([None, float("nan")] + [35 + rng.randrange(60) / 1000] * 12)
            row[f"ride_{end}_longitude"] = -97 + rng.randrange(8) / 1000
        row["ride_started_at_local_time"] = START + datetime.timedelta(minutes=rng.randrange(150))
    return rows


@pytest.mark.parametrize("k", [1, 3])
def test_flows_are_released_at_the_smallest_size_with_enough_riders(spark, k):
    rows = scattered_rides(random.Random(k), 400)
    flows, held_back = network.release_flows(table(spark, RIDES, rows), k)
    got = {(r.cell_size_mdeg, *(r[c] for c in FLOW)): (r.rides, round(r.mean_miles, 6)) for r in flows.collect()}
    ends = [f"ride_{end}_{axis}" for end in ("start", "stop") for axis in ("latitude", "longitude")]
    rest = [r for r in rows if r["ride_distance_in_miles"] is not None and r["ride_distance_in_miles"] <= 100]
    wanted = {}
    for size in (2, 4, 8, 16, 32, 64):
        groups = defaultdict(list)
        for r in rest:
            if all(r[c] is not None and math.isfinite(r[c]) for c in ends):
                groups[(size, *(round(r[c] / (size / 1000)) for c in ends), r["ride_started_at_local_time"].hour)].append(r)
        large = {key: g for key, g in groups.items() if len({r["customer_id"] for r in g} - {None}) >= k}
        wanted |= {key: (len(g), round(sum(r["ride_distance_in_miles"] for r in g) / len(g), 6)) for key, g in large.items()}
        released = {r["ride_id"] for g in large.values() for r in g}
        rest = [r for r in rest if r["ride_id"] not in released]
    assert got == wanted
    assert held_back == len(rest)
    assert len({key[0] for key in got}) > 1 or k == 1


def test_published_flows_hold_no_small_group_and_no_remainder(spark, sf0001, tmp_path):
    returned = public_flow_export(spark, sf0001, k=5, output_dir=str(tmp_path))
    published = spark.read.parquet(latest_run(spark, str(tmp_path), "flows"))
    assert published.where("rides < 5 OR cell_size_mdeg IS NULL").isEmpty()
    assert returned.where("cell_size_mdeg IS NULL").count() == 1
    kept = spark.read.parquet(f"{sf0001}/rides.parquet").where("ride_distance_in_miles <= 100").select("ride_id").distinct().count()
    assert returned.agg({"rides": "sum"}).first()[0] == kept


@pytest.mark.parametrize("crews", [1, 3, 50])
def test_crew_rounds_share_the_stops_in_order(spark, crews):
    rounds = crew_rounds(spark.range(17).repartition(5), crews, ["id"]).orderBy("id").collect()
    sizes = [17 // crews + (i < 17 % crews) for i in range(crews)]
    assert [(r.crew, r.stop) for r in rounds] == [(i + 1, n + 1) for i, size in enumerate(sizes) for n in range(size)]


@pytest.mark.parametrize("seed", range(2))
def test_vehicles_past_the_mean_cycle_are_due_for_a_swap(spark, seed):
    rng = random.Random(seed)
    rides, actions = random_rides(rng, 300, vehicles=30), random_actions(rng, 60)
    for r in rides:
        r["ride_start_latitude"], r["ride_start_longitude"] = 35 + rng.randrange(50) / 1000, -97 + rng.randrange(50) / 1000
    for a in actions:
        a["vehicle_id"] = rng.randrange(20)
        if done := a["technician_action_completed_at_local_time"]:
            a["technician_action_completed_at_local_time"] = START + (done - START) % datetime.timedelta(minutes=4000)
    ride_rows, action_rows = table(spark, RIDES, rides), table(spark, TECHNICIAN_ACTIONS, actions)
    got = activity.battery_swap_plan(ride_rows, action_rows, crews=4).collect()
    swaps = defaultdict(set)
    for a in actions:
        if a["technician_action_type"] == "Battery Swap" and a["technician_action_completed_at_local_time"]:
            swaps[a["vehicle_id"]].add(a["technician_action_completed_at_local_time"])

    def miles(vehicle, after, until):
        return [
            r["ride_distance_in_miles"]
            for r in rides
            if r["vehicle_id"] == vehicle and (r["ride_distance_in_miles"] or 0) <= 100 and r["ride_distance_in_miles"] is not None
            and after < r["ride_started_at_local_time"] <= until
        ]

    cycles = [sum(miles(v, a, b)) for v, times in swaps.items() for a, b in zip(sorted(times), sorted(times)[1:])]
    mean = sum(cycles) / len(cycles)
    wanted = {}
    for vehicle in {r["vehicle_id"] for r in rides}:
        last = max(swaps[vehicle], default=None)
        since = miles(vehicle, last or datetime.datetime.min, datetime.datetime.max)
        if sum(since) > mean:
            wanted[vehicle] = (last, len(since), sum(since))
    assert {r.vehicle_id: (r.last_swap_at, r.rides, r.miles) for r in got} == wanted
    rounds = defaultdict(list)
    for r in sorted(got, key=lambda r: r.stop):
        rounds[r.crew].append((r.latitude, r.longitude))
        assert r.stop == len(rounds[r.crew])
    sizes = [len(rounds[crew]) for crew in range(1, 5)]
    assert max(sizes) - min(sizes) <= 1

    def length(paths):
        return sum(math.dist(a, b) for path in paths for a, b in zip(path, path[1:]))

    plain = sorted((round(r.longitude / 0.002), r.latitude, r.vehicle_id, r.longitude) for r in got)
    plain, runs = [(lat, lon) for _, lat, _, lon in plain], []
    for size in sorted(sizes, reverse=True):
        runs.append(plain[:size])
        plain = plain[size:]
    assert length(rounds.values()) <= length(runs) + 1e-9


def test_without_a_swap_cycle_no_vehicle_is_due(spark):
    rides = table(spark, RIDES, random_rides(random.Random(1), 20))
    assert activity.battery_swap_plan(rides, table(spark, TECHNICIAN_ACTIONS, [])).isEmpty()


def test_a_displaced_vehicle_is_found_unless_field_work_explains_it(spark):
    """Made up: each vehicle is left at 35.0 degrees and found half a degree further north."""

    def ride(vehicle, start, lat, stop_lat):
        return {
            "ride_id": f"{vehicle}-{start}", "vehicle_id": vehicle,
            "ride_started_at_local_time": at(start), "ride_ended_at_local_time": at(start + 10),
            "ride_start_latitude": lat, "ride_start_longitude": -97.0, "ride_stop_latitude": stop_lat, "ride_stop_longitude": -97.0,
        }

    rides = [ride(v, 0, 35.0, 35.0) for v in (1, 2, 3)] + [ride(1, 60, 35.5, 35.5), ride(2, 60, 35.5, 35.5), ride(3, 60, 35.001, 35.5)]
    moved = {
        "technician_action_id": "a", "vehicle_id": 2, "technician_action_type": "Rebalance",
        "technician_action_created_at_local_time": at(20), "technician_action_completed_at_local_time": at(30),
        "technician_pickup_latitude": 35.0, "technician_pickup_longitude": -97.0,
        "technician_dropoff_latitude": 35.5, "technician_dropoff_longitude": -97.0,
    }
    found = activity.unexplained_moves(table(spark, RIDES, rides), table(spark, TECHNICIAN_ACTIONS, [moved])).collect()
    assert [(r.vehicle_id, r.left_at, r.found_at) for r in found] == [(1, at(10), at(60))]
    assert found[0].km == pytest.approx(math.radians(0.5) * 6371.0088)


def pair_share(rows, score):
    """Share of pairs of a repaired and an unrepaired vehicle in which the repaired one scores higher."""
    good, bad = ([score(r) for r in rows if r.repaired is flag] for flag in (True, False))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_repair_risk_ranks_as_well_as_former_repairs_and_ignores_the_future(spark, data_root):
    t = {name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("work_orders", "rides", "technician_actions", "vehicles")}
    rows = models.repair_risk(*t.values()).collect()
    assert len(rows) >= 500
    assert pair_share(rows, lambda r: r.score) >= pair_share(rows, lambda r: r.past_orders) - 0.05
    assert [r.risk_rank for r in sorted(rows, key=lambda r: (-r.score, r.vehicle_id))] == list(range(1, len(rows) + 1))
    last = t["work_orders"].agg({"work_order_created_at_local_time": "max"}).first()[0].date()
    as_of = last - datetime.timedelta(days=13)
    t["work_orders"] = t["work_orders"].where(f"work_order_created_at_local_time < DATE'{as_of}'")
    t["rides"] = t["rides"].where(f"ride_started_at_local_time < DATE'{as_of}'")
    earlier = {r.vehicle_id: r.score for r in models.repair_risk(*t.values(), as_of=as_of).collect()}
    assert earlier == pytest.approx({r.vehicle_id: r.score for r in rows}, rel=1e-6)


def test_repair_risk_without_recent_repairs_follows_the_rate_so_far(spark):
    """Made up: vehicle 2 was repaired twice and vehicle 1 once, long before the date asked for."""
    orders = [{"work_order_id": str(i), "vehicle_id": v, "work_order_created_at_local_time": at(i)} for i, v in enumerate((1, 2, 2))]
    rows = models.repair_risk(
        table(spark, WORK_ORDERS, orders[1:] + orders[:1])
        .dropDuplicates(["work_order_id"]),
        table(spark, RIDES, []),
        table(spark, TECHNICIAN_ACTIONS, []),
        table(spark, VEHICLES, []),
        as_of=(START + datetime.timedelta(days=100)).date(),
    ).orderBy("risk_rank").collect()
    assert [(r.vehicle_id, r.past_orders, r.repaired) for r in rows] == [(2, 2, False), (1, 1, False)]
    assert rows[1].score == pytest.approx(1 - math.exp(-14 / 100))
