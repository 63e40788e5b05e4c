"""Invariants over the shared test tables, and brute-force checks of queries without SQL."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.stats import T_975_TABLE, t_quantile_975, t_quantile_975_value
from fleetpulse.operators import cells, network, ride_stats
from fleetpulse.operators import technicians as tech
from fleetpulse.plans import  quality, technicians
from fleetpulse.sources import FleetTables


def frame(df, keys):
    return df.toPandas().sort_values(keys, na_position="last").reset_index(drop=True)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_cell_counts_sum_to_kept_rides(spark, sf0001, size):
    rides = FleetTables(spark, sf0001).rides
    kept = rides.dropDuplicates(["ride_id"]).where("ride_distance_in_miles <= 100").count()
    total = cells.cell_ride_metrics(rides, size).agg(F.sum("total_ride_count")).first()[0]
    assert total == kept


def test_results_ignore_partitioning_and_time_zone(spark, sf001):
    rides = FleetTables(spark, sf001).rides
    base = frame(cells.ranked_cells(rides), ["cell_rank"])
    spread = frame(cells.ranked_cells(rides.repartition(7)), ["cell_rank"])
    pd.testing.assert_frame_equal(base, spread)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = frame(cells.ranked_cells(rides), ["cell_rank"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    pd.testing.assert_frame_equal(base, shifted)


def test_swapping_pickup_and_dropoff_negates_total_score(spark, sf001):
    t = FleetTables(spark, sf001)
    actions = t.technician_actions
    swapped = actions.select(
        *[
            F.col({"technician_pickup_latitude": "technician_dropoff_latitude",
                   "technician_dropoff_latitude": "technician_pickup_latitude",
                   "technician_pickup_longitude": "technician_dropoff_longitude",
                   "technician_dropoff_longitude": "technician_pickup_longitude"}.get(c, c)).alias(c)
            for c in actions.columns
        ]
    )
    a = {r["technician_id"]: r["total_score"] for r in tech.technician_scores(t.rides, actions).collect()}
    b = {r["technician_id"]: r["total_score"] for r in tech.technician_scores(t.rides, swapped).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(-b[k], abs=1e-6)


def test_daily_scores_add_up_to_scores(spark, sf001):
    daily = technicians.technician_daily_scores(spark, sf001).toPandas()
    scores = technicians.technician_scores(spark, sf001).toPandas()
    summed = daily.groupby(daily.technician_id.fillna("<null>")).agg({"total_gain": "sum", "questionable": "sum"})
    for _, row in scores.iterrows():
        key = row.technician_id if row.technician_id is not None else "<null>"
        assert summed.loc[key, "total_gain"] == pytest.approx(row.total_score, abs=1e-6)
        assert summed.loc[key, "questionable"] == row.total_questionable_rebalances


def test_histogram_counts_sum_to_points(spark, sf001):
    t = FleetTables(spark, sf001)
    types = ride_stats.vehicle_type_pairs(t.vehicles)
    points = ride_stats.price_points(t.rides, types)
    hist = ride_stats.ride_histogram(t.rides, types, "charge")
    charged = points.where("ride_charge_in_dollars IS NOT NULL").count()
    assert hist.agg(F.sum("n")).first()[0] == charged


def test_flow_moves_sum_to_moves(spark, sf001):
    flows = technicians.rebalance_flows(spark, sf001).agg(F.sum("moves")).first()[0]
    assert flows == technicians.rebalance_moves(spark, sf001).count()


def test_revenue_zones_match_union_find(spark, sf001):
    rides = FleetTables(spark, sf001).rides
    threshold = 15.0
    zones = network.revenue_zones(rides, threshold).toPandas()
    values = cells.cell_values(rides).toPandas()
    members = values[(values.value >= threshold) & values.lat_idx.notna() & values.lon_idx.notna()]
    keys = [(int(a), int(b)) for a, b in zip(members.lat_idx, members.lon_idx)]
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for lat, lon in keys:
        for dl in (-1, 0, 1):
            for dn in (-1, 0, 1):
                other = (lat + dl, lon + dn)
                if other in parent:
                    parent[find(other)] = find((lat, lon))
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    expected = {}
    for group in groups.values():
        label = min(group, key=lambda k: (k[1], k[0]))
        for k in group:
            expected[k] = (label, len(group))
    got = {(r.lat_idx, r.lon_idx): ((r.zone_lat_idx, r.zone_lon_idx), r.zone_cells) for r in zones.itertuples()}
    assert len(keys) > 5
    assert got == expected


def test_flow_rank_matches_dense_solution(spark, sf0001):
    rides = FleetTables(spark, sf0001).rides
    edges = network.flow_edges(rides).toPandas()
    ranks = network.cell_flow_rank(rides).toPandas()
    nodes = sorted(set(zip(edges.src_lat, edges.src_lon)) | set(zip(edges.dst_lat, edges.dst_lon)))
    index = {k: i for i, k in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in edges.itertuples():
        m[index[(r.src_lat, r.src_lon)], index[(r.dst_lat, r.dst_lon)]] += r.w
    out = m.sum(axis=1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    # r = 0.15/N + 0.85 (P^T r + (dangling . r)/N), written as a linear system.
    a = np.eye(n) - 0.85 * (p.T + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {(r.lat_idx, r.lon_idx): r.rank for r in ranks.itertuples()}
    assert len(got) == n
    assert sum(got.values()) == pytest.approx(1.0)
    for k, i in index.items():
        assert got[k] == pytest.approx(exact[i], rel=1e-6, abs=1e-12)


def test_t_table_matches_numeric_quantiles():
    def cdf(t, v):
        x = np.linspace(0, t, 200001)
        logc = math.lgamma((v + 1) / 2) - math.lgamma(v / 2) - 0.5 * math.log(v * math.pi)
        dens = np.exp(logc - (v + 1) / 2 * np.log1p(x * x / v))
        return 0.5 + np.trapezoid(dens, x)

    for v in (1, 2, 5, 12, 30, 31, 45, 200):
        q = t_quantile_975_value(v)
        assert cdf(q, v) == pytest.approx(0.975, abs=2e-7 if v > 1 else 1e-6)
    assert len(T_975_TABLE) == 30


def test_t_quantile_column_matches_python(spark):
    df = spark.range(1, 60).select(F.col("id").alias("v"), t_quantile_975(F.col("id")).alias("t")).collect()
    for r in df:
        assert r["t"] == pytest.approx(t_quantile_975_value(r["v"]), rel=1e-12)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    t = FleetTables(spark, sf001)
    points = ride_stats.price_points(t.rides, ride_stats.vehicle_type_pairs(t.vehicles)).toPandas()
    got = ride_stats.approx_ride_quantiles(
        ride_stats.price_points(t.rides, ride_stats.vehicle_type_pairs(t.vehicles))
    ).toPandas()
    for row in got.itertuples():
        group = points[points.vehicle_type.isna()] if row.vehicle_type is None else points[points.vehicle_type == row.vehicle_type]
        assert row.n == len(group)
        for column, name in (("ride_distance_in_miles", "distance"), ("ride_charge_in_dollars", "charge")):
            values = group[column].dropna().to_numpy()
            for p in (0.5, 0.9, 0.99):
                v = getattr(row, f"{name}_p{int(round(p * 100))}")
                assert v in set(values)
                assert (values <= v).sum() >= (p - 0.01) * len(values)
                assert (values < v).sum() <= (p + 0.01) * len(values)


def test_dictionary_conformance(spark, sf001):
    got = quality.dictionary_conformance(spark, sf001).toPandas()
    assert set(got.status) <= {"ok", "missing", "undocumented"}
    ok = got[got.status == "ok"]
    assert len(ok) == 35
    assert got[got.column_name == "ride_started_at_local_time"].column_type.tolist() == ["timestamp_ntz"]


def test_a_long_winding_chain_of_cells_is_one_zone(spark):
    """Made up: a path of 1,260 cells that turns at the end of every column, and one cell apart from it."""
    path, lon = [], 0
    for turn in range(60):
        column = [(lat, lon) for lat in range(20)]
        path += column if turn % 2 == 0 else column[::-1]
        end = path[-1][0]
        path += [(end, lon + 1)]
        lon += 2
    rows = spark.createDataFrame([*path, (40, 40)], "lat_idx bigint, lon_idx bigint").repartition(8)
    labels = {(r.lat_idx, r.lon_idx): tuple(r.label) for r in network.connected_zones(rows).collect()}
    assert len({labels[cell] for cell in path}) == 1
    assert labels[(40, 40)] != labels[path[0]]


def test_technician_move_outcomes_add_up_followups(spark, sf001):
    followups = technicians.rebalance_followup_rides(spark, sf001).toPandas()
    got = technicians.technician_move_outcomes(spark, sf001).toPandas()
    followups["key"] = followups.technician_id.fillna("<null>")
    got["key"] = got.technician_id.fillna("<null>")
    expected = followups.groupby("key").agg(
        moves=("rides_24h", "size"),
        followed=("rides_24h", lambda s: int((s > 0).sum())),
        rides_after=("rides_24h", "sum"),
        revenue_after=("revenue_24h", "sum"),
    )
    assert len(got) == len(expected)
    for row in got.itertuples():
        e = expected.loc[row.key]
        assert (row.moves, row.moves_followed_by_ride, row.rides_after) == (e.moves, e.followed, e.rides_after)
        assert row.revenue_after == pytest.approx(e.revenue_after)
        assert row.followed_share == pytest.approx(e.followed / e.moves)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 10])
def test_snapping_rounds_half_to_even_and_rejects_non_finite(spark, size):
    from fleetpulse.functions.grid import cell_size_degrees, snap_index

    step = cell_size_degrees(size)
    rng = np.random.default_rng(size)
    values = [k * step / 2 for k in range(-9, 10)]
    values += [float(v) for v in rng.uniform(-180, 180, 200)] + [0.0, -0.0, 1e300, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["i"] for r in df.select(snap_index("x", size).alias("i")).collect()]
    for v, g in zip(values, got):
        if v is None or not math.isfinite(v) or abs(v / step) > 2**62:
            assert g is None
        else:
            assert g == round(v / step)


def test_cell_rebalance_balance_counts_both_ends(spark, sf001):
    moves = technicians.rebalance_moves(spark, sf001).toPandas()
    got = technicians.cell_rebalance_balance(spark, sf001).toPandas()
    assert int(got.departures.sum()) == len(moves) == int(got.arrivals.sum())
    assert int(got.net_arrivals.sum()) == 0
    key = lambda a, b: (None if pd.isna(a) else int(a), None if pd.isna(b) else int(b))
    departures = {}
    for r in moves.itertuples():
        k = key(r.pickup_lat_idx, r.pickup_lon_idx)
        departures[k] = departures.get(k, 0) + 1
    for r in got.itertuples():
        assert r.departures == departures.get(key(r.lat_idx, r.lon_idx), 0)


def test_technician_action_times_match_durations(spark, sf001):
    durations = technicians.action_duration(spark, sf001).toPandas()
    got = technicians.technician_action_times(spark, sf001).toPandas()
    assert int(got.actions.sum()) == len(durations)
    durations["t"] = durations.technician_id.fillna("<null>")
    durations["k"] = durations.technician_action_type.fillna("<null>")
    for row in got.itertuples():
        group = durations[(durations.t == (row.technician_id or "<null>")) & (durations.k == (row.technician_action_type or "<null>"))]
        values = np.sort(group.minutes.to_numpy())
        assert row.actions == len(values)
        assert row.mean_minutes == pytest.approx(values.mean())
        for p, v in ((0.5, row.median_minutes), (0.9, row.p90_minutes)):
            assert v in set(values)
            assert (values <= v).sum() >= (p - 0.01) * len(values)
            assert (values < v).sum() <= (p + 0.01) * len(values)
