"""Hand-derived results on the made-up fleet of ``tests/fixtures.py``."""

import math

import pytest

from fleetpulse.functions.stats import t_quantile_975_value
from fleetpulse.operators import cells, ride_stats
from fleetpulse.operators import technicians as tech
from tests.fixtures import cell_key, fleet


@pytest.fixture(scope="module")
def tables(spark):
    return fleet(spark)


def by_cell(df, value="value"):
    return {(r["lat_idx"], r["lon_idx"]): r[value] for r in df.collect()}


def test_ranked_cells(tables):
    rides, _, _ = tables
    got = {(r["lat_idx"], r["lon_idx"]): (r["value"], r["cell_rank"]) for r in cells.ranked_cells(rides).collect()}
    assert got == {
        cell_key("A"): (12.0, 1),
        cell_key("B"): (4.0, 2),
        cell_key("C"): (4.0, 3),
        cell_key("D"): (0.0, 4),
    }


def test_cell_metrics_long_table(tables):
    rides, actions, _ = tables
    rows = cells.cell_metrics(rides, actions).collect()
    got = {((r["lat_idx"], r["lon_idx"]), r["variable"]): r["value"] for r in rows}
    a = cell_key("A")
    assert got[(a, "Mean Daily Revenue")] == 12
    assert got[(a, "Mean Ride Distance")] == 3.5
    assert got[(a, "Total Ride Count")] == 3
    assert got[(a, "Total Ride Distance")] == 9
    assert got[(a, "Total Revenue")] == 24
    assert got[(a, "Mean Daily Battery Swaps")] == 1.5
    assert got[(cell_key("Z"), "Mean Daily Battery Swaps")] == 1
    assert (cell_key("B"), "Mean Daily Battery Swaps") not in got
    assert got[(cell_key("D"), "Mean Ride Distance")] == 100
    assert len(rows) == 4 * 5 + 2


def test_hour_filter_includes_both_ends(tables):
    rides, _, _ = tables
    got = by_cell(cells.cell_values(rides, hours=(8, 10)))
    assert got == {cell_key("A"): 12.0, cell_key("B"): 5.0, cell_key("C"): 4.0}
    assert by_cell(cells.cell_values(rides, hours=(10, 8))) == got


def test_no_hour_matches_nothing_at_24(tables):
    rides, _, _ = tables
    assert cells.cell_values(rides, hours=(24, 24)).count() == 0


def test_cell_metrics_by_span(tables):
    rides, _, _ = tables
    rows = cells.cell_metrics_by_span(rides).collect()
    got = {((r["lat_idx"], r["lon_idx"]), r["variable"]): r["value"] for r in rows}
    assert got[(cell_key("A"), "Mean Daily Revenue")] == 6
    assert got[(cell_key("A"), "Mean Ride Distance")] == 3


def test_map_center_includes_every_ride(tables):
    rides, _, _ = tables
    row = cells.map_center(rides).first()
    assert row["lat"] == pytest.approx(40.00105)
    assert row["lon"] == pytest.approx(-74.9998)


def test_map_layer_positions_and_labels(tables):
    rides, actions, _ = tables
    linear = by_cell(cells.map_layer(rides, actions), "position")
    assert linear[cell_key("A")] == 1
    assert linear[cell_key("B")] == pytest.approx(1 / 3)
    assert linear[cell_key("D")] == 0
    log = by_cell(cells.map_layer(rides, actions, log_scale=True), "position")
    assert log[cell_key("A")] == 1 and log[cell_key("B")] == 0 and log[cell_key("D")] is None
    swaps = by_cell(cells.map_layer(rides, actions, metric=cells.MEAN_DAILY_BATTERY_SWAPS), "label")
    assert swaps == {cell_key("A"): "Pixel 1, value:1.5", cell_key("Z"): "Pixel NA, value:1"}


def test_technician_scores(tables):
    rides, actions, _ = tables
    got = {r["technician_id"]: r for r in tech.technician_scores(rides, actions).collect()}
    assert set(got) == {"2", "10", "30"}
    assert (got["2"]["mean_score"], got["2"]["total_score"], got["2"]["total_questionable_rebalances"]) == (8, 120, 0)
    assert (got["10"]["mean_score"], got["10"]["total_score"], got["10"]["total_questionable_rebalances"]) == (-4, -8, 2)
    assert (got["30"]["mean_score"], got["30"]["total_score"], got["30"]["total_questionable_rebalances"]) == (None, 0, 0)


def test_scores_follow_the_hour_filter(tables):
    rides, actions, _ = tables
    got = {r["technician_id"]: r for r in tech.technician_scores(rides, actions, hours=(8, 10)).collect()}
    assert (got["2"]["mean_score"], got["2"]["total_score"]) == (7, 105)
    late = {r["technician_id"]: r for r in tech.technician_scores(rides, actions, hours=(24, 24)).collect()}
    assert all((r["mean_score"], r["total_score"], r["total_questionable_rebalances"]) == (None, 0, 0) for r in late.values())


def test_low_contributor_filter_keeps_technicians_without_rebalances(tables):
    rides, actions, _ = tables
    kept = {r["technician_id"] for r in tech.technician_metrics(rides, actions).collect()}
    assert kept == {"2", "7"}
    everyone = tech.technician_metrics(rides, actions, exclude_low_contributors=False).collect()
    assert {r["technician_id"] for r in everyone} == {"2", "7", "10", "30"}
    seven = {r["variable"]: r["value"] for r in everyone if r["technician_id"] == "7"}
    assert seven == {
        "Mean Daily Battery Swaps": 2,
        "Total Battery Swaps": 4,
        "Mean Daily Maintenances": 1,
        "Total Maintenances": 1,
    }


def test_technician_table_has_nine_columns_and_nulls(tables):
    rides, actions, _ = tables
    table = tech.technician_table(rides, actions)
    assert table.columns == ["technician_id", *[c for c, _ in tech.TABLE_COLUMNS]]
    rows = {r["technician_id"]: r for r in table.collect()}
    assert rows["7"]["total_rebalances"] is None and rows["7"]["total_battery_swaps"] == 4
    assert rows["2"]["mean_daily_rebalances"] == 7.5 and rows["2"]["total_rebalances"] == 15
    ordered = tech.sort_table_by_column(table, "total_score").orderBy("row_pos").collect()
    assert [r["technician_id"] for r in ordered] == ["2", "7"]


def test_price_fit_and_band(tables):
    rides, _, vehicles = tables
    points = ride_stats.price_points(rides, ride_stats.vehicle_type_pairs(vehicles))
    fit = {r["vehicle_type"]: r for r in ride_stats.agg_price_fit(points).collect()}
    assert (fit["standup scooter"]["n"], fit["standup scooter"]["slope"], fit["standup scooter"]["intercept"]) == (3, 2, 2)
    sit = fit["sitdown scooter"]
    assert (sit["n"], sit["slope"], sit["intercept"]) == (3, 0.5, 3.25)
    assert fit[None]["n"] == 1 and fit[None]["slope"] is None
    se = sit["residual_se"] * math.sqrt(1 / sit["n"] + (1.5 - sit["mean_x"]) ** 2 / sit["sxx"])
    assert t_quantile_975_value(sit["n"] - 2) * se == pytest.approx(8.984644, abs=1e-6)
    trend = ride_stats.price_trend(ride_stats.agg_price_fit(points)).collect()
    assert {r["vehicle_type"] for r in trend} == {"standup scooter", "sitdown scooter"}
    assert len(trend) == 160
    assert all(r["lower"] == pytest.approx(r["fit"]) for r in trend if r["vehicle_type"] == "standup scooter")


def test_histogram_bins(tables):
    rides, _, vehicles = tables
    types = ride_stats.vehicle_type_pairs(vehicles)
    dist = ride_stats.ride_histogram(rides, types, "distance").collect()
    nonzero = {(r["vehicle_type"], r["bin"]): r["n"] for r in dist if r["n"]}
    assert nonzero == {
        ("standup scooter", 1): 1,
        ("standup scooter", 3): 1,
        ("standup scooter", 5): 1,
        ("sitdown scooter", 1): 2,
        ("sitdown scooter", 2): 1,
        (None, 100): 1,
    }
    assert len(dist) == 3 * 100
    week = ride_stats.ride_histogram(rides, types, "day_of_week").collect()
    assert {(r["vehicle_type"], r["bin"]): r["n"] for r in week if r["n"]} == {
        ("standup scooter", 1): 2,
        ("standup scooter", 4): 1,
        ("sitdown scooter", 1): 1,
        ("sitdown scooter", 2): 2,
        (None, 3): 1,
    }


def test_stacked_histogram_tops_equal_bin_totals(tables):
    rides, _, vehicles = tables
    hist = ride_stats.ride_histogram(rides, ride_stats.vehicle_type_pairs(vehicles), "hour")
    stacked = ride_stats.stack_histogram(hist).collect()
    tops, totals = {}, {}
    for r in stacked:
        tops[r["bin"]] = max(tops.get(r["bin"], 0), r["y_max"])
        totals[r["bin"]] = totals.get(r["bin"], 0) + r["n"]
        assert r["y_max"] - r["y_min"] == r["n"]
    assert tops == totals
    null_rows = [r for r in stacked if r["vehicle_type"] is None]
    assert all(r["y_min"] == 0 for r in null_rows)
