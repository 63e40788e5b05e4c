"""Jobs called again in one session see the tables as they are now, and re-runs replace their results."""

import os

import duckdb
import pytest

from fleetpulse.plans import quality, ride_stats, technicians
from fleetpulse.sources import storage
from tests.frames import assert_same_rows

GROWING = ("rides", "vehicles")


def put(source: str, target: str, part: int) -> None:
    """Copy one half of the growing tables, and at first all of the others, without Spark's knowledge."""
    for name in ("rides", "technician_actions", "vehicles", "customers", "work_orders", "data_dictionary"):
        if part and name not in GROWING:
            continue
        os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
        half = f"WHERE file_row_number % 2 = {part}" if name in GROWING else ""
        duckdb.execute(
            f"COPY (SELECT * EXCLUDE (file_row_number) FROM read_parquet('{source}/{name}.parquet', file_row_number=true)"
            f" {half}) TO '{target}/{name}.parquet/part-{part}.parquet' (FORMAT parquet)"
        )


def test_runs_into_one_folder_follow_their_input(spark, sf0001, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    put(sf0001, tables, 0)
    few = quality.ingest_vehicles(spark, tables, out).count()
    put(sf0001, tables, 1)
    # What a run leaves behind that ended before its table was complete.
    os.makedirs(f"{storage.run_dir(spark, 'ingest_vehicles', out)}/curated/_temporary")
    again = quality.ingest_vehicles(spark, tables, out)
    assert again.count() > few
    assert_same_rows(spark.read.parquet(storage.latest_run(spark, out, "curated")), again.toPandas())


def test_scorecard_is_the_metric_table_in_display_order(spark, sf0001):
    card = technicians.technician_scorecard(spark, sf0001, min_rebalances=2, separator="/").orderBy("row_pos").collect()
    plain = technicians.technician_metrics(spark, sf0001, min_rebalances=2).collect()
    order = sorted(plain, key=lambda row: (row.technician_id is None, row.technician_id or "", row.ordinal))
    assert [row.row_pos for row in card] == list(range(1, len(plain) + 1))
    assert [(row.technician_id, row.header) for row in card] == [
        (row.technician_id, row.variable.replace(" ", "/")) for row in order
    ]
    assert len(plain) > technicians.technician_metrics(spark, sf0001, min_rebalances=10_000).count()


@pytest.mark.parametrize("variable, name", [("hour", "hour"), ("distance", "ride distance"), ("charge", "ride charge")])
@pytest.mark.parametrize("width", [1.0, 2.5])
def test_histograms_of_all_variables_equal_the_single_ones(spark, odd, variable, name, width):
    single = ride_stats.histogram_stacked(spark, odd, variable, bin_width=width)
    together = ride_stats.ride_histograms(spark, odd, width).where(f"ride_variable = '{name}'")
    assert_same_rows(together.select(single.columns), single.toPandas())


def test_cell_sizes_above_a_degree_are_kept(spark):
    from fleetpulse.functions.grid import fan_out_sizes

    assert [row.cell_size_mdeg for row in fan_out_sizes(spark.range(1), [1001, 2]).collect()] == [1001, 2]
