"""Random-input checks of the shared helpers against plain Python."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.ranking import global_row_number


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_global_row_number_matches_a_sort(spark, seed):
    rng = random.Random(seed)
    # Made-up rows with many ties and some missing values.
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, rng.random()])) for i in range(2000)]
    df = spark.createDataFrame(rows, "key long, value double").repartition(7)
    got = global_row_number(df, [F.desc_nulls_last("value"), F.asc("key")], "pos").toPandas()
    expected = pd.DataFrame(rows, columns=["key", "value"])
    expected["null_last"] = expected.value.isna()
    expected = expected.sort_values(["null_last", "value", "key"], ascending=[True, False, True]).reset_index(drop=True)
    expected["pos"] = range(1, len(expected) + 1)
    merged = got.merge(expected[["key", "pos"]], on="key", suffixes=("", "_expected"))
    assert len(merged) == 2000
    assert (merged.pos == merged.pos_expected).all()


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_histogram_bins_match_python(spark, seed):
    import math

    from fleetpulse.operators.ride_stats import histogram

    rng = random.Random(seed)
    # Made-up values: many exact half-integer edges, negatives and a NULL-typed group.
    rows = []
    for _ in range(600):
        u = rng.choice([rng.randint(-8, 8) / 2, round(rng.uniform(-5, 12), 2), None])
        rows.append((rng.choice(["a", "b", None]), u))
    df = spark.createDataFrame(rows, "vehicle_type string, u double")
    got = {(r["vehicle_type"], r["bin"]): r["n"] for r in histogram(df, F.col("u")).collect()}
    values = [(g, u) for g, u in rows if u is not None]
    m = min(u for _, u in values)
    low = math.floor(m - 0.5) + 1
    expected = {}
    for g, u in values:
        b = max(math.ceil(u - 0.5), low)
        expected[(g, b)] = expected.get((g, b), 0) + 1
    groups = {g for g, _ in values}
    top = max(b for _, b in expected)
    for g in groups:
        for b in range(low, top + 1):
            expected.setdefault((g, b), 0)
    assert got == expected


@pytest.mark.parametrize("seed", [21, 22])
def test_action_fold_prefers_latest_completed_row(spark, seed):
    import datetime as dt

    from fleetpulse.operators.quality import fold_actions
    from fleetpulse.sources.schemas import TECHNICIAN_ACTIONS

    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    # Made-up action rows: open snapshots, completed rows, ties on completion time.
    rows = []
    for i in range(150):
        for _ in range(rng.randint(1, 4)):
            done = None if rng.random() < 0.4 else base + dt.timedelta(minutes=rng.choice([10, 20, 20, 30]))
            rows.append((f"id{i}", rng.choice([1, 2, None]), "Rebalance", rng.choice(["7", "8", None]),
                         base, done, 35.2, -97.4, None, None, float(rng.randint(0, 100))))
    rng.shuffle(rows)
    got = {r["technician_action_id"]: tuple(r) for r in fold_actions(spark.createDataFrame(rows, TECHNICIAN_ACTIONS)).collect()}

    def key(row):
        fields = (row[5],) + row[1:5] + row[6:]
        return (row[5] is not None,) + tuple((0, 0) if v is None else (1, v) for v in fields)

    expected = {}
    for row in rows:
        if row[0] not in expected or key(row) > key(expected[row[0]]):
            expected[row[0]] = row
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_action_fold_carries_each_field_once(spark):
    from fleetpulse.operators.quality import fold_actions
    from fleetpulse.sources.schemas import TECHNICIAN_ACTIONS

    folded = fold_actions(spark.createDataFrame([], TECHNICIAN_ACTIONS).repartition(2))
    grouping = next(line for line in folded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max(" in line)
    assert grouping.count("vehicle_id, vehicle_id#") == 1
