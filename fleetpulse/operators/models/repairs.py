"""Which scooters are likely to need repair soon, learned from their use and their former repairs."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.ranking import global_row_number
from fleetpulse.operators.prepare import ACTION_COMPLETED, RIDE_START, completed, distinct_rides
from fleetpulse.sources.storage import materialize

ORDER_CREATED = "work_order_created_at_local_time"
HORIZON_DAYS = 14
FEATURES = {
    "all_orders": "ln(1 + past_orders)",
    "new_orders": "ln(1 + recent_orders)",
    "order_age": "coalesce(1D / (1 + days_since_order), 0D)",
    "all_rides": "ln(1 + past_rides)",
    "new_rides": "ln(1 + recent_rides)",
    "all_actions": "ln(1 + past_actions)",
    "is_sitdown": "CAST(coalesce(sitdown, false) AS DOUBLE)",
}


def vehicle_history(events: DataFrame, cuts: dict[str, datetime.date]) -> DataFrame:
    """For each vehicle and cut date: what happened before, and whether a repair followed within two weeks.

    ``events`` has ``vehicle_id, kind, date``. All cuts are counted in one
    aggregation by vehicle. Vehicles without a ride or order before a cut are left out.
    """

    def counts(label: str, cut: datetime.date) -> str:
        day = f"DATE'{cut.isoformat()}'"
        fields = [f"'{label}' AS cut"]
        for kind in ("order", "ride", "action"):
            fields.append(f"count_if(kind = '{kind}' AND date < {day}) AS past_{kind}s")
            fields.append(f"count_if(kind = '{kind}' AND date < {day} AND date >= date_sub({day}, 28)) AS recent_{kind}s")
        fields.append(f"datediff({day}, max(CASE WHEN kind = 'order' AND date < {day} THEN date END)) AS days_since_order")
        fields.append(f"count_if(kind = 'order' AND date >= {day} AND date < date_add({day}, {HORIZON_DAYS})) > 0 AS repaired")
        return f"struct({', '.join(fields)})"

    history = events.groupBy("vehicle_id").agg(F.expr(f"array({', '.join(counts(*cut) for cut in cuts.items())}) AS cuts"))
    return history.selectExpr("vehicle_id", "inline(cuts)").where("past_orders + past_rides > 0")


def repair_risk(
    work_orders: DataFrame, rides: DataFrame, actions: DataFrame, vehicles: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Every vehicle known before ``as_of`` with its chance of a repair in the two weeks from then on, riskiest first.

    The model learns from the two weeks before ``as_of`` and from what was known
    when they began, so nothing later has a part in any score. If no vehicle, or
    every one, was repaired in those weeks, nothing can be learned: the score is
    then the chance at the vehicle's mean rate of repairs so far. ``as_of`` is by
    default the date whose two weeks end with the last work order.
    """
    if as_of is None:
        last = work_orders.agg(F.to_date(F.max(ORDER_CREATED))).first()[0]
        if last is None:
            raise ValueError("without work orders, as_of must be given")
        as_of = last - datetime.timedelta(days=HORIZON_DAYS - 1)
    before = f"DATE'{as_of.isoformat()}'"
    ridden = distinct_rides(rides, ["vehicle_id", RIDE_START], F.expr(f"CAST({RIDE_START} AS DATE) < {before}"))
    done = actions.where(completed(F.expr(f"vehicle_id IS NOT NULL AND CAST({ACTION_COMPLETED} AS DATE) < {before}")))
    events = (
        work_orders.selectExpr("vehicle_id", "'order' AS kind", f"CAST({ORDER_CREATED} AS DATE) AS date")
        .unionByName(ridden.selectExpr("vehicle_id", "'ride' AS kind", f"CAST({RIDE_START} AS DATE) AS date"))
        .unionByName(done.distinct().selectExpr("vehicle_id", "'action' AS kind", f"CAST({ACTION_COMPLETED} AS DATE) AS date"))
    )
    types = vehicles.groupBy("vehicle_id").agg(F.expr("bool_or(lower(trim(vehicle_type)) = 'sitdown scooter') AS sitdown"))
    history = vehicle_history(events, {"learn": as_of - datetime.timedelta(days=HORIZON_DAYS), "score": as_of})
    known = materialize(
        history.join(types, "vehicle_id", "left").selectExpr(
            "vehicle_id", "cut", "past_orders", "repaired", *(f"{value} AS {name}" for name, value in FEATURES.items())
        )
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    learn, score = rows.where("cut = 'learn'"), rows.where("cut = 'score'")
    if learn.select("repaired").distinct().count() == 2:
        labelled = learn.withColumn("label", F.col("repaired").cast("double"))
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(labelled)
        scored = model.transform(score).withColumn("score", vector_to_array("probability")[1])
    else:
        first = events.agg(F.min("date")).first()[0] or as_of
        days = max((as_of - first).days, 1)
        scored = score.withColumn("score", 1 - F.exp(F.col("past_orders") * F.lit(-HORIZON_DAYS / days)))
    ranked = global_row_number(
        scored.select("vehicle_id", "past_orders", "repaired", "score"), [F.desc("score"), F.col("vehicle_id")], "risk_rank"
    )
    return ranked.select("vehicle_id", "past_orders", "repaired", "score", "risk_rank")
