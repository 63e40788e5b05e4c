-- One activity profile per vehicle id found in rides, actions, work orders or the vehicle list, in DuckDB SQL.
WITH ids AS (
    SELECT vehicle_id FROM rides UNION SELECT vehicle_id FROM technician_actions
    UNION SELECT vehicle_id FROM work_orders UNION SELECT vehicle_id FROM vehicles
),
r AS (
    SELECT vehicle_id, count(*) AS rides, sum(TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT)) AS revenue_micro
    FROM (SELECT DISTINCT * FROM rides) GROUP BY vehicle_id
),
a AS (
    SELECT vehicle_id,
        count(*) FILTER (WHERE technician_action_type = 'Battery Swap') AS battery_swaps,
        count(*) FILTER (WHERE technician_action_type = 'Rebalance') AS rebalances,
        count(*) FILTER (WHERE technician_action_type = 'Maintenance') AS maintenances
    FROM (SELECT DISTINCT * FROM technician_actions WHERE technician_action_completed_at_local_time IS NOT NULL)
    GROUP BY vehicle_id
),
w AS (
    SELECT vehicle_id, count(*) AS work_orders, CAST(coalesce(sum(sum_minutes_spent_on_work_order), 0) AS BIGINT) AS work_minutes
    FROM work_orders GROUP BY vehicle_id
)
SELECT ids.vehicle_id, coalesce(r.rides, 0) AS rides,
    CAST(coalesce(r.revenue_micro, 0) AS DOUBLE) / 1e6 AS revenue,
    coalesce(a.battery_swaps, 0) AS battery_swaps, coalesce(a.rebalances, 0) AS rebalances,
    coalesce(a.maintenances, 0) AS maintenances, coalesce(w.work_orders, 0) AS work_orders,
    coalesce(w.work_minutes, 0) AS work_minutes,
    ids.vehicle_id IN (SELECT vehicle_id FROM vehicles) AS in_vehicle_list
FROM ids LEFT JOIN r USING (vehicle_id) LEFT JOIN a USING (vehicle_id) LEFT JOIN w USING (vehicle_id)
WHERE ids.vehicle_id IS NOT NULL
