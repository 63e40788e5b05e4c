-- Daily rides, revenue, active vehicles and riders, completed actions by type and new work orders, in DuckDB SQL.
WITH r AS (
    SELECT CAST(ride_started_at_local_time AS DATE) AS date, count(*) AS rides,
        coalesce(sum(TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT)), 0) AS revenue_micro,
        count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT customer_id) AS riders
    FROM (SELECT DISTINCT * FROM rides) GROUP BY 1
),
a AS (
    SELECT CAST(technician_action_completed_at_local_time AS DATE) AS date,
        count(*) FILTER (WHERE technician_action_type = 'Battery Swap') AS battery_swaps,
        count(*) FILTER (WHERE technician_action_type = 'Rebalance') AS rebalances,
        count(*) FILTER (WHERE technician_action_type = 'Maintenance') AS maintenances
    FROM (SELECT DISTINCT * FROM technician_actions WHERE technician_action_completed_at_local_time IS NOT NULL) GROUP BY 1
),
w AS (SELECT CAST(work_order_created_at_local_time AS DATE) AS date, count(*) AS work_orders FROM work_orders GROUP BY 1),
d AS (SELECT date FROM r UNION SELECT date FROM a UNION SELECT date FROM w)
SELECT d.date, coalesce(r.rides, 0) AS rides, CAST(coalesce(r.revenue_micro, 0) AS DOUBLE) / 1e6 AS revenue,
    coalesce(r.vehicles, 0) AS vehicles, coalesce(r.riders, 0) AS riders,
    coalesce(a.battery_swaps, 0) AS battery_swaps, coalesce(a.rebalances, 0) AS rebalances,
    coalesce(a.maintenances, 0) AS maintenances, coalesce(w.work_orders, 0) AS work_orders
FROM d LEFT JOIN r USING (date) LEFT JOIN a USING (date) LEFT JOIN w USING (date)
