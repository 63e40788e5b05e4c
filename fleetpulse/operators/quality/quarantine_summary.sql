-- Rows rejected or flagged by each ingest rule, over distinct rows, in DuckDB SQL.
SELECT 'rides' AS table_name, 'bad_position' AS reason,
    count(*) FILTER (WHERE NOT coalesce(isfinite(ride_start_latitude) AND isfinite(ride_start_longitude)
        AND abs(ride_start_latitude) <= 90 AND abs(ride_start_longitude) <= 180, false)) AS rows
FROM (SELECT DISTINCT * FROM rides)
UNION ALL
SELECT 'technician_actions', 'unknown_type',
    count(*) FILTER (WHERE lower(regexp_replace(technician_action_type, '^\s+|\s+$', '', 'g')) NOT IN ('battery swap', 'rebalance', 'maintenance')
                        OR technician_action_type IS NULL)
FROM (SELECT DISTINCT * FROM technician_actions)
UNION ALL
SELECT 'vehicles', 'conflicting_type', count(*) FROM (
    SELECT vehicle_id FROM (
        SELECT DISTINCT vehicle_id,
            CASE WHEN lower(regexp_replace(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                      IN ('standup scooter', 'sitdown scooter')
                 THEN lower(regexp_replace(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END AS t
        FROM vehicles
    ) GROUP BY vehicle_id HAVING count(DISTINCT t) > 1
)
UNION ALL
SELECT 'customers', 'negative_days', count(*) FILTER (WHERE num_days_between_signup_and_first_ride < 0)
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'work_orders', 'bad_id', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(work_order_id, '[0-9a-f]{24}'), false))
FROM (SELECT DISTINCT * FROM work_orders)
