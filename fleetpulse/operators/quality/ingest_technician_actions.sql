-- Curated actions: documented type spelling, one row per action id (completed over open, latest completion first), in DuckDB SQL.
WITH typed AS (
    SELECT * REPLACE (
        CASE lower(regexp_replace(technician_action_type, '^\s+|\s+$', '', 'g'))
            WHEN 'battery swap' THEN 'Battery Swap'
            WHEN 'rebalance' THEN 'Rebalance'
            WHEN 'maintenance' THEN 'Maintenance'
        END AS technician_action_type)
    FROM technician_actions
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY technician_action_id
        ORDER BY technician_action_completed_at_local_time IS NOT NULL DESC,
                 technician_action_completed_at_local_time DESC NULLS LAST,
                 vehicle_id DESC NULLS LAST, technician_action_type DESC NULLS LAST, technician_id DESC NULLS LAST,
                 technician_action_created_at_local_time DESC NULLS LAST,
                 technician_pickup_latitude DESC NULLS LAST, technician_pickup_longitude DESC NULLS LAST,
                 technician_dropoff_latitude DESC NULLS LAST, technician_dropoff_longitude DESC NULLS LAST,
                 pct_vehicle_battery_remaining_at_pickup DESC NULLS LAST) AS pick
    FROM typed WHERE technician_action_type IS NOT NULL
)
SELECT * EXCLUDE (pick), CAST(technician_action_completed_at_local_time AS DATE) AS completed_date
FROM ranked WHERE pick = 1
