-- Latest usable position of each vehicle from rides and field work (cell size 2 millidegrees), in DuckDB SQL.
WITH seen AS (
    SELECT vehicle_id, ride_started_at_local_time AS seen_at, 'ride_start' AS source, 0 AS place, ride_start_latitude AS latitude, ride_start_longitude AS longitude FROM rides
    UNION ALL SELECT vehicle_id, ride_ended_at_local_time, 'ride_stop', 2, ride_stop_latitude, ride_stop_longitude FROM rides
    UNION ALL SELECT vehicle_id, technician_action_created_at_local_time, 'pickup', 1, technician_pickup_latitude, technician_pickup_longitude FROM technician_actions
    UNION ALL SELECT vehicle_id, technician_action_completed_at_local_time, 'dropoff', 3, technician_dropoff_latitude, technician_dropoff_longitude FROM technician_actions
)
SELECT vehicle_id, seen_at, source, latitude, longitude,
    CAST(round_even(latitude / 0.002::DOUBLE, 0) AS BIGINT) AS lat_idx, CAST(round_even(longitude / 0.002::DOUBLE, 0) AS BIGINT) AS lon_idx
FROM seen
WHERE vehicle_id IS NOT NULL AND seen_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY seen_at DESC, place DESC, latitude DESC, longitude DESC) = 1
