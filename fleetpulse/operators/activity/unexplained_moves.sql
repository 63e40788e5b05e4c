-- Vehicles found over 0.5 km from where a ride or technician had left them, in DuckDB SQL.
WITH seen AS (
    SELECT vehicle_id, ride_started_at_local_time AS seen_at, 0 AS place, ride_start_latitude AS latitude, ride_start_longitude AS longitude FROM rides
    UNION SELECT vehicle_id, ride_ended_at_local_time, 2, ride_stop_latitude, ride_stop_longitude FROM rides
    UNION SELECT vehicle_id, technician_action_created_at_local_time, 1, technician_pickup_latitude, technician_pickup_longitude FROM technician_actions
    UNION SELECT vehicle_id, technician_action_completed_at_local_time, 3, technician_dropoff_latitude, technician_dropoff_longitude FROM technician_actions
),
usable AS (
    SELECT * FROM seen
    WHERE vehicle_id IS NOT NULL AND seen_at IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0)
),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, seen_at ORDER BY place DESC, latitude DESC, longitude DESC) = 1
),
finds AS (
    SELECT * FROM usable WHERE place IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, seen_at ORDER BY place DESC, latitude DESC, longitude DESC) = 1
),
judged AS (
    SELECT f.vehicle_id, l.seen_at AS left_at, l.latitude AS left_latitude, l.longitude AS left_longitude,
        f.seen_at AS found_at, f.latitude AS found_latitude, f.longitude AS found_longitude,
        2 * 6371.0088 * asin(least(1, sqrt(
            sin(radians(f.latitude - l.latitude) / 2) ** 2
            + cos(radians(l.latitude)) * cos(radians(f.latitude)) * sin(radians(f.longitude - l.longitude) / 2) ** 2))) AS km
    FROM (SELECT *, seen_at - INTERVAL 1 MICROSECOND AS before FROM finds) f
    ASOF JOIN latest l ON f.vehicle_id = l.vehicle_id AND f.before >= l.seen_at
    WHERE l.place IN (2, 3)
)
SELECT * FROM judged WHERE km > 0.5
