-- Rides in the 24 hours after each technician's moves and after stays in the same cell on the same date, in DuckDB SQL.
WITH r AS (SELECT DISTINCT * FROM rides),
mv AS (
    SELECT row_number() OVER () AS key, technician_id, vehicle_id, technician_action_completed_at_local_time AS happened,
        CASE WHEN isfinite(technician_pickup_latitude) THEN TRY_CAST(round_even(technician_pickup_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(technician_pickup_longitude) THEN TRY_CAST(round_even(technician_pickup_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Rebalance' AND technician_action_completed_at_local_time IS NOT NULL AND vehicle_id IS NOT NULL)
),
stays AS (
    SELECT ride_id AS key, vehicle_id, ride_ended_at_local_time AS happened,
        CASE WHEN isfinite(ride_stop_latitude) THEN TRY_CAST(round_even(ride_stop_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_stop_longitude) THEN TRY_CAST(round_even(ride_stop_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx
    FROM r WHERE ride_ended_at_local_time >= ride_started_at_local_time
        AND NOT EXISTS (SELECT 1 FROM mv WHERE mv.vehicle_id = r.vehicle_id
                        AND mv.happened > r.ride_ended_at_local_time AND mv.happened <= r.ride_ended_at_local_time + INTERVAL 24 HOUR)
),
after_move AS (
    SELECT mv.key, count(r.ride_id) AS rides FROM mv LEFT JOIN r ON r.vehicle_id = mv.vehicle_id
        AND r.ride_started_at_local_time > mv.happened AND r.ride_started_at_local_time <= mv.happened + INTERVAL 24 HOUR
    GROUP BY mv.key
),
after_stay AS (
    SELECT s.key, count(r.ride_id) AS rides FROM stays s LEFT JOIN r ON r.vehicle_id = s.vehicle_id
        AND r.ride_started_at_local_time > s.happened AND r.ride_started_at_local_time <= s.happened + INTERVAL 24 HOUR
    GROUP BY s.key
),
expected AS (
    SELECT lat_idx, lon_idx, CAST(happened AS DATE) AS date, avg(rides) AS expected
    FROM stays JOIN after_stay USING (key) GROUP BY ALL
),
compared AS (
    SELECT mv.technician_id, e.expected, CASE WHEN e.expected IS NOT NULL THEN a.rides END AS rides
    FROM mv JOIN after_move a USING (key)
    LEFT JOIN expected e ON e.lat_idx = mv.lat_idx AND e.lon_idx = mv.lon_idx AND e.date = CAST(mv.happened AS DATE)
)
SELECT technician_id, count(*) AS moves, count(expected) AS compared, avg(rides) AS mean_rides_24h,
    avg(expected) AS mean_expected, avg(rides) - avg(expected) AS uplift
FROM compared GROUP BY technician_id
