-- Each rebalance that gained nothing, with the nearest cell that earns more than its pickup cell, in DuckDB SQL.
WITH kept AS (
    SELECT DISTINCT * FROM rides
    WHERE ride_distance_in_miles <= 100 AND hour(ride_started_at_local_time) BETWEEN 0 AND 24
),
snapped AS (
    SELECT CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx,
        CAST(ride_started_at_local_time AS DATE) AS date,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept
),
days AS (
    SELECT lat_idx, lon_idx, date, count(*) AS rides, count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro
    FROM snapped GROUP BY lat_idx, lon_idx, date
),
vals AS (
    SELECT lat_idx, lon_idx,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END / count(*) AS value
    FROM days GROUP BY lat_idx, lon_idx
),
mv AS (
    SELECT technician_action_id, technician_id,
        CAST(technician_action_completed_at_local_time AS DATE) AS date,
        CASE WHEN isfinite(technician_pickup_latitude) THEN TRY_CAST(round_even(technician_pickup_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS pickup_lat_idx,
        CASE WHEN isfinite(technician_pickup_longitude) THEN TRY_CAST(round_even(technician_pickup_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS pickup_lon_idx,
        CASE WHEN isfinite(technician_dropoff_latitude) THEN TRY_CAST(round_even(technician_dropoff_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS dropoff_lat_idx,
        CASE WHEN isfinite(technician_dropoff_longitude) THEN TRY_CAST(round_even(technician_dropoff_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS dropoff_lon_idx
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Rebalance' AND technician_action_completed_at_local_time IS NOT NULL)
),
scored AS (
    SELECT mv.*, p.value AS pickup_value, d.value AS dropoff_value, d.value - p.value AS gain
    FROM mv
    LEFT JOIN vals p ON mv.pickup_lat_idx IS NOT DISTINCT FROM p.lat_idx AND mv.pickup_lon_idx IS NOT DISTINCT FROM p.lon_idx
    LEFT JOIN vals d ON mv.dropoff_lat_idx IS NOT DISTINCT FROM d.lat_idx AND mv.dropoff_lon_idx IS NOT DISTINCT FROM d.lon_idx
),
places AS (
    SELECT * FROM vals
    WHERE abs(lat_idx * 0.002::DOUBLE) <= 90 AND abs(lon_idx * 0.002::DOUBLE) <= 180 AND NOT (lat_idx = 0 AND lon_idx = 0)
),
better AS (
    SELECT p.lat_idx, p.lon_idx, c.lat_idx AS better_lat_idx, c.lon_idx AS better_lon_idx, c.value AS better_value,
        sqrt((c.lat_idx - p.lat_idx) ** 2 + (c.lon_idx - p.lon_idx) ** 2) AS distance
    FROM places p JOIN places c ON c.value > p.value
    QUALIFY row_number() OVER (
        PARTITION BY p.lat_idx, p.lon_idx ORDER BY distance, c.value DESC, c.lon_idx, c.lat_idx
    ) = 1
)
SELECT technician_action_id, technician_id, pickup_lat_idx, pickup_lon_idx, pickup_value, gain,
    better_lat_idx, better_lon_idx, distance, better_value, better_value - pickup_value AS missed_gain
FROM scored
LEFT JOIN better ON pickup_lat_idx = better.lat_idx AND pickup_lon_idx = better.lon_idx
WHERE gain <= 0
