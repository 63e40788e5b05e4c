-- The six grid metrics per cell as a long table (cell size 2 millidegrees, hours 0 to 24), in DuckDB SQL.
WITH kept AS (
    SELECT DISTINCT * FROM rides
    WHERE ride_distance_in_miles <= 100
      AND hour(ride_started_at_local_time) BETWEEN 0 AND 24
),
snapped AS (
    SELECT
        CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx,
        CAST(ride_started_at_local_time AS DATE) AS date,
        hour(ride_started_at_local_time) AS hour,
        TRY_CAST(round_even(ride_distance_in_miles * 1e6, 0) AS BIGINT) AS distance_micro,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept
),
days AS (
    SELECT lat_idx, lon_idx, date, count(*) AS rides, sum(distance_micro) AS distance_micro,
        count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro
    FROM snapped GROUP BY lat_idx, lon_idx, date
),
wide AS (
    SELECT lat_idx, lon_idx,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END / count(*) AS mean_daily_revenue,
        avg(CAST(distance_micro AS DOUBLE) / 1e6 / rides) AS mean_ride_distance,
        CAST(sum(rides) AS BIGINT) AS total_ride_count,
        CAST(sum(distance_micro) AS DOUBLE) / 1e6 AS total_ride_distance,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END AS total_revenue
    FROM days GROUP BY lat_idx, lon_idx
),
swaps AS (
    SELECT
        CASE WHEN isfinite(technician_pickup_latitude) THEN TRY_CAST(round_even(technician_pickup_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(technician_pickup_longitude) THEN TRY_CAST(round_even(technician_pickup_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx,
        CAST(technician_action_completed_at_local_time AS DATE) AS date
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Battery Swap' AND technician_action_completed_at_local_time IS NOT NULL)
),
swap_days AS (SELECT lat_idx, lon_idx, date, count(*) AS swaps FROM swaps GROUP BY lat_idx, lon_idx, date),
swap_cells AS (SELECT lat_idx, lon_idx, sum(swaps) / count(*) AS value FROM swap_days GROUP BY lat_idx, lon_idx),
long AS (
    SELECT lat_idx, lon_idx, 'Mean Daily Revenue' AS variable, mean_daily_revenue AS value FROM wide
    UNION ALL SELECT lat_idx, lon_idx, 'Mean Ride Distance', mean_ride_distance FROM wide
    UNION ALL SELECT lat_idx, lon_idx, 'Total Ride Count', CAST(total_ride_count AS DOUBLE) FROM wide
    UNION ALL SELECT lat_idx, lon_idx, 'Total Ride Distance', total_ride_distance FROM wide
    UNION ALL SELECT lat_idx, lon_idx, 'Total Revenue', total_revenue FROM wide
    UNION ALL SELECT lat_idx, lon_idx, 'Mean Daily Battery Swaps', CAST(value AS DOUBLE) FROM swap_cells
)
SELECT lat_idx, lon_idx, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon, variable, value FROM long
