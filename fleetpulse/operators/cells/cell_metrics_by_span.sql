-- Ride metrics with daily revenue over each cell's first-to-last-day span, in DuckDB SQL.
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
span AS (
    SELECT lat_idx, lon_idx, count(*) AS rides, sum(distance_micro) AS distance_micro,
        count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro,
        date_diff('day', min(date), max(date)) + 1 AS span_days
    FROM snapped GROUP BY lat_idx, lon_idx
),
w AS (
    SELECT lat_idx, lon_idx,
        CASE WHEN charged = rides THEN CAST(revenue_micro AS DOUBLE) / 1e6 END / span_days AS mean_daily_revenue,
        CAST(distance_micro AS DOUBLE) / 1e6 / rides AS mean_ride_distance,
        rides AS total_ride_count,
        CAST(distance_micro AS DOUBLE) / 1e6 AS total_ride_distance,
        CASE WHEN charged = rides THEN CAST(revenue_micro AS DOUBLE) / 1e6 END AS total_revenue
    FROM span
)
SELECT lat_idx, lon_idx, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon, variable, value FROM (
    SELECT lat_idx, lon_idx, 'Mean Daily Revenue' AS variable, mean_daily_revenue AS value FROM w
    UNION ALL SELECT lat_idx, lon_idx, 'Mean Ride Distance', mean_ride_distance FROM w
    UNION ALL SELECT lat_idx, lon_idx, 'Total Ride Count', CAST(total_ride_count AS DOUBLE) FROM w
    UNION ALL SELECT lat_idx, lon_idx, 'Total Ride Distance', total_ride_distance FROM w
    UNION ALL SELECT lat_idx, lon_idx, 'Total Revenue', total_revenue FROM w
)
