-- Ride metrics and revenue rank per cell at every cell size from 1 to 10 millidegrees, in DuckDB SQL.
WITH kept AS (
    SELECT DISTINCT * FROM rides
    WHERE ride_distance_in_miles <= 100 AND hour(ride_started_at_local_time) BETWEEN 0 AND 24
),
snapped AS (
    SELECT s.cell_size_mdeg,
        CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS lon_idx,
        CAST(ride_started_at_local_time AS DATE) AS date,
        TRY_CAST(round_even(ride_distance_in_miles * 1e6, 0) AS BIGINT) AS distance_micro,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept, (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS cell_size_mdeg) s
),
days AS (
    SELECT cell_size_mdeg, lat_idx, lon_idx, date, count(*) AS rides, sum(distance_micro) AS distance_micro,
        count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro
    FROM snapped GROUP BY cell_size_mdeg, lat_idx, lon_idx, date
),
wide AS (
    SELECT cell_size_mdeg, lat_idx, lon_idx,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END / count(*) AS mean_daily_revenue,
        avg(CAST(distance_micro AS DOUBLE) / 1e6 / rides) AS mean_ride_distance,
        CAST(sum(rides) AS BIGINT) AS total_ride_count,
        CAST(sum(distance_micro) AS DOUBLE) / 1e6 AS total_ride_distance,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END AS total_revenue
    FROM days GROUP BY cell_size_mdeg, lat_idx, lon_idx
)
SELECT cell_size_mdeg, lat_idx, lon_idx,
    lat_idx * (CAST(cell_size_mdeg AS DOUBLE) / 1000::DOUBLE) AS lat,
    lon_idx * (CAST(cell_size_mdeg AS DOUBLE) / 1000::DOUBLE) AS lon,
    mean_daily_revenue, mean_ride_distance, total_ride_count, total_ride_distance, total_revenue,
    row_number() OVER (PARTITION BY cell_size_mdeg ORDER BY mean_daily_revenue DESC NULLS LAST, lon_idx ASC NULLS LAST, lat_idx ASC NULLS LAST) AS cell_rank
FROM wide
