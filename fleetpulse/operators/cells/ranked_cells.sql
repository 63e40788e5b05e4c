-- Cells ranked by mean daily revenue (cell size 2 millidegrees, hours 0 to 24), in DuckDB SQL.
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
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept
),
days AS (
    SELECT lat_idx, lon_idx, date, count(*) AS rides, count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro
    FROM snapped GROUP BY lat_idx, lon_idx, date
),
cells AS (
    SELECT lat_idx, lon_idx,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END / count(*) AS value
    FROM days GROUP BY lat_idx, lon_idx
)
SELECT lat_idx, lon_idx, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon, value,
    row_number() OVER (ORDER BY value DESC NULLS LAST, lon_idx ASC NULLS LAST, lat_idx ASC NULLS LAST) AS cell_rank
FROM cells
