-- Daily battery swaps per pickup cell and completion date, in DuckDB SQL.
WITH swaps AS (
    SELECT
        CASE WHEN isfinite(technician_pickup_latitude) THEN TRY_CAST(round_even(technician_pickup_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(technician_pickup_longitude) THEN TRY_CAST(round_even(technician_pickup_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx,
        CAST(technician_action_completed_at_local_time AS DATE) AS date
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Battery Swap' AND technician_action_completed_at_local_time IS NOT NULL)
),
swap_days AS (SELECT lat_idx, lon_idx, date, count(*) AS swaps FROM swaps GROUP BY lat_idx, lon_idx, date),
swap_cells AS (SELECT lat_idx, lon_idx, sum(swaps) / count(*) AS value FROM swap_days GROUP BY lat_idx, lon_idx)
SELECT lat_idx, lon_idx, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon, date, swaps FROM swap_days
