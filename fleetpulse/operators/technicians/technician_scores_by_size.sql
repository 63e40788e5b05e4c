-- Technician scores at every cell size from 1 to 10 millidegrees (hours 0 to 24), in DuckDB SQL.
WITH sizes AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS cell_size_mdeg),
kept AS (
    SELECT DISTINCT * FROM rides
    WHERE ride_distance_in_miles <= 100 AND hour(ride_started_at_local_time) BETWEEN 0 AND 24
),
snapped AS (
    SELECT s.cell_size_mdeg,
        CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS lon_idx,
        CAST(ride_started_at_local_time AS DATE) AS date,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept, sizes s
),
days AS (
    SELECT cell_size_mdeg, lat_idx, lon_idx, date, count(*) AS rides, count(charge_micro) AS charged, sum(charge_micro) AS revenue_micro
    FROM snapped GROUP BY ALL
),
vals AS (
    SELECT cell_size_mdeg, lat_idx, lon_idx,
        CASE WHEN sum(charged) = sum(rides) THEN CAST(sum(revenue_micro) AS DOUBLE) / 1e6 END / count(*) AS value
    FROM days GROUP BY cell_size_mdeg, lat_idx, lon_idx
),
mv AS (
    SELECT s.cell_size_mdeg, technician_id,
        CASE WHEN isfinite(technician_pickup_latitude) THEN TRY_CAST(round_even(technician_pickup_latitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS pickup_lat_idx,
        CASE WHEN isfinite(technician_pickup_longitude) THEN TRY_CAST(round_even(technician_pickup_longitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS pickup_lon_idx,
        CASE WHEN isfinite(technician_dropoff_latitude) THEN TRY_CAST(round_even(technician_dropoff_latitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS dropoff_lat_idx,
        CASE WHEN isfinite(technician_dropoff_longitude) THEN TRY_CAST(round_even(technician_dropoff_longitude / (CAST(s.cell_size_mdeg AS DOUBLE) / 1000::DOUBLE), 0) AS BIGINT) END AS dropoff_lon_idx
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Rebalance' AND technician_action_completed_at_local_time IS NOT NULL), sizes s
),
scored AS (
    SELECT mv.cell_size_mdeg, mv.technician_id, d.value - p.value AS gain
    FROM mv
    LEFT JOIN vals p ON p.cell_size_mdeg = mv.cell_size_mdeg
        AND mv.pickup_lat_idx IS NOT DISTINCT FROM p.lat_idx AND mv.pickup_lon_idx IS NOT DISTINCT FROM p.lon_idx
    LEFT JOIN vals d ON d.cell_size_mdeg = mv.cell_size_mdeg
        AND mv.dropoff_lat_idx IS NOT DISTINCT FROM d.lat_idx AND mv.dropoff_lon_idx IS NOT DISTINCT FROM d.lon_idx
)
SELECT cell_size_mdeg, technician_id, avg(gain) AS mean_score, coalesce(sum(gain), 0::DOUBLE) AS total_score,
    count(*) FILTER (WHERE gain <= 0) AS total_questionable_rebalances
FROM scored GROUP BY cell_size_mdeg, technician_id
