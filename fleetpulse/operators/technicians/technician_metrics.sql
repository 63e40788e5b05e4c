-- Long technician scorecard with low contributors (1 to 14 rebalances) dropped, in DuckDB SQL.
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
work AS (
    SELECT technician_id, technician_action_type, CAST(sum(n) AS BIGINT) AS total, count(*) AS days_worked,
        sum(n) / count(*) AS mean_daily
    FROM (
        SELECT technician_id, technician_action_type, CAST(technician_action_completed_at_local_time AS DATE) AS date, count(*) AS n
        FROM (SELECT DISTINCT * FROM technician_actions
              WHERE technician_action_completed_at_local_time IS NOT NULL
                AND technician_action_type IN ('Battery Swap', 'Rebalance', 'Maintenance'))
        GROUP BY ALL
    ) GROUP BY technician_id, technician_action_type
),
scores AS (SELECT technician_id, avg(gain) AS mean_score, coalesce(sum(gain), 0::DOUBLE) AS total_score,
    count(*) FILTER (WHERE gain <= 0) AS total_questionable_rebalances
FROM scored GROUP BY technician_id),
long AS (
    SELECT technician_id, 'Mean Score' AS variable, mean_score AS value FROM scores
    UNION ALL SELECT technician_id, 'Total Score', total_score FROM scores
    UNION ALL SELECT technician_id, 'Total Questionable Rebalances', CAST(total_questionable_rebalances AS DOUBLE) FROM scores
    UNION ALL SELECT technician_id, 'Mean Daily ' || technician_action_type || 's', CAST(mean_daily AS DOUBLE) FROM work
    UNION ALL SELECT technician_id, 'Total ' || technician_action_type || 's', CAST(total AS DOUBLE) FROM work
),
ordered AS (
    SELECT technician_id, variable,
        CAST(list_position(['Mean Score', 'Total Score', 'Total Questionable Rebalances', 'Mean Daily Battery Swaps',
            'Mean Daily Maintenances', 'Mean Daily Rebalances', 'Total Battery Swaps', 'Total Maintenances',
            'Total Rebalances'], variable) AS INTEGER) AS ordinal,
        value
    FROM long
),
filtered AS (
    SELECT technician_id, variable, ordinal, value FROM (
        SELECT *, max(CASE WHEN variable = 'Total Rebalances' THEN value END) OVER (PARTITION BY technician_id) AS reb
        FROM ordered
    ) WHERE reb IS NULL OR reb >= 15
)
SELECT technician_id, variable, ordinal, value FROM filtered
