-- Map layer of Mean Daily Revenue on a linear scale (cell size 2 millidegrees, hours 0 to 24), in DuckDB SQL.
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
ranks AS (
    SELECT lat_idx, lon_idx,
        row_number() OVER (ORDER BY mean_daily_revenue DESC NULLS LAST, lon_idx ASC NULLS LAST, lat_idx ASC NULLS LAST) AS cell_rank
    FROM wide
),
layer AS (
    SELECT w.lat_idx, w.lon_idx, w.mean_daily_revenue AS value, r.cell_rank,
        value AS scaled
    FROM (SELECT lat_idx, lon_idx, mean_daily_revenue, mean_daily_revenue AS value FROM wide) w
    LEFT JOIN ranks r ON w.lat_idx IS NOT DISTINCT FROM r.lat_idx AND w.lon_idx IS NOT DISTINCT FROM r.lon_idx
),
bounds AS (SELECT min(scaled) AS lo, max(scaled) AS hi FROM layer),
labelled AS (
    SELECT layer.*, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon,
        CASE WHEN scaled IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (scaled - lo) / (hi - lo) END AS position,
        'Pixel ' || coalesce(CAST(cell_rank AS VARCHAR), 'NA') || ', value:' ||
            coalesce(regexp_replace(printf('%.1f', value), '\.0$', ''), 'NA') AS label
    FROM layer, bounds
)
SELECT lat_idx, lon_idx, lat, lon, value, cell_rank, position, label,
    lat - 0.001::DOUBLE AS south, lat + 0.001::DOUBLE AS north, lon - 0.001::DOUBLE AS west, lon + 0.001::DOUBLE AS east
FROM labelled
