-- Cells that are split into quarters while they hold over 500 kept rides, in DuckDB SQL.
WITH kept AS (
    SELECT DISTINCT * FROM rides
    WHERE ride_distance_in_miles <= 100
),
placed AS (
    SELECT
        isfinite(ride_start_latitude) AND isfinite(ride_start_longitude) AS located,
        CASE WHEN located THEN CAST(floor(ride_start_latitude / 0.001::DOUBLE) AS BIGINT) END AS i,
        CASE WHEN located THEN CAST(floor(ride_start_longitude / 0.001::DOUBLE) AS BIGINT) END AS j,
        CAST(ride_started_at_local_time AS DATE) AS date,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS charge_micro
    FROM kept
),
cells AS (
    SELECT side, CAST(floor(i / side) AS BIGINT) AS lat_idx, CAST(floor(j / side) AS BIGINT) AS lon_idx,
        count(*) AS rides, count(charge_micro) AS charged,
        CAST(sum(charge_micro) AS DOUBLE) / 1e6 AS charges, count(DISTINCT date) AS days
    FROM placed, (SELECT unnest([64, 32, 16, 8, 4, 2, 1]) AS side)
    WHERE i IS NOT NULL
    GROUP BY ALL
),
unsplit AS (
    SELECT c.* FROM cells c
    LEFT JOIN cells p ON p.side = 2 * c.side AND p.lat_idx = floor(c.lat_idx / 2) AND p.lon_idx = floor(c.lon_idx / 2)
    WHERE (c.side = 64 OR p.rides > 500) AND (c.side = 1 OR c.rides <= 500)
    UNION ALL
    SELECT NULL, NULL, NULL, count(*), count(charge_micro), CAST(sum(charge_micro) AS DOUBLE) / 1e6, count(DISTINCT date)
    FROM placed WHERE i IS NULL HAVING count(*) > 0
)
SELECT side AS side_mdeg, lat_idx, lon_idx,
    lat_idx * side / 1000::DOUBLE AS south, lon_idx * side / 1000::DOUBLE AS west,
    (lat_idx + 1) * side / 1000::DOUBLE AS north, (lon_idx + 1) * side / 1000::DOUBLE AS east,
    rides,
    CASE WHEN charged = rides THEN charges END AS total_revenue,
    CASE WHEN charged = rides THEN charges / days END AS mean_daily_revenue
FROM unsplit
