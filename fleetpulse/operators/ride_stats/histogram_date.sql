-- Ride counts per start date and vehicle type, every date in range filled with 0, in DuckDB SQL.
WITH points AS (
    SELECT v.vehicle_type, r.*
    FROM (SELECT DISTINCT * FROM rides WHERE ride_distance_in_miles <= 100) r
    LEFT JOIN (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles) v USING (vehicle_id)
),
counts AS (SELECT vehicle_type, CAST(ride_started_at_local_time AS DATE) AS bin, count(*) AS n FROM points GROUP BY ALL),
grid AS (
    SELECT g.vehicle_type, CAST(b.bin AS DATE) AS bin
    FROM (SELECT DISTINCT vehicle_type FROM counts) g,
         (SELECT unnest(range(CAST((SELECT min(bin) FROM counts) AS TIMESTAMP), CAST((SELECT max(bin) FROM counts) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS bin) b
)
SELECT grid.vehicle_type, grid.bin, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts ON grid.vehicle_type IS NOT DISTINCT FROM counts.vehicle_type AND grid.bin = counts.bin
